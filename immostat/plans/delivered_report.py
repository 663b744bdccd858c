"""The run from delivered files to the market report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from immostat.operators.cleaning import clean_sales
from immostat.operators.district_stats import district_stats_monthly
from immostat.operators.quality import enforce_gate
from immostat.plans.landing import land_deliveries, read_delivery_lake
from immostat.plans.load import upsert_district_prices
from immostat.plans.market import market_report
from immostat.plans.quality_control import quality_control
from immostat.plans.warehouse import Warehouse
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import SALE_FIELDS
from immostat.sources import versioned


def report_deliveries(
    spark: SparkSession,
    lines: DataFrame,
    wh: Warehouse,
    run_ts: datetime,
    year: int,
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Land the files, log the lake's quality, merge its monthly district prices and render the year's ranking.

    Below the quality threshold the price table stays as it is; the report is still stored, then the run ends
    with :class:`QualityGateError`.
    """
    land_deliveries(lines, wh.lake, f"{wh.root}/applied_files")
    batch = read_delivery_lake(spark, wh.lake).select(*SALE_FIELDS)
    decision = quality_control(batch, wh.quality_log, run_ts, rules, raise_on_failure=False).first()
    if decision.passed:
        upsert_district_prices(spark, wh.district_prices, district_stats_monthly(clean_sales(batch, rules), rules), run_ts)
    versioned.publish(market_report(wh.read_district_prices(spark), year, rules), wh.report)
    enforce_gate(decision, rules)
    return versioned.read_current(spark, wh.report)
