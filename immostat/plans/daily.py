"""The daily run: raw batch -> lake -> aggregates -> quality gate -> stored tables -> report.

Steps run in a fixed order and each records its completion under the run's
state folder; starting the same run again resumes at the first unfinished
step. When the quality gate fails, its log row is still written, the upsert
and the cleaned sales are skipped, the report, trends and view still run on
what is stored, and the run ends with :class:`QualityGateError`.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from immostat.operators.cleaning import cleaned_table_rows
from immostat.operators.evolution import monthly_evolution
from immostat.operators.quality import QualityGateError, enforce_gate
from immostat.plans.landing import land_raw_lines
from immostat.operators.ranking import report_sql
from immostat.plans.load import MERGED_DISTRICT_PRICES_SQL, upsert_district_prices
from immostat.plans.market import market_report, trend_analysis
from immostat.plans.quality_control import quality_control
from immostat.plans.transform import process_lake
from immostat.plans.warehouse import Warehouse
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.sources import versioned
from immostat.sources.sales_table import read_cleaned_sales, write_cleaned_sales

log = logging.getLogger(__name__)

STEPS = ["land", "transform_and_quality", "upsert", "report", "trends", "cleaned_sales", "evolution"]
EVOLUTION_VIEW = "evolution_mensuelle"


def _done_steps(spark: SparkSession, state: str) -> set[str]:
    try:
        return {r["step"] for r in spark.read.parquet(f"{state}/steps").select("step").distinct().collect()}
    except AnalysisException:
        return set()


def _mark(spark: SparkSession, state: str, step: str, status: str = "done") -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    spark.createDataFrame([(step, status, now)], "step string, status string, at timestamp_ntz").coalesce(
        1
    ).write.mode("append").parquet(f"{state}/steps")


def _first_start(spark: SparkSession, state: str, run_ts: datetime) -> datetime:
    """When the run was first started: stored then, so that a run resumed later stamps its rows alike."""
    try:
        return spark.read.parquet(f"{state}/started").first()["at"]
    except AnalysisException:
        started = spark.createDataFrame([(run_ts,)], "at timestamp_ntz")
        started.coalesce(1).write.parquet(f"{state}/started")
        return run_ts


def refresh_evolution(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Recompute the monthly evolution from the stored cleaned sales, replace it whole and register it."""
    evo = monthly_evolution(read_cleaned_sales(spark, wh.cleaned_sales))
    versioned.publish(evo, wh.evolution)
    stored = versioned.read_current(spark, wh.evolution)
    stored.createOrReplaceTempView(EVOLUTION_VIEW)
    return stored


def daily_run(
    spark: SparkSession,
    batch: DataFrame,
    wh: Warehouse,
    run_id: str,
    run_ts: datetime,
    year: int | None = None,
    rules: MarketRules = DEFAULT_RULES,
) -> DataFrame:
    """Run (or resume) the daily job for ``batch``; returns the stored report lines.

    A resumed run keeps the ``run_ts`` of its first start.
    """
    year = rules.fixed_year if year is None else year
    state = wh.run_state(run_id)
    run_ts = _first_start(spark, state, run_ts)
    done = _done_steps(spark, state)
    gate_failure: QualityGateError | None = None

    if "land" not in done:
        land_raw_lines(batch, wh.lake)
        _mark(spark, state, "land")

    if "transform_and_quality" not in done or "upsert" not in done:
        result = process_lake(spark, wh.lake, rules, batch=batch, store=wh.transform)
        decision = quality_control(batch, wh.quality_log, run_ts, rules, raise_on_failure=False).first()
        _mark(spark, state, "transform_and_quality")
        try:
            enforce_gate(decision, rules)
        except QualityGateError as e:
            gate_failure = e
            log.error("%s; the upsert is skipped", e)
        if gate_failure is None and "upsert" not in done:
            n = upsert_district_prices(spark, wh.district_prices, result.districts, run_ts)
            log.info("upserted %d district rows", n)
            _mark(spark, state, "upsert")

    if "report" not in done:
        report = market_report(wh.read_district_prices(spark), year, rules)
        report.coalesce(1).write.mode("overwrite").parquet(f"{state}/report")
        _mark(spark, state, "report")

    if "trends" not in done:
        trend_analysis(spark, wh.read_district_prices(spark), wh.trend_history, year, run_ts, rules)
        _mark(spark, state, "trends")

    if "cleaned_sales" not in done and gate_failure is None:
        write_cleaned_sales(cleaned_table_rows(batch, rules), wh.cleaned_sales, run_ts)
        _mark(spark, state, "cleaned_sales")

    if "evolution" not in done:
        try:
            refresh_evolution(spark, wh)
            _mark(spark, state, "evolution")
        except AnalysisException:
            if gate_failure is None:
                raise
            log.warning("no cleaned sales are stored yet; the monthly evolution is left out")

    report = spark.read.parquet(f"{state}/report").select(F.col("rank").cast("int"), "line")
    if gate_failure is not None:
        raise gate_failure
    return report


# DuckDB statement of the daily run's report: the ranking of the stored table after the upsert.
DAILY_REPORT_SQL = f"WITH merged AS ({MERGED_DISTRICT_PRICES_SQL}) {report_sql('merged', 2023)}"
