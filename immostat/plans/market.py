"""Report and trend jobs over the stored district price table."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from immostat.functions.timestamps import timestamp_literal
from immostat.operators.ranking import market_ranking, report_lines
from immostat.operators.trends import compact_history, price_variations, variation_alerts
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import TREND_SCHEMA
from immostat.sources import versioned

log = logging.getLogger(__name__)


def market_report(stored: DataFrame, year: int, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Fixed-width report lines of the year's ranking of stored district prices."""
    return report_lines(market_ranking(stored, year, rules))


def append_trends(stored: DataFrame, history_root: str, year: int, run_ts: datetime, mode: str = "append") -> None:
    """Write the year's month-over-month variations to the trend history, stamped with the run time.

    ``append`` adds them to the history (each run appends the year again, so
    a district-month can be stored many times), unless it already holds the
    year's rows of this run time: a run that stopped after the write can repeat it; ``replace_year`` keeps one
    copy per run year by replacing that year's partition of a history stored
    partitioned by ``annee``.
    """
    rows = price_variations(stored, year).withColumn("created_at", timestamp_literal(run_ts))
    path = _history_path(stored.sparkSession, history_root)
    if mode == "replace_year":
        (
            rows.coalesce(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("annee")
            .parquet(path)
        )
    elif not _has_run(stored.sparkSession, history_root, year, run_ts):
        rows.coalesce(1).write.mode("append").parquet(path)


def _has_run(spark: SparkSession, history_root: str, year: int, run_ts: datetime) -> bool:
    """Whether the history holds rows of ``year`` stamped ``run_ts``."""
    try:
        history = read_trend_history(spark, history_root)
    except AnalysisException:  # nothing is stored yet
        return False
    return not history.where((F.col("annee") == year) & (F.col("created_at") == timestamp_literal(run_ts))).isEmpty()


def _history_path(spark: SparkSession, history_root: str) -> str:
    """Where the history is read and appended: the last compacted copy, else ``history_root`` itself."""
    return versioned.current_path(spark, f"{history_root}_compacted") or history_root


def read_trend_history(spark: SparkSession, history_root: str) -> DataFrame:
    return spark.read.schema(TREND_SCHEMA).parquet(_history_path(spark, history_root))


def compact_trend_history(spark: SparkSession, history_root: str) -> DataFrame:
    """Replace the history by its latest row per district and month; returns it read back.

    Later runs read the compacted copy and append to it. The rows it replaces stay on storage, unread.
    """
    versioned.publish(compact_history(read_trend_history(spark, history_root)), f"{history_root}_compacted")
    return read_trend_history(spark, history_root)


def trend_analysis(
    spark: SparkSession,
    stored: DataFrame,
    history_root: str,
    year: int,
    run_ts: datetime,
    rules: MarketRules = DEFAULT_RULES,
    mode: str = "append",
) -> DataFrame:
    """Write the year's variations, then return (and log) every alert of the whole history.

    The history has one row per district-month per run, so the alert list is
    small; it is streamed to the log partition by partition.
    """
    append_trends(stored, history_root, year, run_ts, mode)
    alerts = variation_alerts(read_trend_history(spark, history_root), rules)
    for row in alerts.toLocalIterator():
        log.warning("Strong variation: district %s -> %s%%", row["arrondissement"], row["variation_pct"])
    return alerts
