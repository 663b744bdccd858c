"""Transform job: landed lake -> district aggregates, global statistics and row counts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.operators.cleaning import clean_sales
from immostat.operators.district_stats import district_stats_fixed, district_stats_monthly, global_stats
from immostat.operators.quality import row_funnel
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import MUTATION_COLUMNS
from immostat.sources import versioned
from immostat.sources.lake import PARTITION_COLUMNS, read_lake, with_lake_partitions


@dataclass(frozen=True)
class TransformResult:
    """What the transform hands to the next steps.

    ``clean`` are the kept rows, ``districts`` the district aggregates,
    ``global_stats`` the one-row global median, mean and count, and ``funnel``
    the one-row parsed/kept counts.
    """

    clean: DataFrame
    districts: DataFrame
    global_stats: DataFrame
    funnel: DataFrame


def process_sales(
    raw: DataFrame, rules: MarketRules = DEFAULT_RULES, period: str = "fixed", store: str | None = None
) -> TransformResult:
    """Clean the raw lines and compute district aggregates (``period`` 'fixed' or 'month').

    With a folder ``store``, every result is published there under its own name and read back. The kept
    rows come first, so that both statistics read them instead of the raw lines.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        if store is None:
            return df
        versioned.publish(df, f"{store}/{name}")
        return versioned.read_current(df.sparkSession, f"{store}/{name}", df.schema)

    clean = kept(clean_sales(raw, rules), "clean")
    districts = district_stats_fixed(clean, rules) if period == "fixed" else district_stats_monthly(clean, rules)
    return TransformResult(
        clean,
        kept(districts, "districts"),
        kept(global_stats(clean), "global_stats"),
        kept(row_funnel(raw, rules), "funnel"),
    )


def process_lake(
    spark: SparkSession,
    lake_root: str,
    rules: MarketRules = DEFAULT_RULES,
    period: str = "fixed",
    batch: DataFrame | None = None,
    store: str | None = None,
) -> TransformResult:
    """Run :func:`process_sales` over the landed lake, or over the partitions that ``batch`` has written."""
    raw = read_lake(spark, lake_root, MUTATION_COLUMNS)
    if batch is not None:
        # One row per sale year and department.
        touched = F.broadcast(with_lake_partitions(batch).select(*PARTITION_COLUMNS).distinct())
        same = [raw[c].eqNullSafe(touched[c]) for c in PARTITION_COLUMNS]
        raw = raw.join(touched, same[0] & same[1], "left_semi")
    return process_sales(raw, rules, period, store)
