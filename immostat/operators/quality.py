"""Data-quality measures of a raw batch and the validity gate.

The profile runs over every parsed line, not only the Paris segment: the
validity rate is kept lines over all lines, outliers are numbers failing the
plausibility bounds, and duplicates are surplus exact copies of a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat import sql_macros as M
from immostat.functions.digests import line_digest
from immostat.functions.parsing import lenient_number
from immostat.operators.cleaning import KEEP_INPUTS, keep_condition, with_sale_columns
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import MUTATION_COLUMNS
from immostat.sources.storage import shared_dir

# Hashes of repeated lines that are broadcast to pick these lines out; beyond it all lines are shuffled whole.
BROADCAST_REPEATED = 2_000_000


class QualityGateError(RuntimeError):
    """Raised when a batch's validity rate is below the gate threshold."""


def validity_rate(kept, total):
    """kept ÷ total × 100, 0 when nothing was parsed."""
    return F.coalesce(F.try_divide(kept.cast("double"), total.cast("double")) * 100.0, F.lit(0.0))


def row_funnel(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Lines parsed and lines kept, in one pass (partial counts per task, one row merged)."""
    return with_sale_columns(df, KEEP_INPUTS).agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(keep_condition(rules)).alias("rows_kept"),
    )


def duplicate_groups(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct lines occurring more than once, with their number of copies.

    Lines are equal when every column is equal, nulls included. Hashes are
    counted first, so that only lines whose hash repeats are shuffled whole and
    compared. The grouping combines copies inside each task before the shuffle,
    so a line repeated millions of times sends one partial count per task.
    """
    columns = columns or df.columns
    shared_dir(df.sparkSession)
    line_hash = F.xxhash64(*columns)
    hashes = df.groupBy(line_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
    repeated = hashes.where(F.col("_n") > 1).select("_hash").checkpoint(eager=True)
    if repeated.count() <= BROADCAST_REPEATED:
        df = df.select(*columns, line_hash.alias("_hash")).join(F.broadcast(repeated), "_hash", "left_semi")
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Surplus copies: number of lines minus number of distinct lines (one row, 0 when none)."""
    lines = df.groupBy(line_digest(columns or df.columns).alias("_line")).agg(F.count(F.lit(1)).alias("copies"))
    return lines.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("nb_doublons"))


def quality_profile(df: DataFrame, rules: MarketRules = DEFAULT_RULES, columns: list[str] | None = None) -> DataFrame:
    """Totals, validity rate, outliers and surplus duplicates of a parsed batch, as one row.

    The batch is read once: each line is judged where it stands, then its digest over ``columns`` (all unless named)
    is grouped with the verdicts, and every count weighs a distinct line by its copies.
    """
    columns = columns or df.columns
    price = lenient_number("valeur_fonciere")
    area = lenient_number("surface_reelle_bati")
    verdicts = {
        "nb_valides": keep_condition(rules),
        "nb_prix_aberrant": price <= F.lit(rules.price_floor),
        "nb_surface_aberrante": (area < F.lit(rules.area_min)) | (area > F.lit(rules.area_max)),
    }
    judged = with_sale_columns(df.select(*columns), KEEP_INPUTS).select(
        line_digest(columns).alias("_line"), *[F.coalesce(v, F.lit(False)).alias(name) for name, v in verdicts.items()]
    )
    distinct = judged.groupBy("_line", *verdicts).agg(F.count(F.lit(1)).alias("_copies"))

    def lines(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("_copies"))), F.lit(0))

    counts = distinct.agg(
        lines(F.lit(True)).alias("nb_total"),
        *[lines(F.col(name)).alias(name) for name in verdicts],
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("nb_doublons"),
    )
    return counts.select(
        "nb_total",
        "nb_valides",
        validity_rate(F.col("nb_valides"), F.col("nb_total")).alias("taux_validite"),
        "nb_prix_aberrant",
        "nb_surface_aberrante",
        "nb_doublons",
    )


def gate(rate_frame: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Add ``passed``: the rate (in percent) reaches the threshold; exactly the threshold passes."""
    return rate_frame.withColumn("passed", F.col("taux_validite") >= F.lit(rules.gate_threshold_pct))


def quality_gate(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """One row: validity rate and whether the batch passes."""
    f = row_funnel(df, rules)
    return gate(f.select(validity_rate(F.col("rows_kept"), F.col("rows_parsed")).alias("taux_validite")), rules)


def enforce_gate(decision_row, rules: MarketRules = DEFAULT_RULES) -> None:
    """Raise :class:`QualityGateError` naming the rate when a gate row did not pass."""
    if not decision_row["passed"]:
        raise QualityGateError(
            f"Quality too low: validity rate {decision_row['taux_validite']}% is below "
            f"{rules.gate_threshold_pct}%"
        )


def quality_run_history(log: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Per calendar day of the quality log: attempts, failed attempts and whether any attempt passed."""
    failed = F.col("taux_validite") < F.lit(rules.gate_threshold_pct)
    return (
        log.groupBy(F.to_date("date_run").alias("run_date"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count_if(failed).alias("failed_attempts"))
        .withColumn("passed", F.col("failed_attempts") < F.col("attempts"))
    )


# DuckDB statements of what the quality queries return, over ``mutations`` and ``qualite_runs``.
_ALL_COLUMNS = ", ".join(MUTATION_COLUMNS)

ROW_FUNNEL_SQL = f"""WITH {M.cleaned_sales_cte()}
SELECT (SELECT COUNT(*) FROM mutations) AS rows_parsed, (SELECT COUNT(*) FROM clean) AS rows_kept"""

STREAM_FUNNEL_SQL = f"""SELECT rows_parsed, rows_kept,
       CASE WHEN rows_parsed = 0 THEN 0.0 ELSE rows_kept * 100.0 / rows_parsed END AS taux_validite
FROM ({ROW_FUNNEL_SQL}) f"""

DUPLICATE_GROUPS_SQL = f"""SELECT {_ALL_COLUMNS}, COUNT(*) AS copies FROM mutations
GROUP BY {_ALL_COLUMNS} HAVING COUNT(*) > 1"""

DUPLICATE_COUNT_SQL = f"""SELECT CAST(COALESCE(SUM(copies - 1), 0) AS BIGINT) AS nb_doublons
FROM (SELECT COUNT(*) AS copies FROM mutations GROUP BY {_ALL_COLUMNS}) g"""

QUALITY_PROFILE_SQL = f"""WITH {M.cleaned_sales_cte()},
totals AS (
  SELECT COUNT(*) AS nb_total,
         COUNT(*) FILTER (WHERE {M.number('valeur_fonciere')} <= 10000) AS nb_prix_aberrant,
         COUNT(*) FILTER (WHERE {M.number('surface_reelle_bati')} < 9 OR {M.number('surface_reelle_bati')} > 500)
           AS nb_surface_aberrante
  FROM mutations),
dups AS (SELECT COALESCE(SUM(copies - 1), 0) AS nb_doublons
         FROM (SELECT COUNT(*) AS copies FROM mutations GROUP BY {_ALL_COLUMNS}) g)
SELECT nb_total, (SELECT COUNT(*) FROM clean) AS nb_valides,
       CASE WHEN nb_total = 0 THEN 0.0 ELSE (SELECT COUNT(*) FROM clean) * 100.0 / nb_total END AS taux_validite,
       nb_prix_aberrant, nb_surface_aberrante, CAST(nb_doublons AS BIGINT) AS nb_doublons
FROM totals, dups"""

QUALITY_GATE_SQL = f"""SELECT taux_validite, taux_validite >= 0.1 AS passed
FROM ({QUALITY_PROFILE_SQL}) p"""

QUALITY_CONTROL_SQL = f"""SELECT *, taux_validite >= 0.1 AS passed FROM ({QUALITY_PROFILE_SQL}) p"""

QUALITY_RUN_HISTORY_SQL = """SELECT CAST(date_run AS DATE) AS run_date, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE taux_validite < 0.1) AS failed_attempts,
       COUNT(*) FILTER (WHERE taux_validite < 0.1) < COUNT(*) AS passed
FROM qualite_runs GROUP BY 1"""
