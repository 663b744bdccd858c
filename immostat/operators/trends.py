"""Month-over-month trends of stored district medians and strong-variation alerts.

The stored district table holds one row per district and month, so a window
partitioned by district holds at most twelve rows per stored year: the
windows here never gather a large group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import PERCENT

TREND_COLUMNS = ["arrondissement", "prix_courant", "prix_precedent", "variation_pct", "annee", "mois"]


def price_variations(stored: DataFrame, year: int | None = None) -> DataFrame:
    """Change of each district's median against its previous stored row.

    With ``year`` only that year's rows are used, so January never sees the
    previous December; without it the whole history is one series per
    district. Missing months are skipped (the previous *row* is used). The
    change is computed in decimals and rounded half away from zero; it is null
    when either median is null or the previous one is 0.
    """
    rows = stored if year is None else stored.where(F.col("annee") == F.lit(year))
    w = Window.partitionBy("arrondissement").orderBy("annee", "mois")
    cur = F.col("prix_m2_median")
    prev = F.lag(cur).over(w)
    out = rows.select(
        F.col("arrondissement").cast("int").alias("arrondissement"),
        cur.alias("prix_courant"),
        prev.alias("prix_precedent"),
        F.col("annee").cast("int").alias("annee"),
        F.col("mois").cast("int").alias("mois"),
    )
    change = (F.col("prix_courant") / F.nullif(F.col("prix_precedent"), F.lit(0)) - 1) * 100
    return out.withColumn("variation_pct", F.round(change, 2).cast(PERCENT)).select(*TREND_COLUMNS)


def strong_variation(rules: MarketRules = DEFAULT_RULES):
    """Strict test on the stored two-decimal change: above +threshold or below -threshold."""
    return F.abs(F.col("variation_pct")) > F.lit(rules.alert_threshold_pct)


def variation_alerts(history: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Every stored row whose change exceeds the threshold either way, repeated rows included."""
    return history.where(strong_variation(rules)).select("arrondissement", "variation_pct")


def latest_per_period(history: DataFrame, tie_break: list) -> DataFrame:
    """Row with the greatest ``created_at`` per (district, year, month), ties broken by ``tie_break``.

    ``max_by`` over a struct picks the winner inside a hash aggregation that
    combines rows per task before the shuffle, so a district-month stored by
    many runs never gathers all its copies in one place.
    """
    order = F.struct(F.col("created_at"), *tie_break, F.struct(*[F.col(c) for c in history.columns]).alias("_row"))
    best = history.groupBy("arrondissement", "annee", "mois").agg(F.max(order).alias("_best"))
    return best.select("_best._row.*")


def variation_alerts_latest(history: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """One alert per district-month, judged on the most recently stored change only.

    Among rows of the latest run, the largest absolute change wins (nulls
    lowest; between v and -v the positive one).
    """
    abs_v = F.abs(F.col("variation_pct"))
    latest = latest_per_period(history, [abs_v.alias("_abs"), F.col("variation_pct").alias("_v")])
    return latest.where(strong_variation(rules)).select(
        "arrondissement", "annee", "mois", "variation_pct", "created_at"
    )


def compact_history(history: DataFrame) -> DataFrame:
    """Latest stored row per district-month; ties by variation, then current, then previous median."""
    return latest_per_period(
        history,
        [F.col("variation_pct").alias("_v"), F.col("prix_courant").alias("_c"), F.col("prix_precedent").alias("_p")],
    ).select(*TREND_COLUMNS, "created_at")


# DuckDB statements of the trend queries over ``prix_m2_arrondissement`` and ``stats_marche``.
def _variations_sql(where: str) -> str:
    # Exact change in hundredths of a percent, rounded half away from zero with integer arithmetic.
    n = "((CAST(cur * 100 AS HUGEINT) - CAST(prev * 100 AS HUGEINT)) * 10000)"
    d = "CAST(prev * 100 AS HUGEINT)"
    rounded = f"(sign({n}) * sign({d}) * ((abs({n}) * 2 + abs({d})) // (2 * abs({d}))))"
    return f"""SELECT CAST(arrondissement AS INTEGER) AS arrondissement, cur AS prix_courant, prev AS prix_precedent,
       CASE WHEN cur IS NULL OR prev IS NULL OR prev = 0 THEN NULL
            ELSE CAST(CAST({rounded} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) END AS variation_pct,
       CAST(annee AS INTEGER) AS annee, CAST(mois AS INTEGER) AS mois
FROM (SELECT arrondissement, prix_m2_median AS cur,
             LAG(prix_m2_median) OVER (PARTITION BY arrondissement ORDER BY annee, mois) AS prev, annee, mois
      FROM prix_m2_arrondissement {where}) s"""


PRICE_VARIATIONS_SQL = _variations_sql("WHERE annee = 2023")

PRICE_VARIATIONS_ALL_YEARS_SQL = _variations_sql("")

VARIATION_ALERTS_SQL = "SELECT arrondissement, variation_pct FROM stats_marche WHERE abs(variation_pct) > 2"

TREND_ANALYSIS_ALERTS_SQL = f"""{VARIATION_ALERTS_SQL}
UNION ALL
SELECT arrondissement, variation_pct FROM ({PRICE_VARIATIONS_SQL}) v WHERE abs(variation_pct) > 2"""

VARIATION_ALERTS_LATEST_SQL = """SELECT arrondissement, annee, mois, variation_pct, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY arrondissement, annee, mois
                                   ORDER BY created_at DESC, abs(variation_pct) DESC NULLS LAST,
                                            variation_pct DESC NULLS LAST) AS rn
      FROM stats_marche) s
WHERE rn = 1 AND abs(variation_pct) > 2"""

COMPACT_HISTORY_SQL = """SELECT arrondissement, prix_courant, prix_precedent, variation_pct, annee, mois, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY arrondissement, annee, mois
                                   ORDER BY created_at DESC, variation_pct DESC NULLS LAST,
                                            prix_courant DESC NULLS LAST, prix_precedent DESC NULLS LAST) AS rn
      FROM stats_marche) s
WHERE rn = 1"""
