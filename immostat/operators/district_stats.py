"""Price-per-square-metre statistics of kept sales.

Every statistic comes from :func:`group_stats`, so medians are exact and
the work is spread over tasks even when one district dominates the input.
Decimals are rounded half away from zero at the table boundary; arithmetic
runs on doubles before that, as a mean of per-sale ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat import sql_macros as M
from immostat.functions.rounding import half_up
from immostat.operators.ordered_stats import group_stats
from immostat.rules import DEFAULT_RULES, MarketRules

DISTRICT_STATS_COLUMNS = [
    "code_postal",
    "arrondissement",
    "annee",
    "mois",
    "prix_m2_moyen",
    "prix_m2_median",
    "prix_m2_min",
    "prix_m2_max",
    "nb_transactions",
    "surface_moyenne",
]

# Relative rank accuracy of approximate medians: 1 / APPROX_ACCURACY of a group.
APPROX_ACCURACY = 1000


def _money(c):
    return half_up(c, 2, 10)


def _district_rows(stats: DataFrame, rules: MarketRules, period_cols) -> DataFrame:
    return stats.select(
        F.format_string("%05d", F.lit(rules.district_base) + F.col("arrondissement")).alias("code_postal"),
        F.col("arrondissement").cast("int").alias("arrondissement"),
        *period_cols,
        _money(F.col("value_sum") / F.col("n")).alias("prix_m2_moyen"),
        _money(F.col("median_exact")).alias("prix_m2_median"),
        _money(F.col("value_min")).alias("prix_m2_min"),
        _money(F.col("value_max")).alias("prix_m2_max"),
        F.col("n").cast("bigint").alias("nb_transactions"),
        _money(F.col("sum_surface_reelle_bati") / F.col("n")).alias("surface_moyenne"),
    )


def district_stats_fixed(clean: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """One row per district over all kept sales, stamped with the rules' fixed period."""
    stats = group_stats(clean, ["arrondissement"], "prix_m2", ["surface_reelle_bati"])
    return _district_rows(
        stats,
        rules,
        [F.lit(rules.fixed_year).cast("int").alias("annee"), F.lit(rules.fixed_month).cast("int").alias("mois")],
    )


def _with_period(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("date_mutation").isNotNull()).withColumns(
        {"annee": F.year("date_mutation"), "mois": F.month("date_mutation")}
    )


def district_stats_monthly(clean: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """One row per district and real sale month; undated sales are left out (period keys are never null)."""
    stats = group_stats(
        _with_period(clean), ["arrondissement", "annee", "mois"], "prix_m2", ["surface_reelle_bati"]
    )
    return _district_rows(stats, rules, [F.col("annee").cast("int"), F.col("mois").cast("int")])


def district_stats_monthly_approx(
    clean: DataFrame, rules: MarketRules = DEFAULT_RULES, accuracy: int = APPROX_ACCURACY
) -> DataFrame:
    """As :func:`district_stats_monthly` with an approximate median, in one hash aggregation.

    The median comes from a mergeable quantile sketch of bounded size per group
    (rank error at most n / accuracy), so no group is ever sorted or buffered
    whole; all other columns stay exact.
    """
    agg = (
        _with_period(clean)
        .groupBy("arrondissement", "annee", "mois")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("prix_m2").alias("value_sum"),
            F.min("prix_m2").alias("value_min"),
            F.max("prix_m2").alias("value_max"),
            F.percentile_approx("prix_m2", 0.5, accuracy).alias("median_exact"),
            F.sum("surface_reelle_bati").alias("sum_surface_reelle_bati"),
        )
    )
    return _district_rows(agg, rules, [F.col("annee").cast("int"), F.col("mois").cast("int")])


def global_stats(clean: DataFrame) -> DataFrame:
    """Median, mean and count of the price per m² over all kept rows, unrounded; always one row."""
    stats = group_stats(clean, [], "prix_m2")
    return stats.select(
        F.col("value_median").alias("prix_median_global"),
        (F.col("value_sum") / F.col("n")).alias("prix_moyen_global"),
        F.col("n").cast("bigint").alias("total_transactions"),
    )


def stored_price_audit(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Compare stored monthly district prices with recomputed ones, one row per key present in either.

    ``status`` is 'missing' (only recomputed), 'unsupported' (only stored), 'equal' (median, minimum,
    maximum and count agree) or 'outdated'. A stored null agrees only with a figure too large for the table's type.
    """
    keys = ["code_postal", "annee", "mois"]
    measures = ["prix_m2_median", "prix_m2_min", "prix_m2_max", "nb_transactions"]
    s = stored.select(*keys, F.struct(*measures).alias("s"))
    c = computed.select(*keys, F.struct(*measures).alias("c"))
    same = F.lit(True)
    for m in measures:
        same = same & F.col(f"s.{m}").eqNullSafe(F.col(f"c.{m}"))
    status = (
        F.when(F.col("s").isNull(), "missing").when(F.col("c").isNull(), "unsupported").when(same, "equal").otherwise("outdated")
    )
    return s.join(c, keys, "full_outer").select(
        *keys,
        status.alias("status"),
        F.col("s.prix_m2_median").cast("decimal(10,2)").alias("stored_median"),
        F.col("c.prix_m2_median").cast("decimal(10,2)").alias("computed_median"),
        F.col("s.nb_transactions").alias("stored_count"),
        F.col("c.nb_transactions").alias("computed_count"),
    )


# DuckDB statements of the district statistics over the raw table ``mutations``.
def _district_sql(period_select: str, period_group: str, where: str = "") -> str:
    return f"""WITH {M.cleaned_sales_cte()}
SELECT printf('%05d', 75000 + arrondissement) AS code_postal, CAST(arrondissement AS INTEGER) AS arrondissement,
       {period_select},
       {M.money('avg(prix_m2)')} AS prix_m2_moyen, {M.median_money('prix_m2')} AS prix_m2_median,
       {M.money('min(prix_m2)')} AS prix_m2_min, {M.money('max(prix_m2)')} AS prix_m2_max,
       COUNT(*) AS nb_transactions, {M.money('avg(surface_reelle_bati)')} AS surface_moyenne
FROM clean {where}
GROUP BY arrondissement{period_group}"""


DISTRICT_STATS_FIXED_SQL = _district_sql("2023 AS annee, 1 AS mois", "")

DISTRICT_STATS_MONTHLY_SQL = _district_sql(
    "CAST(year(date_mutation) AS INTEGER) AS annee, CAST(month(date_mutation) AS INTEGER) AS mois",
    ", year(date_mutation), month(date_mutation)",
    "WHERE date_mutation IS NOT NULL",
)

GLOBAL_STATS_SQL = f"""WITH {M.cleaned_sales_cte()}
SELECT median(prix_m2) AS prix_median_global, avg(prix_m2) AS prix_moyen_global, COUNT(*) AS total_transactions
FROM clean"""

TOP_DISTRICTS_BY_MEDIAN_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY prix_m2_median DESC NULLS FIRST, code_postal) AS INTEGER) AS rank,
       code_postal, prix_m2_median, prix_m2_moyen, nb_transactions, surface_moyenne
FROM ({DISTRICT_STATS_FIXED_SQL}) d
ORDER BY prix_m2_median DESC NULLS FIRST, code_postal
LIMIT 20"""


QUARTILE_COLUMNS = [
    "code_postal",
    "arrondissement",
    "annee",
    "nb_transactions",
    "prix_m2_q1",
    "prix_m2_median",
    "prix_m2_q3",
    "ecart_interquartile",
]


def district_quartiles_yearly(clean: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Exact first quartile, median and third quartile of the price per m² per district and sale year.

    Quartiles interpolate between neighbouring values (continuous
    percentiles); the spread between the quartiles shows how dispersed a
    district's prices are, which the mean and median alone hide. Undated
    sales are left out.
    """
    dated = clean.where(F.col("date_mutation").isNotNull()).withColumn("annee", F.year("date_mutation"))
    stats = group_stats(dated, ["arrondissement", "annee"], "prix_m2", quantiles=[0.25, 0.75])
    return stats.select(
        F.format_string("%05d", F.lit(rules.district_base) + F.col("arrondissement")).alias("code_postal"),
        F.col("arrondissement").cast("int").alias("arrondissement"),
        F.col("annee").cast("int").alias("annee"),
        F.col("n").cast("bigint").alias("nb_transactions"),
        _money(F.col("value_q0")).alias("prix_m2_q1"),
        _money(F.col("median_exact")).alias("prix_m2_median"),
        _money(F.col("value_q1")).alias("prix_m2_q3"),
        _money(F.col("value_q1") - F.col("value_q0")).alias("ecart_interquartile"),
    )


DISTRICT_QUARTILES_YEARLY_SQL = f"""WITH {M.cleaned_sales_cte()}
SELECT printf('%05d', 75000 + arrondissement) AS code_postal, CAST(arrondissement AS INTEGER) AS arrondissement,
       CAST(year(date_mutation) AS INTEGER) AS annee, COUNT(*) AS nb_transactions,
       {M.money('quantile_cont(prix_m2, 0.25)')} AS prix_m2_q1, {M.median_money('prix_m2')} AS prix_m2_median,
       {M.money('quantile_cont(prix_m2, 0.75)')} AS prix_m2_q3,
       {M.money('quantile_cont(prix_m2, 0.75) - quantile_cont(prix_m2, 0.25)')} AS ecart_interquartile
FROM clean WHERE date_mutation IS NOT NULL
GROUP BY arrondissement, year(date_mutation)"""
