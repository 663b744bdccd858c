"""Monthly evolution of prices per postal code and commune (the refreshed view).

Groups are (code_postal, nom_commune, year, month) of the sale date; null
codes, communes and dates form their own groups and communes are compared
exactly. The ratio is price ÷ area on two-decimal values: its mean is exact
decimal arithmetic rounded half away from zero to whole euros, its median is
exact (see :mod:`immostat.operators.ordered_stats`) and unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat import sql_macros as M
from immostat.functions.parsing import iso_date, lenient_number, normalise_postal_code
from immostat.functions.rounding import half_up
from immostat.operators.cleaning import CLEANED_TABLE_ROWS_SQL
from immostat.operators.ordered_stats import group_stats
from immostat.schemas import EVOLUTION_COLUMNS

EVOLUTION_KEYS = ["code_postal", "nom_commune", "annee", "mois"]
APPROX_ACCURACY = 1000


def _ratios(sales: DataFrame) -> DataFrame:
    """Rows with positive two-decimal price and area, with the decimal and double ratio."""
    kept = sales.where((F.col("surface_reelle_bati") > 0) & (F.col("valeur_fonciere") > 0))
    ratio = F.col("valeur_fonciere") / F.col("surface_reelle_bati")
    return kept.select(
        "code_postal",
        "nom_commune",
        F.year("date_mutation").cast("int").alias("annee"),
        F.month("date_mutation").cast("int").alias("mois"),
        ratio.alias("_ratio_dec"),
        ratio.cast("double").alias("_ratio"),
    )


def _evolution_rows(stats: DataFrame) -> DataFrame:
    mean = F.round(F.col("sum__ratio_dec") / F.col("n"), 0).cast("decimal(16,0)")
    return stats.select(
        *EVOLUTION_KEYS,
        F.col("n").cast("bigint").alias("nb_transactions"),
        mean.alias("prix_moyen_m2"),
        F.col("value_median").alias("prix_median_m2"),
    )


def monthly_evolution(sales: DataFrame) -> DataFrame:
    """Evolution rows of a cleaned-sales table (two-decimal price and area, typed date)."""
    stats = group_stats(_ratios(sales), EVOLUTION_KEYS, "_ratio", ["_ratio_dec"])
    return _evolution_rows(stats).select(*EVOLUTION_COLUMNS)


def monthly_evolution_approx(sales: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """As :func:`monthly_evolution` with a sketch-based median (rank error at most n / accuracy)."""
    agg = _ratios(sales).groupBy(*EVOLUTION_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_ratio_dec").alias("sum__ratio_dec"),
        F.percentile_approx("_ratio", 0.5, accuracy).alias("value_median"),
    )
    return _evolution_rows(agg).select(*EVOLUTION_COLUMNS)


def national_sales(mutations: DataFrame) -> DataFrame:
    """Every raw line as a sale with two-decimal price and area, normalised code and typed date."""
    return mutations.select(
        normalise_postal_code("code_postal").alias("code_postal"),
        "nom_commune",
        iso_date("date_mutation").alias("date_mutation"),
        half_up(lenient_number("valeur_fonciere"), 2, 18).alias("valeur_fonciere"),
        half_up(lenient_number("surface_reelle_bati"), 2, 18).alias("surface_reelle_bati"),
    )


def postal_code_series(evolution: DataFrame, code: str) -> DataFrame:
    """Evolution rows of one postal code, compared as text."""
    return evolution.where(F.col("code_postal") == F.lit(code))


# DuckDB statements of the evolution view over the raw table ``mutations``.
def _evolution_sql(source: str) -> str:
    ratio = "(CAST(valeur_fonciere AS DOUBLE) / CAST(surface_reelle_bati AS DOUBLE))"
    return f"""SELECT code_postal, nom_commune, CAST(year(date_mutation) AS INTEGER) AS annee,
       CAST(month(date_mutation) AS INTEGER) AS mois, COUNT(*) AS nb_transactions,
       CAST(round(avg({ratio}), 0) AS DECIMAL(16,0)) AS prix_moyen_m2, median({ratio}) AS prix_median_m2
FROM ({source}) s
WHERE surface_reelle_bati > 0 AND valeur_fonciere > 0
GROUP BY code_postal, nom_commune, year(date_mutation), month(date_mutation)"""


MONTHLY_EVOLUTION_SQL = _evolution_sql(CLEANED_TABLE_ROWS_SQL)

NATIONAL_MONTHLY_EVOLUTION_SQL = _evolution_sql(
    f"""SELECT {M.postal('code_postal')} AS code_postal, nom_commune, {M.iso_date('date_mutation')} AS date_mutation,
       {M.money(M.number('valeur_fonciere'), 18)} AS valeur_fonciere,
       {M.money(M.number('surface_reelle_bati'), 18)} AS surface_reelle_bati
FROM mutations"""
)

POSTAL_CODE_EVOLUTION_SQL = f"SELECT * FROM ({MONTHLY_EVOLUTION_SQL}) e WHERE code_postal = '75015'"
