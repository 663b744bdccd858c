"""Market ranking of stored district prices and its fixed-width report lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.rules import DEFAULT_RULES, MarketRules

RANKING_COLUMNS = [
    "rank",
    "code_postal",
    "mois",
    "prix_m2_median",
    "prix_m2_moyen",
    "nb_transactions",
    "surface_moyenne",
]


def market_ranking(stored: DataFrame, year: int, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Top stored district-month rows of a year by median, highest first.

    Nulls come first (as the relational store orders them descending); ties go
    to the smaller postal code, then the earlier month. The limit is the
    feature: Spark plans it as a per-task top-k followed by one small merge.
    """
    order = [F.col("prix_m2_median").desc_nulls_first(), F.col("code_postal").asc(), F.col("mois").asc()]
    top = stored.where(F.col("annee") == F.lit(year)).orderBy(*order).limit(rules.ranking_size)
    # The window runs over at most ranking_size rows left by the limit.
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "code_postal",
        F.col("mois").cast("int").alias("mois"),
        "prix_m2_median",
        "prix_m2_moyen",
        "nb_transactions",
        "surface_moyenne",
    )


def top_by_median(stats: DataFrame, limit: int) -> DataFrame:
    """Districts ordered by median descending, ties by postal code, first ``limit``, with their rank."""
    order = [F.col("prix_m2_median").desc_nulls_first(), F.col("code_postal").asc()]
    top = stats.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "code_postal",
        "prix_m2_median",
        "prix_m2_moyen",
        "nb_transactions",
        "surface_moyenne",
    )


def _fixed(value: Column, fmt: str, width: int, digits: int | None = None) -> Column:
    """Format a value right-aligned; decimals are rounded half to even first; null gives blanks."""
    shown = value if digits is None else F.bround(value, digits).cast("double")
    return F.when(value.isNotNull(), F.format_string(fmt, shown)).otherwise(F.lit(" " * width))


def report_lines(ranking: DataFrame) -> DataFrame:
    """One fixed-width text line per ranked row.

    Layout: code (left, 10) | median (15, no decimals) | mean (15, no decimals)
    | transactions (7) | mean area (8, one decimal) followed by ' m²'.
    """
    line = F.concat(
        _fixed(F.col("code_postal"), "%-10s", 10),
        F.lit(" | "),
        _fixed(F.col("prix_m2_median"), "%15.0f", 15, 0),
        F.lit(" | "),
        _fixed(F.col("prix_m2_moyen"), "%15.0f", 15, 0),
        F.lit(" | "),
        _fixed(F.col("nb_transactions"), "%7d", 7),
        F.lit(" | "),
        _fixed(F.col("surface_moyenne"), "%8.1f", 8, 1),
        F.lit(" m²"),
    )
    return ranking.select("rank", line.alias("line"))


# DuckDB statements of the ranking and report over a district price table.
def ranking_sql(table: str = "prix_m2_arrondissement", year: int = 2023) -> str:
    order = "prix_m2_median DESC NULLS FIRST, code_postal, mois"
    return f"""SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, code_postal,
       CAST(mois AS INTEGER) AS mois, prix_m2_median, prix_m2_moyen, nb_transactions, surface_moyenne
FROM {table} WHERE annee = {year}
ORDER BY {order}
LIMIT 20"""


def report_sql(table: str = "prix_m2_arrondissement", year: int = 2023) -> str:
    def fixed(col: str, fmt: str, width: int, digits: int | None) -> str:
        value = col if digits is None else f"CAST(round_even({col}, {digits}) AS DOUBLE)"
        return f"COALESCE(printf('{fmt}', {value}), repeat(' ', {width}))"

    line = " || ' | ' || ".join(
        [
            "COALESCE(printf('%-10s', code_postal), repeat(' ', 10))",
            fixed("prix_m2_median", "%15.0f", 15, 0),
            fixed("prix_m2_moyen", "%15.0f", 15, 0),
            fixed("nb_transactions", "%7d", 7, None),
            fixed("surface_moyenne", "%8.1f", 8, 1),
        ]
    )
    return f"SELECT rank, {line} || ' m²' AS line FROM ({ranking_sql(table, year)}) r"


MARKET_RANKING_SQL = ranking_sql()

MARKET_REPORT_SQL = report_sql()
