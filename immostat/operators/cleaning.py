"""Cleaning of raw sale lines: typing, segment filter and plausibility bounds.

A raw line is kept when it is a sale ('Vente') of an apartment in a Paris
district postal code with a plausible area and price. Every rule is a column
expression, so the whole cleaning step fuses into the scan stage and the
filters on raw columns reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat import sql_macros as M
from immostat.functions.parsing import (
    district_number,
    iso_date,
    lenient_number,
    normalise_postal_code,
    whole_number,
)
from immostat.functions.rounding import half_up
from immostat.rules import DEFAULT_RULES, MarketRules
from immostat.schemas import MONEY, PRICE

CLEAN_SALES_COLUMNS = [
    "id_mutation",
    "code_postal",
    "arrondissement",
    "date_mutation",
    "nom_commune",
    "valeur_fonciere",
    "surface_reelle_bati",
    "prix_m2",
]

# Order in which the cleaning rules are checked, then the label of kept lines.
REJECTION_REASONS = ["type", "nature", "postal_prefix", "postal_range", "area", "price", "kept"]


def with_sale_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add any missing text column as null, so files lacking a column still flow through."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df


def segment_condition(code: Column, rules: MarketRules = DEFAULT_RULES) -> Column:
    """Apartment sale with a normalised code starting with the Paris prefix (nulls fail)."""
    return (
        (F.col("type_local") == F.lit(rules.property_type))
        & (F.col("nature_mutation") == F.lit(rules.sale_nature))
        & code.startswith(rules.postal_prefix)
    )


def area_ok(area: Column, rules: MarketRules = DEFAULT_RULES) -> Column:
    return area.between(rules.area_min, rules.area_max)


def price_ok(price: Column, rules: MarketRules = DEFAULT_RULES) -> Column:
    return price > F.lit(rules.price_floor)


def annotate(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Add parsed helper columns ``_cp``, ``_district``, ``_price``, ``_area`` and ``_keep``."""
    df = with_sale_columns(
        df, ["type_local", "nature_mutation", "code_postal", "surface_reelle_bati", "valeur_fonciere"]
    )
    cp = normalise_postal_code("code_postal")
    out = df.withColumns(
        {
            "_cp": cp,
            "_price": lenient_number("valeur_fonciere"),
            "_area": lenient_number("surface_reelle_bati"),
        }
    )
    out = out.withColumn("_district", district_number(F.col("_cp"), rules))
    keep = (
        F.coalesce(segment_condition(F.col("_cp"), rules), F.lit(False))
        & F.col("_district").isNotNull()
        & F.coalesce(area_ok(F.col("_area"), rules), F.lit(False))
        & F.coalesce(price_ok(F.col("_price"), rules), F.lit(False))
    )
    return out.withColumn("_keep", keep)


# Raw columns the keep rule reads.
KEEP_INPUTS = ["type_local", "nature_mutation", "code_postal", "surface_reelle_bati", "valeur_fonciere"]


def keep_condition(rules: MarketRules = DEFAULT_RULES) -> Column:
    """Keep rule over raw columns, for filters and conditional counts.

    The frame must carry :data:`KEEP_INPUTS`; see :func:`with_sale_columns`.
    """
    cp = normalise_postal_code("code_postal")
    price = lenient_number("valeur_fonciere")
    area = lenient_number("surface_reelle_bati")
    return F.coalesce(
        segment_condition(cp, rules)
        & district_number(cp, rules).isNotNull()
        & area_ok(area, rules)
        & price_ok(price, rules),
        F.lit(False),
    )


def clean_sales(df: DataFrame, rules: MarketRules = DEFAULT_RULES, carry: list[str] | None = None) -> DataFrame:
    """Kept sales, typed, with district and price per square metre (a mean of ratios downstream).

    Repeated lines stay repeated; every kept line counts as one transaction.
    ``carry`` names extra input columns passed through unchanged (e.g. the
    delivered file a line came from).
    """
    df = with_sale_columns(df, ["id_mutation", "date_mutation", "nom_commune"])
    # The cheap string tests come first so that Parquet can skip on them.
    seg = df.where(
        (F.col("type_local") == rules.property_type) & (F.col("nature_mutation") == rules.sale_nature)
    )
    a = annotate(seg, rules).where(F.col("_keep"))
    return a.select(
        "id_mutation",
        F.col("_cp").alias("code_postal"),
        F.col("_district").alias("arrondissement"),
        iso_date("date_mutation").alias("date_mutation"),
        "nom_commune",
        F.col("_price").alias("valeur_fonciere"),
        F.col("_area").alias("surface_reelle_bati"),
        (F.col("_price") / F.col("_area")).alias("prix_m2"),
        *(carry or []),
    )


def cleaned_table_rows(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Kept sales in the layout of the stored cleaned-sales table (two-decimal measures, year)."""
    df = with_sale_columns(df, ["date_mutation", "nom_commune", "nombre_pieces_principales"])
    seg = df.where(
        (F.col("type_local") == rules.property_type) & (F.col("nature_mutation") == rules.sale_nature)
    )
    a = annotate(seg, rules).where(F.col("_keep"))
    d = iso_date("date_mutation")
    return a.select(
        d.alias("date_mutation"),
        "nature_mutation",
        half_up(F.col("_price"), 2, PRICE.precision).alias("valeur_fonciere"),
        F.col("_cp").alias("code_postal"),
        "nom_commune",
        "type_local",
        half_up(F.col("_area"), 2, MONEY.precision).alias("surface_reelle_bati"),
        whole_number("nombre_pieces_principales").alias("nombre_pieces_principales"),
        F.year(d).alias("annee"),
    )


def segment_counts(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Lines per normalised code among apartment sales whose code starts with the Paris prefix."""
    df = with_sale_columns(df, ["type_local", "nature_mutation", "code_postal"])
    cp = normalise_postal_code("code_postal")
    return (
        df.where(segment_condition(cp, rules))
        .groupBy(cp.alias("code_postal"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def rejection_reason(rules: MarketRules = DEFAULT_RULES) -> Column:
    """First rule a line annotated by :func:`annotate` fails, or 'kept'."""
    return (
        F.when(~F.coalesce(F.col("type_local") == rules.property_type, F.lit(False)), "type")
        .when(~F.coalesce(F.col("nature_mutation") == rules.sale_nature, F.lit(False)), "nature")
        .when(~F.coalesce(F.col("_cp").startswith(rules.postal_prefix), F.lit(False)), "postal_prefix")
        .when(F.col("_district").isNull(), "postal_range")
        .when(~F.coalesce(area_ok(F.col("_area"), rules), F.lit(False)), "area")
        .when(~F.coalesce(price_ok(F.col("_price"), rules), F.lit(False)), "price")
        .otherwise("kept")
    )


def rejected_rows_by_reason(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Lines per first failed rule; all seven reasons are listed, zero when unused.

    One global aggregate of conditional counts (partial per task, one row to
    merge) is unpivoted into rows, so no shuffle of lines is needed.
    """
    a = annotate(df, rules).withColumn("_reason", rejection_reason(rules))
    counts = a.agg(
        *[F.count_if(F.col("_reason") == r).alias(r) for r in REJECTION_REASONS]
    )
    stack = ", ".join(f"'{r}', `{r}`" for r in REJECTION_REASONS)
    return counts.selectExpr(f"stack({len(REJECTION_REASONS)}, {stack}) AS (reason, lines)")


def outlier_quarantine(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Segment lines in the district range that fail only the area or price bounds, with the reason."""
    seg = with_sale_columns(df, ["id_mutation"]).where(
        (F.col("type_local") == rules.property_type) & (F.col("nature_mutation") == rules.sale_nature)
    )
    a = annotate(seg, rules).where(F.col("_district").isNotNull())
    bad_area = ~F.coalesce(area_ok(F.col("_area"), rules), F.lit(False))
    bad_price = ~F.coalesce(price_ok(F.col("_price"), rules), F.lit(False))
    reason = F.when(bad_area & bad_price, "both").when(bad_area, "area").when(bad_price, "price")
    return (
        a.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "id_mutation",
            F.col("_cp").alias("code_postal"),
            "valeur_fonciere",
            "surface_reelle_bati",
            "reason",
        )
    )


def postal_code_table(df: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """One row per distinct raw postal-code text with its normalised code, district and line count."""
    counts = with_sale_columns(df, ["code_postal"]).groupBy(F.col("code_postal").alias("raw_code")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    cp = normalise_postal_code("raw_code")
    return counts.select(
        "raw_code", cp.alias("code_postal"), district_number(cp, rules).alias("arrondissement"), "lines"
    )


def measure_cast_table(df: DataFrame) -> DataFrame:
    """Distinct raw price and area texts with the number each denotes and their line counts."""
    df = with_sale_columns(df, ["valeur_fonciere", "surface_reelle_bati"])
    pairs = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("valeur_fonciere").alias("column_name"), F.col("valeur_fonciere").alias("raw_value")),
                F.struct(
                    F.lit("surface_reelle_bati").alias("column_name"), F.col("surface_reelle_bati").alias("raw_value")
                ),
            )
        ).alias("p")
    ).select("p.*")
    counts = pairs.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("column_name", "raw_value", lenient_number("raw_value").alias("value"), "lines")


# DuckDB statements of what the cleaning queries return, over the raw table ``mutations``.
_CP = M.postal("code_postal")

CLEAN_SALES_SQL = f"""WITH {M.cleaned_sales_cte()}
SELECT id_mutation, code_postal, CAST(arrondissement AS INTEGER) AS arrondissement, date_mutation, nom_commune,
       valeur_fonciere, surface_reelle_bati, prix_m2
FROM clean"""

POSTAL_CODE_TABLE_SQL = f"""SELECT raw_code, {M.postal('raw_code')} AS code_postal,
       CAST({M.district(M.postal('raw_code'))} AS INTEGER) AS arrondissement, lines
FROM (SELECT code_postal AS raw_code, COUNT(*) AS lines FROM mutations GROUP BY code_postal) t"""

MEASURE_CAST_TABLE_SQL = f"""SELECT column_name, raw_value, {M.number('raw_value')} AS value, COUNT(*) AS lines
FROM (SELECT 'valeur_fonciere' AS column_name, valeur_fonciere AS raw_value FROM mutations
      UNION ALL SELECT 'surface_reelle_bati', surface_reelle_bati FROM mutations) t
GROUP BY column_name, raw_value"""

SEGMENT_COUNTS_SQL = f"""SELECT {_CP} AS code_postal, COUNT(*) AS lines
FROM mutations
WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND starts_with({_CP}, '75')
GROUP BY 1"""

CLEANED_TABLE_ROWS_SQL = f"""WITH {M.cleaned_sales_cte()}
SELECT date_mutation, nature_mutation, {M.money('valeur_fonciere', 15)} AS valeur_fonciere, code_postal, nom_commune,
       type_local, {M.money('surface_reelle_bati')} AS surface_reelle_bati,
       CAST(CASE WHEN {M.number('nombre_pieces_principales')} = floor({M.number('nombre_pieces_principales')})
            THEN {M.number('nombre_pieces_principales')} END AS INTEGER) AS nombre_pieces_principales,
       CAST(year(date_mutation) AS INTEGER) AS annee
FROM clean"""

_ANNOTATED = f"""(SELECT *, {_CP} AS cp, {M.district(_CP)} AS district,
        {M.number('valeur_fonciere')} AS price, {M.number('surface_reelle_bati')} AS area
 FROM mutations)"""

REJECTED_ROWS_BY_REASON_SQL = f"""WITH r AS (
  SELECT CASE
    WHEN type_local IS DISTINCT FROM 'Appartement' THEN 'type'
    WHEN nature_mutation IS DISTINCT FROM 'Vente' THEN 'nature'
    WHEN cp IS NULL OR NOT starts_with(cp, '75') THEN 'postal_prefix'
    WHEN district IS NULL THEN 'postal_range'
    WHEN area IS NULL OR area < 9 OR area > 500 THEN 'area'
    WHEN price IS NULL OR price <= 10000 THEN 'price'
    ELSE 'kept' END AS reason
  FROM {_ANNOTATED} a)
SELECT reasons.reason, COALESCE(COUNT(r.reason), 0) AS lines
FROM (VALUES ('type'), ('nature'), ('postal_prefix'), ('postal_range'), ('area'), ('price'), ('kept')) reasons(reason)
LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason"""

OUTLIER_QUARANTINE_SQL = f"""SELECT id_mutation, cp AS code_postal, valeur_fonciere, surface_reelle_bati,
  CASE WHEN bad_area AND bad_price THEN 'both' WHEN bad_area THEN 'area' ELSE 'price' END AS reason
FROM (SELECT *, (area IS NULL OR area < 9 OR area > 500) AS bad_area, (price IS NULL OR price <= 10000) AS bad_price
      FROM {_ANNOTATED} a
      WHERE type_local = 'Appartement' AND nature_mutation = 'Vente' AND district IS NOT NULL) q
WHERE bad_area OR bad_price"""
