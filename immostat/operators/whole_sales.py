"""Sales as a whole: every line of a sale of several flats repeats the sale's full price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.functions.digests import line_digest
from immostat.functions.parsing import iso_date, lenient_number
from immostat.operators.cleaning import annotate, area_ok, keep_condition, price_ok, with_sale_columns
from immostat.rules import DEFAULT_RULES, MarketRules


def _anywhere(rules: MarketRules) -> Column:
    """The keep rule without its postal part: a flat sold anywhere for a plausible price and area."""
    price, area = lenient_number("valeur_fonciere"), lenient_number("surface_reelle_bati")
    segment = (F.col("type_local") == rules.property_type) & (F.col("nature_mutation") == rules.sale_nature)
    return F.coalesce(segment & area_ok(area, rules) & price_ok(price, rules), F.lit(False))


def _whole_sales(raw: DataFrame, kept: Column, rules: MarketRules) -> DataFrame:
    """One row per sale with a kept line, with the place of its kept lines.

    Exact copies of a line count once. Only kept lines are shuffled, each as a digest and the values used here.
    """
    lines = annotate(raw.where(kept).withColumn("_line", line_digest(raw.columns)), rules).select(
        "id_mutation", "_line", "_cp", iso_date("date_mutation").alias("_date"), "_price", "_area",
        lenient_number("longitude").alias("_east"), lenient_number("latitude").alias("_north"),
    )
    sales = lines.distinct().groupBy("id_mutation").agg(
        F.min("_cp").alias("code_postal"),
        F.min("_date").alias("date_mutation"),
        F.count(F.lit(1)).alias("flats"),
        F.max("_price").alias("valeur_fonciere"),
        F.sum("_area").alias("surface_totale"),
        F.max("_east").alias("longitude"),
        F.max("_north").alias("latitude"),
    )
    return sales.withColumn("prix_m2", F.col("valeur_fonciere") / F.col("surface_totale"))


def sale_unit_prices(raw: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Per sale with a kept line: flats, lines, the shared price and the price per m² of all flats together."""
    raw = with_sale_columns(raw, ["longitude", "latitude"])
    lines = raw.select(F.col("id_mutation").alias("_id"), line_digest(raw.columns).alias("_line")).distinct()
    counts = lines.groupBy("_id").agg(F.count(F.lit(1)).alias("sale_lines"))
    sales = _whole_sales(raw, keep_condition(rules), rules)
    return sales.join(counts, sales["id_mutation"].eqNullSafe(counts["_id"])).select(
        "id_mutation", "code_postal", "date_mutation", "flats", "sale_lines", "valeur_fonciere", "surface_totale", "prix_m2"
    )


def single_flats(raw: DataFrame, rules: MarketRules = DEFAULT_RULES, anywhere: bool = False) -> DataFrame:
    """Sales of one flat, with its longitude and latitude; of the whole country with ``anywhere``, else of Paris."""
    kept = _anywhere(rules) if anywhere else keep_condition(rules)
    return _whole_sales(with_sale_columns(raw, ["longitude", "latitude"]), kept, rules).where("flats = 1")
