"""Postal codes for sale lines that lack a valid one, from lines of the same street or commune."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.functions.parsing import FIVE_DIGITS, normalise_postal_code
from immostat.operators.cleaning import KEEP_INPUTS, keep_condition, with_sale_columns
from immostat.rules import DEFAULT_RULES, MarketRules


def _most_frequent(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The most frequent code of each key, the smallest of equally frequent ones, as ``name``."""
    summed = counts.where(" and ".join(f"{k} is not null" for k in keys)).groupBy(*keys, "_code").agg(F.sum("_lines").alias("_lines"))
    best = summed.groupBy(*keys).agg(F.min(F.struct(-F.col("_lines"), "_code")).alias("_best"))
    return best.select(*keys, F.col("_best._code").alias(name))


def postal_code_repair(raw: DataFrame, rules: MarketRules = DEFAULT_RULES) -> DataFrame:
    """Every line with a missing or malformed postal code, with the code that its street or commune mostly has.

    ``basis`` says where the code comes from, ``recovered`` whether the cleaning rules keep the line with it.
    Codes are counted per street first, so both tables of codes are small beside the lines.
    """
    raw = with_sale_columns(raw, [*KEEP_INPUTS, "id_mutation", "code_commune", "adresse_code_voie"])
    code = normalise_postal_code("code_postal")
    valid = F.coalesce(code.rlike(FIVE_DIGITS) & (code != "00000"), F.lit(False))
    counts = raw.where(valid).groupBy("code_commune", "adresse_code_voie", code.alias("_code")).agg(F.count("*").alias("_lines"))
    found = (
        raw.where(~valid)
        .join(_most_frequent(counts, ["code_commune", "adresse_code_voie"], "_street"), ["code_commune", "adresse_code_voie"], "left")
        .join(_most_frequent(counts, ["code_commune"], "_commune"), ["code_commune"], "left")
        .withColumns({"raw_code": F.col("code_postal"), "code_postal": F.coalesce("_street", "_commune")})
    )
    basis = F.when(F.col("_street").isNotNull(), "street").when(F.col("_commune").isNotNull(), "commune")
    return found.select(
        "id_mutation", "raw_code", "code_commune", "adresse_code_voie", "code_postal", basis.alias("basis"),
        keep_condition(rules).alias("recovered"),
    )
