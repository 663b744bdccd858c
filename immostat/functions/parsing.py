"""Parsing of the raw text fields of a sale line.

Every function takes and returns a ``Column`` so the rules compile into the
scan's whole-stage code instead of running as Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostat.rules import DEFAULT_RULES, MarketRules

# A plain decimal: optional sign, digits, then optionally a point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FIVE_DIGITS = r"^[0-9]{5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_number(c: Column | str) -> Column:
    """Number denoted by a text, or null.

    The text, trimmed of spaces, must be a plain decimal; 'NaN', 'inf', empty
    strings and text with inner spaces give null, so no NaN ever reaches a
    comparison.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.cast("double"))


def whole_number(c: Column | str) -> Column:
    """Integer value of a text holding a whole number, else null."""
    v = lenient_number(c)
    return F.when((v == F.floor(v)) & (F.abs(v) <= 2147483647), v.cast("int"))


def iso_date(c: Column | str) -> Column:
    """Date of a valid ``yyyy-MM-dd`` text; impossible dates and other layouts give null."""
    t = _col(c)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def normalise_postal_code(c: Column | str) -> Column:
    """Text before the first '.', left-padded with zeros to five characters.

    Codes of five characters or more are never cut (so '750151' stays as is),
    nothing is trimmed, and null stays null.
    """
    head = F.substring_index(_col(c), ".", 1)
    return F.when(F.length(head) < 5, F.lpad(head, 5, "0")).otherwise(head)


def district_number(code: Column | str, rules: MarketRules = DEFAULT_RULES) -> Column:
    """District of a normalised postal code (code - base) when inside the district range, else null."""
    code = _col(code)
    as_int = F.when(code.rlike(FIVE_DIGITS), code.cast("int"))
    return F.when(
        as_int.between(rules.postal_min, rules.postal_max), as_int - F.lit(rules.district_base)
    ).cast("int")


def postal_department(code: Column | str) -> Column:
    """Department label used for lake partitions: first two characters of the normalised code."""
    return F.substring(normalise_postal_code(code), 1, 2)


def normalise_header_name(c: Column | str) -> Column:
    """Header name as the jobs address it: lower-cased, spaces to '_', then trimmed.

    Replacement comes before trimming, so ' Code Postal' becomes '_code_postal'.
    """
    underscored = F.regexp_replace(F.lower(_col(c)), " ", "_")
    return F.regexp_replace(underscored, r"^\s+|\s+$", "")
