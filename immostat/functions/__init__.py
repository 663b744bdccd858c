"""Column expressions used across the jobs (all JVM-side, no Python UDFs)."""

from immostat.functions.parsing import (
    district_number,
    iso_date,
    lenient_number,
    normalise_header_name,
    normalise_postal_code,
    postal_department,
    whole_number,
)
from immostat.functions.rounding import half_up

__all__ = [
    "district_number",
    "half_up",
    "iso_date",
    "lenient_number",
    "normalise_header_name",
    "normalise_postal_code",
    "postal_department",
    "whole_number",
]
