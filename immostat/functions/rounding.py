"""Rounding to the decimal scales of the stored tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up(c: Column, scale: int, precision: int) -> Column:
    """Round half away from zero to ``scale`` places and type as ``decimal(precision, scale)``.

    Doubles are converted through their shortest decimal text, so a ratio whose
    exact value is 1.005 rounds to 1.01 like the exact arithmetic would. A number too large for the type gives
    null, so that one implausible price does not end a run over all the others.
    """
    return F.round(c, scale).try_cast(f"decimal({precision},{scale})")
