"""A short stand-in for a whole line, for comparing lines without moving their text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_digest(columns: list[str]) -> Column:
    """SHA-256 of all values. Each is written with its length, and null as '-', so only equal lines are written alike."""
    texts = [F.col(c).cast("string") for c in columns]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*written).cast("binary"), 256))
