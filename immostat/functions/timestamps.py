"""Run timestamps as wall-clock literals, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_literal(ts: datetime) -> Column:
    """``timestamp_ntz`` literal holding ``ts``'s wall-clock value to the microsecond."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
