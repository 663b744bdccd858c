"""Bitmaps over hashes: small enough to send to every task, exact enough to spare most rows a shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A bitmap function's bitmap holds so many bits.
BITMAP_BITS = 32768
#: Largest set of bitmaps, 64 MB. Beyond it more rows are let through; results stay the same.
MAX_BITS = 1 << 29


def size_for(rows: int, bits_per_row: int = 8) -> int:
    """Number of bits for so many rows, a power of two."""
    return min(MAX_BITS, max(BITMAP_BITS, 1 << math.ceil(math.log2(max(1, rows) * bits_per_row))))


def bitmaps(bits: DataFrame, *groups: str) -> DataFrame:
    """Bitmaps of the column ``bit``: ``groups``, bucket, bitmap."""
    return bits.groupBy(*groups, F.expr(f"bit div {BITMAP_BITS}").alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("bit") % BITMAP_BITS).alias("bitmap")
    )


def with_hit(rows: DataFrame, bit: Column, found: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the row's ``bit`` is set in ``found`` (bucket, bitmap; at most ``MAX_BITS`` bits)."""
    position = F.col("_bit") % BITMAP_BITS
    byte = F.substring("_bitmap", (F.floor(position / 8) + 1).cast("int"), F.lit(1))
    is_set = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    small = F.broadcast(found.select(F.col("bucket").alias("_bucket"), F.col("bitmap").alias("_bitmap")))
    return (
        rows.withColumn("_bit", bit)
        .join(small, F.expr(f"_bit div {BITMAP_BITS} = _bucket"), "left")
        .withColumn(name, F.coalesce(is_set, F.lit(False)))
        .drop("_bit", "_bucket", "_bitmap")
    )
