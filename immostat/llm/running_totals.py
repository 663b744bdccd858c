"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The order column is a 64-bit hash; its upper 12 bits cut each group into 4,096 cells.
CELL_SHIFT = 52


def with_starts(rows: DataFrame, group: str, order: str, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` must hold a well-spread 64-bit hash. A group is cut into cells by that hash: a window
    runs within each cell, and each cell starts at the total of the cells before it, so no task gets
    a whole group. A null group is a group of its own. Rows equal in every column follow each other.
    """
    work = rows.withColumns({"_cell": F.shiftright(order, CELL_SHIFT), "_value": value})
    inner = Window.partitionBy(group, "_cell").orderBy(order, *[c for c in rows.columns if c not in (group, order)])
    placed = work.withColumn(
        "_before", F.coalesce(F.sum("_value").over(inner.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    cells = work.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_of")).agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("_offset", F.coalesce(F.sum("_total").over(earlier), F.lit(0)))
    joined = placed.join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
    return joined.select(*rows.columns, (F.col("_offset") + F.col("_before")).alias(name))
