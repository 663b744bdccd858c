"""Keyed merge (upsert) of a batch into a stored table.

Plain Parquet has no MERGE: the merged table is computed as one full outer
join and published as a new version by the caller. Rows are matched on the
key; a key present in the batch takes the batch's measures (even nulls) and
the run timestamp, a key only in the target keeps its row, a new key is
inserted.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.functions.timestamps import timestamp_literal


class BatchKeyError(ValueError):
    """Raised when a batch has null or repeated keys."""


def check_batch_keys(batch: DataFrame, keys: list[str]) -> None:
    """Reject a batch whose keys are null or repeated (one small aggregate over the batch)."""
    null_keys = F.count_if(reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys]))
    row = batch.agg(
        F.count(F.lit(1)).alias("n"),
        null_keys.alias("nulls"),
        F.count_distinct(F.struct(*keys)).alias("distinct"),
    ).first()
    if row["nulls"]:
        raise BatchKeyError(f"batch has {row['nulls']} rows with a null key among {keys}")
    if row["distinct"] != row["n"]:
        raise BatchKeyError(f"batch has {row['n'] - row['distinct']} repeated keys among {keys}")


def keyed_merge(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    measures: list[str],
    run_ts: datetime | None,
    keep_columns: list[str] | None = None,
    stamp_column: str = "updated_at",
) -> DataFrame:
    """Target after merging ``batch`` on ``keys``.

    ``measures`` are replaced from the batch for matched keys; ``keep_columns``
    keep the target's value for matched keys and take the batch's for new
    keys. Merged and inserted rows get ``stamp_column`` = ``run_ts``, or the
    batch's own ``stamp_column`` when ``run_ts`` is None. The output has the
    target's columns in the target's order.
    """
    keep_columns = list(keep_columns or [])
    stamp_cols = [stamp_column] if run_ts is None else []
    t = target.withColumn("_in_t", F.lit(True))
    b = batch.select(*keys, *keep_columns, *measures, *stamp_cols).withColumn("_in_b", F.lit(True))
    b = b.select(*[F.col(c).alias(f"_b_{c}") for c in b.columns])
    on = [t[k] == b[f"_b_{k}"] for k in keys]
    j = t.join(b, on, "full_outer")
    in_b = F.coalesce(F.col("_b__in_b"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
        elif c in keep_columns:
            out.append(F.when(in_t, F.col(c)).otherwise(F.col(f"_b_{c}")).alias(c))
        elif c in measures:
            out.append(F.when(in_b, F.col(f"_b_{c}")).otherwise(F.col(c)).alias(c))
        elif c == stamp_column:
            stamp = F.col(f"_b_{c}") if run_ts is None else timestamp_literal(run_ts)
            out.append(F.when(in_b, stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(in_t, F.col(c)).alias(c))
    return j.select(*out)


def merge_counts(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Inserted and updated batch keys, and their sum (the rows processed)."""
    t = target.select(*keys).distinct().withColumn("_hit", F.lit(True))
    b = batch.select(*keys).join(t, keys, "left")
    return b.agg(
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("inserted"),
        F.count_if(F.col("_hit")).cast("bigint").alias("updated"),
    ).withColumn("rows_processed", F.col("inserted") + F.col("updated"))
