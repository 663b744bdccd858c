"""Exact per-group medians that scale with skewed groups.

Spark's exact ``median``/``percentile`` aggregates keep every value of a group
in one task's memory, which breaks when one group holds a large share of the
rows. This operator finds exact order statistics with a global sort instead:

1. The (group, value) projection is range-partitioned and sorted by
   (group, value, tiebreak). The tiebreak is a per-row id taken before the
   shuffle, so even many identical copies of one value are spread over
   several tasks; a hot group simply spans more partitions.
2. The sorted projection is checkpointed to the shared checkpoint folder, so
   every later read sees the same order and positions (and lost executors do
   not force a re-sort with different range bounds).
3. Each row's id encodes its partition and its offset inside the partition.
   A tiny aggregate per (partition, group) gives counts and first ids; a
   running sum over partitions yields each group's global offsets, and from
   them the ids of the middle row(s) of every group.
4. The middle rows are fetched with a join on id (broadcast when the target
   list is provably small) and averaged.

Sums, minima and maxima are aggregated from the same per-partition blocks, so
one sort of a narrow projection yields every statistic of a group.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from immostat.sources.storage import shared_dir

# monotonically_increasing_id() = partition index << 33 | row offset in the partition
_OFFSET_BITS = 33
# Largest middle-row list broadcast to the sorted rows; beyond it a shuffle join is used.
BROADCAST_TARGET_ROWS = 500_000
# Holds the shortest decimal text of every value from 10 to 1e18, and of smaller ones to 16 places.
EXACT = "decimal(34,16)"


def group_stats(
    df: DataFrame,
    keys: list[str],
    value: str,
    sum_columns: list[str] | None = None,
    quantiles: list[float] | None = None,
) -> DataFrame:
    """Count, sum, min, max and exact median of ``value`` per group of ``keys``.

    ``quantiles`` adds a column ``value_q<i>`` per requested fraction, the
    continuous quantile (interpolating between the two neighbouring values,
    as ``percentile_cont`` does).

    ``median_exact`` is the median as a decimal: the mean of two middle values is not rounded to a double, so a
    median that lies on half a cent can be told from one just below it. It is null where a value has more than 18
    digits before the point.

    Rows whose value is null are ignored, as SQL aggregates do. Null keys form
    their own groups. With no keys the result is one row over the whole input
    (count 0 and null statistics when it is empty).
    ``sum_columns`` are summed per group (exactly for decimals).
    """
    spark = df.sparkSession
    shared_dir(spark)
    sum_columns = list(sum_columns or [])
    keys = list(keys)
    synthetic = not keys
    if synthetic:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    proj = df.where(F.col(value).isNotNull()).select(
        *[F.col(k) for k in keys], F.col(value).alias("_v"), *[F.col(c) for c in sum_columns]
    )
    proj = proj.withColumn("_tb", F.monotonically_increasing_id())
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col("_v").asc(), F.col("_tb").asc()]
    ranked = (
        proj.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
        .drop("_tb")
        .checkpoint(eager=True)
    )

    pid = F.shiftright(F.col("_rid"), _OFFSET_BITS)
    blocks = ranked.groupBy(pid.alias("_pid"), *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_rid").alias("_r0"),
        F.sum("_v").alias("_s"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
        *[F.sum(c).alias(f"_sum_{c}") for c in sum_columns],
    )
    # A group spans at most a few partitions, so these windows hold few rows each.
    wk = Window.partitionBy(*keys)
    before = wk.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumns(
        {
            "_off": F.coalesce(F.sum("_n").over(before), F.lit(0)),
            "_tot": F.sum("_n").over(wk),
        }
    )
    # Wanted positions (0-based): the two middle rows, and the two neighbours of each quantile.
    fractions = [0.5] + list(quantiles or [])
    wanted = []
    for i, q in enumerate(fractions):
        pos = F.lit(q) * (F.col("_tot") - 1)
        wanted += [(i, "lo", F.floor(pos)), (i, "hi", F.ceil(pos))]

    def target(i, side, pos):
        inside = (pos >= F.col("_off")) & (pos < F.col("_off") + F.col("_n"))
        rid = F.col("_r0") + pos - F.col("_off")
        return F.when(inside, F.struct(F.lit(i).alias("_q"), F.lit(side).alias("_side"), rid.alias("_rid")))

    found = F.filter(F.array(*[target(i, side, pos) for i, side, pos in wanted]), lambda x: x.isNotNull())
    targets = blocks.select(F.explode(found).alias("_t")).select("_t.*")
    n_targets = targets.count()
    fetch = F.broadcast(targets) if n_targets <= BROADCAST_TARGET_ROWS else targets
    picked = ranked.join(fetch, "_rid")

    def at(i, side):
        return F.max(F.when((F.col("_q") == i) & (F.col("_side") == side), F.col("_v")))

    middles = picked.groupBy(*[F.col(k).alias(f"_m_{k}") for k in keys]).agg(
        ((at(0, "lo") + at(0, "hi")) / 2).alias("value_median"),
        ((at(0, "lo").try_cast(EXACT) + at(0, "hi").try_cast(EXACT)) * F.lit(Decimal("0.5"))).alias("median_exact"),
        *[at(i, side).alias(f"_{side}{i}") for i in range(1, len(fractions)) for side in ("lo", "hi")],
    )

    totals = blocks.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        F.sum("_s").alias("value_sum"),
        F.min("_lo").alias("value_min"),
        F.max("_hi").alias("value_max"),
        *[F.sum(f"_sum_{c}").alias(f"sum_{c}") for c in sum_columns],
    )
    on = [totals[k].eqNullSafe(middles[f"_m_{k}"]) for k in keys]
    quantile_cols = []
    for i in range(1, len(fractions)):
        pos = F.lit(fractions[i]) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        quantile_cols.append(
            (F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"value_q{i - 1}")
        )
    out = totals.join(middles, on).select(
        *keys,
        "n",
        "value_sum",
        "value_min",
        "value_max",
        "value_median",
        "median_exact",
        *[f"sum_{c}" for c in sum_columns],
        *quantile_cols,
    )
    if synthetic:
        # A global statistic has exactly one row, even for an empty input.
        out = out.agg(
            F.coalesce(F.max("n"), F.lit(0)).alias("n"),
            *[F.max(c).alias(c) for c in ["value_sum", "value_min", "value_max", "value_median", "median_exact"]],
            *[F.max(f"sum_{c}").alias(f"sum_{c}") for c in sum_columns],
            *[F.max(f"value_q{i}").alias(f"value_q{i}") for i in range(len(fractions) - 1)],
        )
    return out
