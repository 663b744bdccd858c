"""Dealing groups of documents to shards of equal bytes by longest-processing-time scheduling."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.running_totals import with_starts
from immostat.llm.tables import stored, table

SHARDS = 8
#: A group above one 1,024th of a shard's share is dealt by itself; smaller ones travel in bundles.
GRAIN = 1024


def deal(loads: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Largest load first, each to the shard with the least so far; ties to the smaller name or shard."""
    heap = [(0, shard) for shard in range(shards)]
    dealt = {}
    for size, name in sorted(loads, key=lambda x: (-x[0], x[1])):
        held, shard = heap[0]
        dealt[name] = shard
        heapq.heapreplace(heap, (held + size, shard))
    return dealt


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shard and slot: id, size, text_crc32, shard, slot.

    Equal texts stay together; a null text counts as empty. Size is the text's UTF-8 bytes plus one.
    Groups larger than a 1,024th of a shard's share are scheduled one by one: there are at most 1,024
    of them for each shard. All others are first gathered by hash into as many bundles, and a bundle
    is scheduled like a group. So the driver's heap never sees more than 2,048 loads a shard.
    Slots run from 0 without gaps in each shard, in an order given by a hash.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = stored(
        docs.select(
            docs[id_col].alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
        ),
        "shard_sizes",
    )
    groups = stored(rows.groupBy("text_group").agg(F.sum("size").alias("size")), "shard_groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    bundle = F.pmod("text_group", F.lit(shards * GRAIN))
    alone = F.col("size") * shards * GRAIN > total
    name = F.when(alone, F.concat(F.lit("g"), F.col("text_group"))).otherwise(F.concat(F.lit("b"), bundle))
    loads = groups.groupBy(name.alias("load")).agg(F.sum("size").alias("size")).collect()
    dealt = deal([(r["size"], r["load"]) for r in loads], shards)
    # At most 2 * shards * GRAIN rows.
    plan = docs.sparkSession.createDataFrame(list(dealt.items()), "load string, shard int")
    large = F.broadcast(plan.withColumnsRenamed({"load": "load_g", "shard": "shard_g"}))
    small = F.broadcast(plan.withColumnsRenamed({"load": "load_b", "shard": "shard_b"}))
    placed = (
        rows.join(large, F.concat(F.lit("g"), F.col("text_group")) == F.col("load_g"), "left")
        .join(small, F.concat(F.lit("b"), bundle) == F.col("load_b"), "left")
        .select("id", "size", "text_crc32", F.coalesce("shard_g", "shard_b").alias("shard"))
        .withColumn("place", F.xxhash64("id", "text_crc32", "size"))
    )
    return with_starts(placed, "shard", "place", F.lit(1), "slot").drop("place")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt to eight shards of near equal bytes, equal texts together."""
    return assign_shards(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
