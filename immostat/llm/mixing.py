"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is a row of equal blocks of words. Each block goes to the source with the highest quotient of
target and blocks held so far, which gives every output shard whole numbers of blocks per source. A
source lays its documents in a seeded order and deals out consecutive blocks of that order, starting
again at the front when the mix asks for more than it has.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.running_totals import with_starts
from immostat.llm.tables import stored, table

BLOCK_WORDS = 64
SHARDS = 8
MAX_REPEATS = 2
TOTAL_SHARE = 1.5
WORD = r"[^\x20\x09-\x0D]+"


def capped_targets(weights: list[float], sizes: list[int], total: float, repeats: float = MAX_REPEATS) -> list[float]:
    """Share ``total`` by weight; no target exceeds ``repeats`` times its size, the excess is shared again."""
    targets = [0.0] * len(weights)
    open_, left = set(range(len(weights))), float(total)
    while open_:
        weight = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / weight if weight else 0.0 for i in open_}
        full = {i for i in open_ if share[i] > repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else share[i]
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def apportion(targets: list[float], seats: int) -> list[int]:
    """Sainte-Laguë: each seat goes to the highest ``target / (2 * seats held + 1)``, ties to the first.

    Seats that are certain are given at once, so the heap runs for at most as many seats as targets.
    """
    total, given = sum(targets), [0] * len(targets)
    if total <= 0:
        return given
    if seats > len(targets) / 2:
        divisor = total / (seats - len(targets) / 2) * (1 + 1e-9)
        given = [int(t / divisor + 0.5) for t in targets]
    heap = [(-t / (2 * n + 1), i) for i, (t, n) in enumerate(zip(targets, given, strict=True)) if t > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(given)):
        _, i = heap[0]
        given[i] += 1
        heapq.heapreplace(heap, (-targets[i] / (2 * given[i] + 1), i))
    return given


def mix(
    docs: DataFrame,
    weights: Callable[[list[str | None]], list[float]],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    total_share: float = TOTAL_SHARE,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of every document.

    ``weights`` gets the sources in code-point order, null last, and returns their weights; as this
    is a table that people write, one row per source goes through the driver. The mix holds
    ``total_share`` times all words. Returns id, source, size, source_size, target, taken, shard (where
    the document's first taken word lies; null if none), place (in the seeded order of its source) and
    rounds (how often the source is taken whole).

    A null text has no words. A document's words are taken whole but for the last block of its
    source. Equal rows are laid next to each other, so every run takes the same words.
    """
    sized = stored(
        docs.select(
            docs[id_col].alias("id"),
            docs[source_col].cast("string").alias("source"),
            F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(docs[text_col]).alias("text_key"),
        ).withColumn("place", F.xxhash64(F.lit(seed), "id", "text_key")),
        "mix_sizes",
    )
    totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    sizes = [totals[s] for s in sources]
    targets = capped_targets(weights(sources), sizes, total_share * sum(sizes))
    blocks = round(sum(targets) / block_words)
    quotas = [apportion(targets, blocks * (k + 1) // shards) for k in range(shards)]
    plan = docs.sparkSession.createDataFrame(
        [
            (s, sizes[i], targets[i], min(quotas[-1][i] * block_words, MAX_REPEATS * sizes[i]), [q[i] for q in quotas])
            for i, s in enumerate(sources)
        ],
        "of string, source_size long, target double, wanted long, quotas array<long>",
    )
    placed = with_starts(sized, "source", "place", F.col("size"), "start")
    rest = F.when(F.col("source_size") > 0, F.col("wanted") % F.col("source_size")).otherwise(0)
    rounds = F.when(F.col("source_size") > 0, F.expr("wanted div source_size")).otherwise(0)
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    first_block = F.expr(f"start div {block_words}")
    return (
        placed.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))  # one row per source
        .withColumn("rounds", rounds.cast("long"))
        .withColumn("taken", (F.col("rounds") * F.col("size") + last).cast("long"))
        .withColumn("shard", F.size(F.filter("quotas", lambda q: q <= first_block)))
        .select(
            "id", "source", "size", "source_size", "target", "taken", "place", "rounds",
            F.when(F.col("taken") > 0, F.least("shard", F.lit(shards - 1))).alias("shard"),
        )
    )


def cycling_weights(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2, repeating."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def mixed_documents(docs: DataFrame, weights: Callable = cycling_weights, **options) -> DataFrame:
    """The mix as rows of ``docs``, whole texts only: a document comes as often as it is mostly taken.

    As every source is taken from the front of its seeded order, one place per source tells which
    documents get another copy; the texts themselves are not shuffled. Documents without words are
    not in the mix.
    """
    taken = mix(docs, weights, **options)
    last = F.when(2 * (F.col("taken") - F.col("rounds") * F.col("size")) >= F.col("size"), F.col("place"))
    cuts = (
        taken.where("size > 0")
        .groupBy(F.col("source").alias("of"))
        .agg(F.max("rounds").alias("rounds"), F.max(last).alias("last_place"))
    )
    text, source = docs[options.get("text_col", "text")], docs[options.get("source_col", "source")]
    rows = docs.select(
        F.struct("*").alias("row"),
        source.cast("string").alias("source"),
        F.xxhash64(F.lit(options.get("seed", 0)), docs[options.get("id_col", "doc_id")], F.xxhash64(text)).alias("place"),
        F.coalesce(text.rlike(WORD), F.lit(False)).alias("has_words"),
    )
    more = F.coalesce((F.col("place") <= F.col("last_place")).cast("int"), F.lit(0))
    return (
        rows.where("has_words")
        .join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("of")))  # one row per source
        .select("row", (F.col("rounds") + more).cast("int").alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    taken = mix(table(spark, data_dir, "documents"), cycling_weights)
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source", "shard")
