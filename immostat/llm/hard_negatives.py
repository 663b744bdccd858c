"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Vectors become whole numbers, so scores are exact and ties are real. Inner products are taken in a residue
number system: both matrices are reduced modulo several small primes and multiplied in float32, where such
products are exact, and the Chinese remainder theorem gives the signed scores back.

Rows are dealt to blocks of bounded size, and every anchor visits every block. Only an anchor's best rows of a
block leave it; a window over these picks the best of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.llm.tables import stored

#: A component x becomes the whole number floor(SCALE * x).
SCALE = 256
#: Positives of an anchor, negatives of each positive, and the scores of these in percent of the positive's.
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Odd primes whose product exceeds 2 ** 63. Remainders lie between -125 and 125.
PRIMES = (251, 241, 239, 233, 229, 227, 223, 211)
#: So many products of two remainders add up exactly in float32.
EXACT_TERMS = 1024
#: Vectors whose components add up to more than this take no part: their scores may not fit 64 bits.
MOST_WEIGHT = 1 << 30
#: Components in a block of rows, and anchors scored at a time.
BLOCK_COMPONENTS = 1 << 20
ANCHORS_AT_ONCE = 64


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between -(prime - 1) / 2 and (prime - 1) / 2."""
    half = prime // 2
    return np.mod(values + half, prime) - half


class Residues:
    """A matrix of whole numbers, reduced modulo each prime when first asked for."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = numbers
        self.weight = int(np.abs(numbers).sum(1).max(initial=0))
        self.largest = int(np.abs(numbers).max(initial=0))
        self._reduced: dict[int, np.ndarray] = {}

    def modulo(self, prime: int) -> np.ndarray:
        if prime not in self._reduced:
            self._reduced[prime] = _centred(self.numbers, prime).astype(np.float32)
        return self._reduced[prime]


def exact_products(left: Residues, right: Residues) -> np.ndarray:
    """Inner products of all rows of two matrices as 64-bit integers.

    So many primes are used as it takes for their product to exceed twice the largest possible score.
    """
    scores = np.zeros((len(left.numbers), len(right.numbers)), np.int64)
    product, width = 1, left.numbers.shape[1]
    for prime in PRIMES:
        if product > 2 * left.weight * right.largest:
            break
        a, b = left.modulo(prime), right.modulo(prime)
        remainder = np.zeros(scores.shape, np.int64)
        for at in range(0, width, EXACT_TERMS):
            remainder += (a[:, at : at + EXACT_TERMS] @ b[:, at : at + EXACT_TERMS].T).astype(np.int64)
        # The scores are right modulo the product of the primes so far; this digit makes them so for one more.
        scores += _centred((remainder - scores) % prime * pow(product, -1, prime), prime) * product
        product *= prime
    return scores


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as zero, those beyond ``width`` are left out."""
    sizes = vectors.value_lengths().to_numpy()
    numbers = vectors.flatten().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(numbers)) - np.repeat(sizes.cumsum() - sizes, sizes)
    filled, inside = np.zeros((len(sizes), width), np.int64), column < width
    filled[row[inside], column[inside]] = numbers[inside]
    return filled


def _first(scores: np.ndarray, wanted: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest wanted scores in order, equal ones by place."""
    found = np.flatnonzero(wanted)
    if len(found) > most:
        found = found[scores[found] >= np.partition(scores[found], -most)[-most]]
    return found[np.argsort(-scores[found], kind="stable")][:most]


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, pa.RecordBatch]]:
    """Each block's rows with some of its anchors at a time, from rows sorted by block, the anchors last."""
    block, held, rows = None, [], None
    for batch in batches:
        blocks, kinds = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "is_anchor"))
        cuts = np.flatnonzero((blocks[1:] != blocks[:-1]) | (kinds[1:] != kinds[:-1])) + 1
        for at, upto in zip([0, *cuts], [*cuts, batch.num_rows]):
            if at == upto:
                continue
            if blocks[at] != block:
                block, held, rows = blocks[at], [], None
            piece = batch.slice(at, upto - at)
            if not kinds[at]:
                held.append(piece)
            elif held:
                rows = rows or pa.Table.from_batches(held).combine_chunks()
                for k in range(0, piece.num_rows, ANCHORS_AT_ONCE):
                    yield rows, piece.slice(k, ANCHORS_AT_ONCE)


def _best_in_blocks(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, most: int, percent: tuple[int, int]) -> DataFrame:
    """For each anchor and each of its ``targets``, the best rows overall: anchor, target, rank, other, score.

    With ``same_label`` the rows share the anchor's label and targets are only numbered. Otherwise they have
    another label and a score between two percentages of the target.
    """

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = None
        for table, some in _visits(batches):
            if table is not seen:
                seen = table
                ids, labels = (table.column(c).to_numpy() for c in ("id", "label"))
                vectors = table.column("vector").combine_chunks()
                vectors = vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors
                width = int(vectors.value_lengths().to_numpy().max(initial=0))
                matrix = Residues(_matrix(vectors, width))
            scores = exact_products(Residues(_matrix(some.column("vector"), width)), matrix)
            found = []
            for own, place, anchor, label, targets in zip(
                scores, *(some.column(c).to_pylist() for c in ("place", "id", "label", "targets")), strict=True
            ):
                others = ((labels == label) == same_label) & (ids != anchor)
                for k, target in enumerate(targets):
                    least, highest = -(-percent[0] * target // 100), percent[1] * target // 100
                    wanted = others if same_label else others & (own >= least) & (own <= highest)
                    found += [(place, k, ids[i], own[i]) for i in _first(own, wanted, most)]
            columns = np.array(found, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "target", "other", "score"])

    columns = ["block", "is_anchor", "place", "id", "label", "vector", "targets"]
    dealt = rows.withColumns({
        "block": F.pmod(F.xxhash64("place"), F.lit(blocks)).cast("int"), "is_anchor": F.lit(False),
        "targets": F.array().cast("array<long>"),
    })
    visiting = anchors.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "is_anchor": F.lit(True)})
    local = (
        dealt.select(*columns).unionByName(visiting.select(*columns))
        .repartition("block").sortWithinPartitions("block", "is_anchor", "id", "place")
        .mapInArrow(best, "anchor long, target long, other long, score long")
    )
    # At most ``most`` rows from each block.
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "other")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    percent: tuple[int, int] = (LEAST_PERCENT, MOST_PERCENT),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """The hard negatives of each positive of each anchor, best first.

    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. A score is the inner
    product of two vectors of whole numbers; higher ones come first, equal ones by smaller id. An anchor's
    positives are its first rows of the same label, a positive's negatives the first rows of other labels that
    score between two percentages of it. Rows without id, label or vector, with a null, NaN or infinite
    component, or too heavy for 64-bit scores take no part. Shorter vectors count as filled up with zeros. An
    anchor is never paired with a row of its own id; rows that repeat an id are rows of their own.
    """
    numbers = F.transform(embeddings[vector_col], lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(embeddings[vector_col], lambda x: F.abs(x) <= MOST_WEIGHT / SCALE)
    chosen = embeddings.where(finite & embeddings[id_col].isNotNull() & embeddings[label_col].isNotNull()).select(
        embeddings[id_col].cast("long").alias("id"), embeddings[label_col].cast("long").alias("label"),
        numbers.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("chosen"),
    )
    weight = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + F.abs(x))
    rows = stored(
        chosen.where(weight <= MOST_WEIGHT).withColumn("vector", F.col("vector").cast("array<int>"))
        .withColumn("place", F.monotonically_increasing_id()),
        "whole_vectors",
    )
    blocks = (rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 0) // BLOCK_COMPONENTS + 1
    anchors = rows.where("chosen").drop("chosen")
    rows = rows.drop("chosen")
    first = stored(
        _best_in_blocks(rows, anchors.withColumn("targets", F.array(F.lit(0).cast("long"))), blocks, True, positives, percent),
        "positives",
    )
    targets = first.groupBy("anchor").agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("other").alias("id"), "score"))).alias("positives")
    )
    known = anchors.join(targets, F.col("place") == F.col("anchor")).withColumn("targets", F.col("positives.score"))
    found = _best_in_blocks(rows, known, blocks, False, negatives, percent)
    named = known.select("place", F.col("id").alias("anchor_id"), F.posexplode("positives").alias("target", "positive"))
    return found.join(
        named.withColumnRenamed("target", "of"), (F.col("anchor") == F.col("place")) & (F.col("target") == F.col("of"))
    ).select(
        "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
    )
