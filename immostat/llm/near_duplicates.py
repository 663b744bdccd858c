"""N-gram Jaccard join: links between texts whose sets of word 5-grams overlap by 0.8 or more.

1. Every text becomes a set of hashed 5-grams and a MinHash signature. Texts with equal sets are copies
   and go on as one.
2. Signatures that agree on a whole band are candidates. Their MinHash values are compared a few at a
   time, and a pair is dropped once the posterior probability that it reaches the threshold is below the
   tolerance.
3. What survives ties texts into families. Within each family all pairs of texts are verified on their
   full sets.

Pairs are compared inside tasks, in blocks of bounded size; only links to a family's least member and
sums per text leave a task. So a family's pairs never become rows, and a large one is spread over tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.bitmaps import bitmaps, size_for, with_hit
from immostat.llm.components import components
from immostat.llm.quality import WordHashes
from immostat.llm.tables import stored, table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: MinHash values of 16 bits each; a band is four of them. A pair at the threshold misses all 32 bands
#: with a probability of 5e-8.
HASHES, BAND_HASHES = 128, 4
BANDS = HASHES // BAND_HASHES
#: Values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-6
#: Signatures in a block of one bucket.
BUCKET_BLOCK = 16_384
#: Texts and 5-grams in a block of one family.
FAMILY_TEXTS, FAMILY_SHINGLES = 1024, 2_000_000
PAIRS_AT_ONCE = 1 << 18
COLUMNS_AT_ONCE = 4096

_WORDS = re.compile(r"\w+")
_HASHED = WordHashes()
_POWERS = np.array([pow(0xD6E8FEB86659FD93, k, 1 << 64) for k in range(SHINGLE_WORDS)], np.uint64)
_RANDOM = np.random.default_rng(1)
_FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_TERMS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word 5-grams, in lower case and without punctuation.

    A text of fewer words is one n-gram. Without any word its pieces between white space stand for
    words; a null or empty text has no n-gram.
    """
    lower = (text or "").lower()
    words = _WORDS.findall(lower) or lower.split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = _HASHED.of(words)
    n = max(1, len(hashed) - SHINGLE_WORDS + 1)
    keys = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(hashed))):
        keys += hashed[k : k + n] * _POWERS[k]
    keys ^= keys >> np.uint64(32)
    return np.unique(keys * np.uint64(0x9E3779B97F4A7C15))


def signature(keys: np.ndarray) -> np.ndarray:
    """128 MinHash values of a set, the lower 16 bits of each; zeros for an empty set.

    The least hash of a large set has no upper bits to tell it from others.
    """
    least = np.full(HASHES, 0xFFFFFFFF if len(keys) else 0, np.uint32)
    short = (keys >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), COLUMNS_AT_ONCE):
        least = np.minimum(least, (short[at : at + COLUMNS_AT_ONCE, None] * _FACTORS + _TERMS).min(0))
    return (least & np.uint32(0xFFFF)).astype("<u2")


@cache
def fewest_agreeing(compared: int, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> int:
    """Fewest of ``compared`` equal MinHash values that leave a pair its chance.

    With a uniform prior the similarity after m equal values of n is Beta(m + 1, n - m + 1), and it
    exceeds t with the probability that a binomial of n + 1 draws at t is at most m.
    """
    n, chance = compared + 1, 0.0
    for m in range(compared + 1):
        chance += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if chance >= tolerance:
            return m
    return compared


def surviving(signatures: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Mask of the pairs that no step drops."""
    alive, agreeing = np.arange(len(left)), np.zeros(len(left), np.int16)
    for at in range(0, HASHES, STEP):
        part = signatures[:, at : at + STEP]
        agreeing = agreeing + (part[left[alive]] == part[right[alive]]).sum(1, dtype=np.int16)
        stay = agreeing >= fewest_agreeing(at + STEP)
        alive, agreeing = alive[stay], agreeing[stay]
    mask = np.zeros(len(left), bool)
    mask[alive] = True
    return mask


def joined(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each row's least member) after linking ``left`` with ``right``."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while (labels != labels[labels]).any():
            labels = labels[labels]


def _sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of whole groups from rows sorted by their first ``keys`` columns; at least one group a run."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows - 1, bool)
        for column in batch.columns[:keys]:
            values = column.to_numpy(zero_copy_only=False)
            changes |= values[1:] != values[:-1]
        same = bool(held) and all(
            held[-1].column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in range(keys)
        )
        if held and not same:
            yield pa.Table.from_batches(held)
            held = []
        ends = np.flatnonzero(changes) + 1
        if len(ends):
            yield pa.Table.from_batches([*held, batch.slice(0, ends[-1])])
            held = [batch.slice(ends[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _bounds(*columns: np.ndarray) -> np.ndarray:
    """Where groups of equal rows begin, and the end."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.append(np.flatnonzero(new), len(new))


def _binary(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """Fixed-width binary values as the rows of an array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def link_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the members of each bucket that survive: each to the least it is tied to.

    Takes key, one, other (the blocks compared), text_id, block and signature, sorted by the first three.
    """
    for rows in _sorted_groups(batches, 3):
        columns = [rows.column(k).to_numpy() for k in range(3)]
        ids, blocks = rows.column("text_id").to_numpy(), rows.column("block").to_numpy()
        signatures = _binary(rows.column("signature"), "<u2")
        bounds, labels = _bounds(*columns), np.arange(rows.num_rows)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        # Row by row, each with all later rows of its bucket, so many rows at a time as make a fair array.
        later = ends - np.arange(len(ids)) - 1
        at = 0
        while at < len(ids):
            upto = max(at + 1, int(np.searchsorted(later[at:].cumsum(), PAIRS_AT_ONCE, "right")) + at)
            counts = later[at:upto]
            left = np.repeat(np.arange(at, upto), counts)
            right = np.arange(len(left)) - np.repeat(counts.cumsum() - counts, counts) + left + 1
            # Blocks of their own are compared in a group of their own.
            wanted = (columns[1][left] == columns[2][left]) | (blocks[left] != blocks[right])
            wanted &= labels[left] != labels[right]
            left, right = left[wanted], right[wanted]
            mask = surviving(signatures, left, right)
            labels = joined(labels, left[mask], right[mask])
            at = upto
        tied = np.flatnonzero(labels != np.arange(len(labels)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[labels[tied]])], ["node", "near"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    place = np.cumsum(shared) - 1
    use = shared[column]
    owner, column = owner[use], place[column[use]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(column, [at, at + COLUMNS_AT_ONCE])
        part = np.zeros((len(sets), COLUMNS_AT_ONCE), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    return common


def verify_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text of a family: how many documents and texts it is linked with, and its least partner.

    Takes family, one, other (the blocks compared), text_id, block, copies and shingles, sorted by the
    first three.
    """
    for rows in _sorted_groups(batches, 3):
        columns = [rows.column(k).to_numpy() for k in range(3)]
        ids, blocks, copies = (rows.column(c).to_numpy() for c in ("text_id", "block", "copies"))
        bounds = _bounds(*columns)
        links, texts, near = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), ids.copy()
        for a, b in zip(bounds, bounds[1:]):
            sets = [np.frombuffer(x, "<u8") for x in rows.column("shingles").slice(a, b - a).to_pylist()]
            sizes = np.array([len(s) for s in sets])
            common = overlaps(sets)
            linked = common >= THRESHOLD * (sizes[:, None] + sizes - common) - 1e-6
            np.fill_diagonal(linked, False)
            if columns[1][a] != columns[2][a]:
                linked &= blocks[a:b, None] != blocks[a:b]
            links[a:b], texts[a:b] = linked @ copies[a:b], linked.sum(1)
            labels = joined(np.arange(b - a), *np.nonzero(np.triu(linked)))
            near[a:b] = ids[a:b][labels]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, near, links, texts)], ["node", "near", "links", "texts"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    """Each batch with the n-grams of its texts, one text at a time.

    Hashed words are let go at the end of a task, as its Python process stays for other tasks.
    """
    try:
        for batch in batches:
            yield batch, (shingles(t.as_py()) for t in batch.column("text"))
    finally:
        _HASHED.clear()


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set key and signature of each text."""
    for batch, sets in _shingle_sets(batches):
        both = [(xxhash.xxh3_128_digest(s.tobytes()), signature(s).tobytes() if len(s) else None) for s in sets]
        keys, signs = (pa.array([b[k] for b in both], pa.binary()) for k in range(2))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text_key"), keys, signs], ["id", "text_key", "set_key", "signature"])


def _blocks(rows: DataFrame, key: str, parts: Column) -> DataFrame:
    """Deal each group's rows to ``parts`` blocks and repeat them for every pair of blocks they are in."""
    dealt = rows.withColumn("parts", parts.cast("int")).withColumn("block", F.pmod(F.xxhash64("text_id"), "parts").cast("int"))
    paired = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return paired.select(
        key, F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"),
        *[c for c in dealt.columns if c not in (key, "parts")],
    )


def _candidate_links(texts: DataFrame) -> DataFrame:
    """Links between texts that share a band and survive the comparison of their signatures."""
    width = 2 * BAND_HASHES
    bands = F.array(*[F.xxhash64(F.lit(b), F.substring("signature", b * width + 1, width)) for b in range(BANDS)])
    members = texts.where("signature is not null").select("text_id", F.explode(bands).alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    placed = members.join(shared, "key")
    blocks = _blocks(placed, "key", F.ceil(F.col("members") / BUCKET_BLOCK)).drop("members")
    signed = blocks.join(texts.select("text_id", "signature"), "text_id").select(
        "key", "one", "other", "text_id", "block", "signature"
    )
    grouped = signed.repartition("key", "one", "other").sortWithinPartitions("key", "one", "other", "text_id")
    return grouped.mapInArrow(link_buckets, "node long, near long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's class and links: id, text_key, class_id, n_links, n_texts, first.

    Two documents are linked when the Jaccard similarity of their sets of word 5-grams is 0.8 or more;
    a class is what links connect. class_id is the least id in the class, n_links the number of other
    documents linked, n_texts the number of different sets among them. ``first`` marks the document
    that stands for its class: the one with class_id and, where ids repeat, the least hash of its text.
    Rows that repeat both id and text count as one there. Null and empty texts form one class of copies.
    Null ids come last; a class of null ids has a null class_id.
    """
    rows = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"), docs[text_col].alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    sketches = stored(
        rows.mapInArrow(sketch, f"id {id_type}, text_key long, set_key binary, signature binary"), "text_sketches"
    )
    order = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    texts = stored(
        sketches.groupBy("set_key")
        .agg(F.count("*").alias("copies"), F.min(order).alias("least"), F.first("signature").alias("signature"))
        .withColumn("text_id", F.monotonically_increasing_id()),
        "distinct_texts",
    )
    families = components(_candidate_links(texts)).withColumnRenamed("component", "family")
    members = stored(
        families.join(texts.drop("signature"), F.col("node") == F.col("text_id")).select(
            "family", "text_id", "copies", F.col("least.id").alias("of"), F.col("least.text_key").alias("of_key"), "set_key"
        ),
        "families",
    )
    # Most texts have no relatives; their rows are left out before the join moves them.
    wanted = _marked(rows, members.select(F.col("of_key").alias("text_key"))).where("hit").drop("hit")
    found = (
        wanted.join(members, F.col("id").eqNullSafe(F.col("of")) & F.col("text_key").eqNullSafe(F.col("of_key")))
        .select("family", "text_id", "copies", "text")
        .mapInArrow(_with_shingles, "family long, text_id long, copies long, n long, shingles binary")
        .dropDuplicates(["text_id"])
    )
    full = stored(found, "family_shingles")
    sizes = full.groupBy(F.col("family").alias("of")).agg(F.count("*").alias("texts"), F.sum("n").alias("total"))
    parts = F.greatest(F.ceil(F.col("texts") / FAMILY_TEXTS), F.ceil(F.col("total") / FAMILY_SHINGLES))
    blocks = _blocks(
        full.join(sizes, F.col("family") == F.col("of")).drop("of", "n"), "family", parts
    ).select("family", "one", "other", "text_id", "block", "copies", "shingles")
    verified = stored(
        blocks.repartition("family", "one", "other")
        .sortWithinPartitions("family", "one", "other", "text_id")
        .mapInArrow(verify_families, "node long, near long, links long, texts long"),
        "verified_links",
    )
    classes = components(verified.select("node", "near"))
    counts = verified.groupBy("node").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))
    placed = (
        texts.drop("signature")
        .join(classes, F.col("text_id") == classes["node"], "left")
        .drop("node")
        .join(counts, F.col("text_id") == counts["node"], "left")
        .select(
            "set_key", "least", F.coalesce("component", "text_id").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("texts", F.lit(0)).alias("n_texts"),
        )
    )
    heads = placed.groupBy(F.col("class").alias("of")).agg(F.min("least").alias("head"))
    labelled = placed.join(heads, F.col("class") == F.col("of")).select("set_key", "head", "n_links", "n_texts")
    return sketches.select("id", "text_key", "set_key").join(labelled, "set_key").select(
        "id", "text_key", F.col("head.id").alias("class_id"), "n_links", "n_texts",
        (F.col("id").eqNullSafe(F.col("head.id")) & F.col("text_key").eqNullSafe(F.col("head.text_key"))).alias("first"),
    )


def _marked(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``hit``: false only where no row of ``keys`` has the same text_key."""
    size = size_for(keys.count())
    bit = F.pmod(F.coalesce("text_key", F.lit(0)), F.lit(size))
    found = stored(bitmaps(keys.select(bit.alias("bit"))), "text_key_bits")
    return with_hit(rows, bit, found, "hit")


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _shingle_sets(batches):
        packed = [s.tobytes() for s in sets]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([len(s) // 8 for s in packed], pa.int64()), pa.array(packed, pa.binary())],
            ["family", "text_id", "copies", "n", "shingles"],
        )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their class, with their columns."""
    classes = near_duplicates(docs, id_col, text_col).where("not first")
    dropped = stored(classes.select(F.col("id").alias("of"), F.col("text_key").alias("of_key")).distinct(), "near_copies")
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("text_key"))
    marked = _marked(rows, dropped.select(F.col("of_key").alias("text_key")))
    same = F.col("id").eqNullSafe(F.col("of")) & F.col("text_key").eqNullSafe(F.col("of_key"))
    others = marked.where("hit").join(dropped, same, "left_anti")
    return marked.where("not hit").unionByName(others).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links", "n_texts")
