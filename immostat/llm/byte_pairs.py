"""Byte-level BPE by higher-order functions.

A word is folded merge by merge: each step joins all neighbours of the lowest rank, until no two have one. Pieces
are characters: a byte has its ISO-8859-1 character, the piece with id i the character 256 + i. So a word in any
state is a string, a merge replaces two characters by one, and of several merges the least string has the lowest
rank. The merges are one map that every task holds, so the work is one projection and no join. The most frequent distinct words are
folded once, beforehand, into a second map; all other words are folded where they stand. Both maps reach the tasks
as scalar subqueries (see :func:`held`).
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.tables import table

#: How the .tiktoken rank files split a text; white space is as Unicode has it.
SPACE = r"\x09-\x0D\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: Words folded beforehand, and the number of documents in which they are looked for. Both only save
#: time: every other word gets the same ids where it stands.
FREQUENT_WORDS = 300_000
SAMPLED_DOCUMENTS = 30_000
#: The frequent words are few bytes but much work; a stated number keeps them from being merged into one task.
FOLDING_TASKS = 64
#: A map is searched from end to end, so it is cut into many small ones by a hash.
BUCKETS = 1 << 14
MERGES = "array<map<string,string>>"
#: Every two characters that stand side by side.
NEIGHBOURS = r"(?s)(?=(..))"
#: Characters below stand for single bytes.
BYTES = 256
#: Beyond these, Unicode has a gap.
MOST_IDS = 0xD800 - BYTES


def read_ranks(path: str) -> dict[str, int]:
    """Pieces and their ranks, which are also their ids, from a .tiktoken file."""
    with open(path, "rb") as file:
        lines = (line.split() for line in file if line.strip())
        return {base64.b64decode(piece).decode("iso-8859-1"): int(rank) for piece, rank in lines}


def held(spark: SparkSession, text: str, kind: str) -> Column:
    """A large value of type ``kind``, given as JSON, as a scalar subquery.

    Its value travels to the tasks as one block of bytes. A literal would be unpacked entry by entry in every
    task, and printed in every description of the plan, the subquery's own included; so the text is a row of data.
    Select the value as a column first, then use that column once: higher-order functions take no subqueries themselves.
    """
    return spark.createDataFrame([(text,)], "text string").select(F.from_json("text", kind).alias("value")).scalar()


def _bucket(key: Column) -> Column:
    return (F.crc32(key) % BUCKETS).cast("int")


def look_up(buckets: Column, key: Column) -> Column:
    """The value of ``key`` in a map cut into buckets; null where it has none."""
    return F.get(buckets, _bucket(key))[key]


def _character(piece: str, ranks: dict[str, int]) -> str:
    """The one character that stands for a piece of bytes."""
    if ranks[piece] >= MOST_IDS:
        raise ValueError(f"a vocabulary may have at most {MOST_IDS} ids")
    return piece if len(piece) == 1 else chr(BYTES + ranks[piece])


def last_merge(piece: str, ranks: dict[str, int]) -> list[str]:
    """The parts of a piece before its last merge; more than two if no merges lead to it."""
    parts, own = list(piece), ranks[piece]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, own), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= own:
            break
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts


def merge_buckets(ranks: dict[str, int]) -> str:
    """The merges as JSON of type ``MERGES``, cut into buckets: from two characters to their joint one followed by the two.

    A piece always comes about by the same last merge, since its bytes alone decide about all merges before.
    """
    buckets: list[dict] = [{} for _ in range(BUCKETS)]
    for piece in ranks:
        parts = last_merge(piece, ranks)
        if len(parts) == 2:
            pair = "".join(_character(part, ranks) for part in parts)
            buckets[zlib.crc32(pair.encode()) % BUCKETS][pair] = _character(piece, ranks) + pair
    return json.dumps(buckets)


def byte_ids(ranks: dict[str, int]) -> Column:
    """The ids of the 256 bytes."""
    return F.array(*[F.lit(ranks.get(chr(b))).cast("int") for b in range(BYTES)])


def piece_literal(ranks: dict[str, int]) -> Column:
    """The pieces by id as a literal."""
    pieces: list[str | None] = [None] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    return F.from_json(F.lit(json.dumps(pieces)), "array<string>")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fold_word(word: Column, merges: Column) -> Column:
    """A word's pieces as a string of characters. Once nothing can be joined, the remaining steps do nothing."""

    def lowest(pieces: Column) -> Column:
        pairs = F.regexp_extract_all(pieces, F.lit(NEIGHBOURS), F.lit(1))
        return F.array_min(F.transform(pairs, lambda pair: look_up(merges, pair)))

    def joined(pieces: Column, merge: Column) -> Column:
        replaced = F.replace(pieces, F.substring(merge, 2, 2), F.substring(merge, 1, 1))
        return F.struct(F.coalesce(replaced, pieces).alias("pieces"), (merge.isNotNull() & (F.length(replaced) > 1)).alias("open"))

    def step(state: Column, _: Column) -> Column:
        return F.when(state["open"], _with(lowest(state["pieces"]), lambda merge: joined(state["pieces"], merge))).otherwise(state)

    size = F.octet_length(word)
    steps = F.when(size > 1, F.sequence(F.lit(2), size)).otherwise(F.array().cast("array<int>"))
    start = F.struct(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1").alias("pieces"), (size > 1).alias("open"))
    return F.aggregate(steps, start, step, lambda state: state["pieces"])


def piece_ids(pieces: Column, ids_of_bytes: Column) -> Column:
    """The ids that a string of piece characters stands for."""
    codes = F.transform(F.when(pieces != "", F.split(pieces, "")).otherwise(F.array().cast("array<string>")), F.ascii)
    return F.transform(codes, lambda code: F.when(code >= BYTES, code - BYTES).otherwise(F.get(ids_of_bytes, code)))


def split_words(text: Column) -> Column:
    """The pattern's matches, one after the other. A null text has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PATTERN), F.lit(0))


def frequent_words(docs: DataFrame, merges: str, text_col: str = "text") -> Column:
    """Pieces of at most ``FREQUENT_WORDS`` frequent words of a sample as one value, cut into buckets."""
    share = min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count()))
    words = docs.sample(share, seed=1).select(F.explode(split_words(docs[text_col])).alias("word"))
    often = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).repartition(FOLDING_TASKS, "word")
    work = often.select("word", held(docs.sparkSession, merges, MERGES).alias("merges"))
    entries = work.select("word", _with(F.col("merges"), lambda own: fold_word(F.col("word"), own)).alias("pieces"))
    filled = entries.groupBy(_bucket(F.col("word")).alias("bucket")).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "pieces"))).alias("entries")
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(filled, "bucket", "left")
    in_order = F.array_sort(F.collect_list(F.struct("bucket", F.map_entries("entries").alias("entries"))))
    return every.agg(F.transform(in_order, lambda b: F.map_from_entries(b["entries"])).alias("value")).scalar()


def encode(text: Column, merges: Column, frequent: Column, ids_of_bytes: Column) -> Column:
    """Token ids of a whole text, each word by itself. A null or empty text has none."""

    def pieces(known: Column, own: Column) -> Column:
        return F.array_join(F.transform(split_words(text), lambda w: F.coalesce(look_up(known, w), fold_word(w, own))), "")

    # Each map stands in the plan once.
    whole = _with(frequent, lambda known: _with(merges, lambda own: pieces(known, own)))
    return _with(whole, lambda own: piece_ids(own, ids_of_bytes))


def decode(ids: Column, pieces: Column) -> Column:
    """The bytes that ids stand for."""
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), "ISO-8859-1")


def packed(ids: Column, size: int) -> Column:
    """Ids below ``size`` as little-endian unsigned 32-bit integers."""
    numbers = [i.to_bytes(4, "little").decode("iso-8859-1") for i in range(size)]
    return decode(ids, F.from_json(F.lit(json.dumps(numbers)), "array<string>"))


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``row`` with ``token_ids``, by the ranks of a .tiktoken file."""
    ranks = read_ranks(rank_file)
    merges = merge_buckets(ranks)
    rows = docs.select(
        F.struct("*").alias("row"), docs[text_col].alias("text"),
        held(docs.sparkSession, merges, MERGES).alias("merges"), frequent_words(docs, merges, text_col).alias("frequent"),
    )
    ids = encode(F.col("text"), F.col("merges"), F.col("frequent"), byte_ids(ranks))
    return rows.select("row", ids.alias("token_ids"))


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: number of ids, and checksums of the ids and the decoded bytes."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_ranks(rank_file)
    encoded = encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), rank_file)
    ids = F.col("token_ids")
    return encoded.select(
        "row.doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(packed(ids, max(ranks.values()) + 1), 256).alias("ids_sha256"),
        F.sha2(decode(ids, piece_literal(ranks)), 256).alias("decoded_sha256"),
    )
