"""Token files: documents as token ids in id order, compressed by a grammar per shard.

A file set is a Parquet table with one row per shard of about a million ids. A row holds the shard's
Re-Pair rules with their expansion lengths, its symbols, and for each document its id, its number of
token ids and where its symbols end. Any document, and any part of a document, is read back without
expanding the rest of the shard. Numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.llm.encoding import encoder, read_definition
from immostat.llm.grammar import Grammar, compress
from immostat.llm.tables import table
from immostat.sources.storage import new_run_dir

#: A shard is closed when it holds so many ids.
SHARD_IDS = 1_000_000
END = 2

SHARD_SCHEMA = (
    "part int, first_in_part long, n_ids long, doc_ids array<long>, id_counts array<long>, symbol_ends array<long>, "
    "vocabulary long, rules binary, rule_lengths binary, symbols binary"
)


def _pack(part: int, first: int, doc_ids: list, ids: list[np.ndarray], vocabulary: int) -> dict:
    counts = np.array([len(x) for x in ids], np.int64)
    ends = np.zeros(counts.sum(), bool)
    ends[counts.cumsum() - 1] = True
    grammar, last = compress(np.concatenate(ids), ends, vocabulary)
    return {
        "part": part,
        "first_in_part": first,
        "n_ids": int(counts.sum()),
        "doc_ids": doc_ids,
        "id_counts": counts.tolist(),
        "symbol_ends": (np.flatnonzero(last) + 1).tolist(),
        "vocabulary": vocabulary,
        "rules": grammar.rules.astype("<u4").tobytes(),
        "rule_lengths": grammar.lengths.astype("<u4").tobytes(),
        "symbols": grammar.symbols.astype("<u4").tobytes(),
    }


def write_token_files(
    docs: DataFrame, path: str, definition: str, end: int = END, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text of ``docs``, add the id ``end``, and write them in ascending id order.

    A null text counts as empty and becomes the end id alone; null document ids come first. Documents
    with the same id are ordered by a hash of their text. A document is never split.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, doc_ids, ids, held = TaskContext.get().partitionId(), 0, [], [], 0
        tokens = encoder(definition)
        vocabulary = max(tokens.tokenizer.get_vocab_size(), end + 1)
        for batch in batches:
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                doc_ids.append(doc_id)
                ids.append(np.append(tokens.encode(text.as_py()), np.uint32(end)))
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield _batch([_pack(part, first, doc_ids, ids, vocabulary)])
                    first, doc_ids, ids, held = first + held, [], [], 0
        if ids:
            yield _batch([_pack(part, first, doc_ids, ids, vocabulary)])

    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    in_order = rows.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"))
    in_order.mapInArrow(packed, SHARD_SCHEMA).write.parquet(path)


_ARROW_SCHEMA = pa.schema(
    [("part", pa.int32()), ("first_in_part", pa.int64()), ("n_ids", pa.int64())]
    + [(name, pa.list_(pa.int64())) for name in ("doc_ids", "id_counts", "symbol_ends")]
    + [("vocabulary", pa.int64())]
    + [(name, pa.binary()) for name in ("rules", "rule_lengths", "symbols")]
)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def grammar_of(row: dict) -> Grammar:
    """The grammar in a shard's row."""
    return Grammar(
        row["vocabulary"],
        np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
        np.frombuffer(row["rule_lengths"], "<u4").astype(np.int64),
        np.frombuffer(row["symbols"], "<u4"),
    )


def read_document(row: dict, position: int) -> np.ndarray:
    """The ids of one document of a shard, from its own symbols alone."""
    ends = row["symbol_ends"]
    return grammar_of(row).expand(ends[position - 1] if position else 0, ends[position])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a file set with ``first``, the number of ids in all shards before each."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    parts = shards.groupBy(F.col("part").alias("of")).agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("of", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    # One row per task of the job that wrote the files, so the shards themselves stay where they are.
    placed = shards.join(F.broadcast(offsets), F.col("part") == F.col("of"))
    return placed.withColumn("first", F.col("before") + F.col("first_in_part")).drop("of", "before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a file set: doc_id, start (ids of all documents before it), n_tokens, ids_crc32."""

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = grammar_of(row).expand_all().astype("<u4")
                counts = np.array(row["id_counts"], np.int64)
                cuts = np.concatenate([[0], counts.cumsum()])
                sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (row["doc_ids"], cuts[:-1] + row["first"], counts, sums)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read_shards(spark, path).drop("symbol_ends").mapInArrow(expanded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each one's place and checksum."""
    path = new_run_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), path, read_definition(os.environ["TOKENIZER_DIR"]))
    return read_documents(spark, path)
