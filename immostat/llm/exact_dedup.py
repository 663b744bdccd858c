"""Exact duplicates by two-pass Bloom filtering.

The first pass finds which bits of a Bloom filter are hit by more than one row. The second pass looks
every row up: a row with a bit of its own has no equal and passes straight through; only rows whose
bits are all shared are shuffled and compared by their SHA-256.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.bitmaps import bitmaps, size_for, with_hit
from immostat.llm.tables import stored, table

#: A group of more than one 4,096th of all rows is large; there are at most 4,096 of them.
GRAIN = 4096


def normalised(text: Column) -> Column:
    """The text as it is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def _filter_bits(text: Column, size: int) -> list[Column]:
    """The row's bit in each half of the filter. Texts equal under ``normalised`` share both."""
    key = F.lower(F.coalesce(text, F.lit("")))
    return [F.pmod(F.xxhash64(F.lit(seed), key), F.lit(size)) for seed in (1, 2)]


def _shared_bits(rows: DataFrame, size: int) -> DataFrame:
    """Bitmaps of the filter bits that two or more rows hit: half, bucket, bitmap."""
    hits = rows.select(F.posexplode(F.array(*_filter_bits(F.col("text"), size))).alias("half", "bit"))
    return bitmaps(hits.groupBy("half", "bit").count().where("count > 1"), "half")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts
    exactly one row is kept: the one with the largest id, null ids last, and any one of rows that
    repeat that id. ``row`` holds all input columns, whatever their names.
    """
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), docs[text_col].alias("text"))
    n_rows = docs.count()
    size = size_for(n_rows)
    shared = stored(_shared_bits(rows.select("text"), size), "shared_bits")
    looked_up = rows
    for half, bit in enumerate(_filter_bits(F.col("text"), size)):
        looked_up = with_hit(looked_up, bit, shared.where(F.col("half") == half), f"shared{half}")
    sha = F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("text_sha256")
    suspect = F.col("shared0") & F.col("shared1")
    alone = looked_up.where(~suspect).select(
        "row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha
    )
    compared = stored(
        looked_up.where(suspect).select("row", "id", sha, F.monotonically_increasing_id().alias("place")),
        "possible_duplicates",
    )
    groups = stored(
        compared.groupBy("text_sha256").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("group_size")),
        "equal_texts",
    )
    # Rows of large groups stay where they are and meet the group's own row there; all others are shuffled.
    large = F.col("group_size") * GRAIN > n_rows
    hot = F.broadcast(groups.where(large))
    marked = compared.join(hot, "text_sha256").unionByName(
        compared.join(F.broadcast(groups.where(large).select("text_sha256")), "text_sha256", "left_anti").join(
            groups.where(~large), "text_sha256"
        )
    ).select(
        "row", F.col("keep.id").alias("keep_id"), "group_size", (F.col("place") == F.col("keep.place")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(marked)


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_duplicates`` keeps, with their columns."""
    return mark_duplicates(docs, id_col, text_col).where("kept").select("row.*")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: the id that stays of its equal texts, their number, and whether it stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    narrow = mark_duplicates(docs)
    return narrow.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


#: What ``document_duplicates`` returns, where document ids are unique.
DOCUMENT_DUPLICATES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(t) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY t)
"""
