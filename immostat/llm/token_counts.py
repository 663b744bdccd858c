"""Token counts from an exact histogram of document lengths.

One pass encodes the documents and counts them by length. Suffix sums over the histogram then answer,
for every context limit, how many documents are longer and how many tokens remain when longer ones are
cut, without reading a text again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from immostat.llm.encoding import encoder, read_definition
from immostat.llm.tables import stored, table

#: Histogram rows are summed in ranges of so many lengths, then over the ranges.
RANGE = 4096


def token_count(text: Column, definition: str) -> Column:
    """Number of token ids of a whole text; null counts as empty."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([len(encoder(definition).encode(own)) for own in texts], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Documents by encoded length: length, documents."""
    lengths = docs.select(token_count(docs[text_col], definition).alias("length"))
    return lengths.groupBy("length").agg(F.count("*").alias("documents"))


def context_table(histogram: DataFrame) -> DataFrame:
    """For each length L of ``histogram``, what a context limit of L tokens means for the corpus.

    length, documents: as given. tokens: ids in documents of this length. longer: documents above L.
    documents_within, tokens_within: up to L. tokens_cut: ids left when longer documents are cut to L.
    quantile: share of documents up to L. Limits between two lengths follow from ``cut_total``.
    """
    rows = histogram.select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.expr(f"length div {RANGE}").alias("part")
    )
    earlier = Window.orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # One row per 4,096 lengths.
    parts = (
        rows.groupBy(F.col("part").alias("of")).agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
        .select(
            "of",
            F.coalesce(F.sum("d").over(earlier), F.lit(0)).alias("documents_before"),
            F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("tokens_before"),
            F.sum("d").over(everything).alias("all_documents"),
        )
    )
    here = Window.partitionBy("part").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    within = F.col("documents_before") + F.sum("documents").over(here)
    tokens = F.col("tokens_before") + F.sum("tokens").over(here)
    longer = F.col("all_documents") - F.col("documents_within")
    return (
        rows.join(parts, F.col("part") == F.col("of"))
        .select("length", "documents", "tokens", "all_documents", within.alias("documents_within"), tokens.alias("tokens_within"))
        .select(
            "length", "documents", "tokens", "documents_within", "tokens_within", longer.alias("longer"),
            (F.col("tokens_within") + longer * F.col("length")).alias("tokens_cut"),
            (F.col("documents_within") / F.col("all_documents")).alias("quantile"),
        )
    )


def cut_total(contexts: DataFrame, limit: int) -> int:
    """Ids left when every document is cut to ``limit`` tokens, for any limit."""
    row = contexts.where(F.col("length") <= limit).orderBy(F.desc("length")).first()
    if row is None:
        first = contexts.orderBy("length").first()
        return limit * (first.documents + first.longer) if first else 0
    return row.tokens_within + row.longer * limit


def length_quantile(contexts: DataFrame, share: float) -> int | None:
    """Smallest length that at least ``share`` of the documents do not exceed; null without documents."""
    row = contexts.where(F.col("quantile") >= share).orderBy("length").first()
    return row.length if row else None


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The context table of all documents, for the tokenizer in the folder TOKENIZER_DIR."""
    docs = table(spark, data_dir, "documents")
    histogram = length_histogram(docs, read_definition(os.environ["TOKENIZER_DIR"]))
    return context_table(stored(histogram, "token_lengths"))
