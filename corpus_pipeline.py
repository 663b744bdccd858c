"""From raw documents to token ids: filter, remove duplicates, mix the sources, encode."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from immostat.llm.byte_pairs import encode_documents
from immostat.llm.exact_dedup import drop_duplicates
from immostat.llm.mixing import mixed_documents
from immostat.llm.near_duplicates import drop_near_duplicates
from immostat.llm.quality import is_good, train_quality
from immostat.llm.tables import stored, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, judged by trees trained on the labelled ones."""
    return docs.where(is_good(docs["text"], train_quality(docs, table(spark, sf_dir, "labels"))))


def keep_one_of_equals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(docs, ranks).select("row.doc_id", "row.source", "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_one_of_equals),
    ("near duplicates", keep_one_of_similar),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each reads what the one before has stored."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
