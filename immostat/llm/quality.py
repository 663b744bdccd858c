"""Quality rules: fixed limits on a text's statistics, then boosted trees trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.llm.boosting import TreeEnsemble, train
from immostat.llm.tables import table

#: The model is fitted on at most so many labelled documents, chosen by a hash of their id.
MAX_LABELLED = 20_000
#: Documents less likely than this to be good are rejected: rather keep a poor text than lose a good one.
LEAST_GOOD = 0.3
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
WINDOW = 8
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Features of the model, and how the probability of a good text may move as each grows.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "mark_share": -1,
    "upper_share": 0,
    "digit_share": 0,
    "distinct_share": 0,
    "line_words": 0,
}

_POWERS = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WINDOW)], np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, each computed once. Starts afresh when it holds too many."""

    def __init__(self, most: int = 500_000):
        self.most = most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_HASHES = WordHashes()


def letting_go(results: Iterator) -> Iterator:
    """The results of a task. Its words are let go at the end, as its Python process stays for other tasks."""
    try:
        yield from results
    finally:
        _HASHES.clear()


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, the first one included."""
    if len(words) <= window:
        return 0
    n = len(words) - window + 1
    keys = sum(words[k : k + n] * _POWERS[k] for k in range(window))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(counts[inverse] > 1)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(edges.cumsum()))


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts of ``COUNTS`` and the features of ``FEATURES``. A null or empty text has zeros."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    n = len(words)
    if not n:
        return [0] * len(COUNTS), [0.0] * len(FEATURES)
    each = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    chars = len(text) - int(each[32] + each[9:14].sum())
    symbols = int(each[list(SYMBOLS)].sum())
    lines = [line for line in raw.split(b"\n") if line.strip()]
    hashed = _HASHES.of(words)
    repeated = repeated_words(hashed)
    counts = [n, chars, symbols, len(lines) - len(set(lines)), repeated]
    return counts, [
        float(np.log1p(n)),
        chars / n,
        symbols / chars,
        counts[3] / len(lines),
        repeated / n,
        float(each[list(b"!?")].sum()) / n,
        float(each[65:91].sum()) / chars,
        float(each[48:58].sum()) / chars,
        len(np.unique(hashed)) / n,
        float(np.log1p(n / len(lines))),
    ]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    return (counts[:, 0] < LEAST_WORDS) | (100 * counts[:, 4] > MOST_REPEATED * counts[:, 0])


def labelled_features(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``most`` labelled documents, the same ones at every run.

    Rows without id or label are left out. Of documents that share an id one is taken; a document
    labelled both good and bad counts as bad.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
        .withColumnRenamed("doc_id", "of")
    )

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return letting_go(pd.Series([text_statistics(t)[1] for t in texts]) for texts in batches)

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("of"))  # at most ``most`` rows
        .select("doc_id", "good", features("text").alias("features"))
        .groupBy("doc_id")
        .agg(F.min("good").alias("good"), F.min("features").alias("features"))
        .orderBy("doc_id")
        .collect()
    )
    return np.array([r.features for r in rows]).reshape(-1, len(FEATURES)), np.array([r.good for r in rows], float)


def train_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> TreeEnsemble:
    """Boosted trees that tell good documents from bad ones."""
    return train(*labelled_features(docs, labels, most), list(FEATURES.values()))


def judge(texts: Iterable[str | None], model: TreeEnsemble) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, whether the fixed limits fail, and whether each text is kept."""
    both = [text_statistics(t) for t in texts]
    counts = np.array([b[0] for b in both], np.int64).reshape(-1, len(COUNTS))
    failed = base_failed(counts)
    good = model.probability(np.array([b[1] for b in both]).reshape(-1, len(FEATURES)))
    return counts, failed, ~failed & (good >= LEAST_GOOD)


def score_documents(docs: DataFrame, model: TreeEnsemble) -> DataFrame:
    """Every document's counts and verdict. A null or empty text fails for want of words."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, failed, kept = judge((t.as_py() for t in batch.column("text")), model)
            columns = [batch.column("doc_id"), *map(pa.array, counts.T), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", *COUNTS, "base_failed", "kept"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    schema += ", base_failed boolean, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(lambda batches: letting_go(judged(batches)), schema)


def is_good(text: Column, model: TreeEnsemble) -> Column:
    """True for texts that pass the fixed limits and the model."""

    @F.pandas_udf("boolean")
    def kept(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return letting_go(pd.Series(judge(texts, model)[2]) for texts in batches)

    return kept(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, by trees trained on the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return score_documents(docs, train_quality(docs, table(spark, data_dir, "labels")))
