"""Rows that the tests of text operators share. All texts are made up."""

from __future__ import annotations

import os

import pytest

COLUMNS = "doc_id long, text string, source string, size int, kept string, row string"


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, empty and long texts, copies, repeated rows, ids that repeat, and columns with names of results."""
    story = " ".join(f"word{i} goes on" for i in range(60))
    texts = [
        None,
        "",
        "   \n\t ",
        story,
        story.upper(),
        story + " and ends here",
        "Été à l'île,  deux mots.\n\nFin",
        "x" * 3000,
        " ".join(["again and again"] * 4000),
        "One short line\nOne short line\n# $ % & *",
    ]
    rows = [(i, text, f"s{i % 3}" if i % 4 else None, i, "no", None) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (3, "another text under a used id", "s0", None, None, None), (None, story, "s1", 1, "", "")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
