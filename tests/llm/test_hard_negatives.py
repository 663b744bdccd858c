from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from immostat.llm import hard_negatives as module
from immostat.llm.hard_negatives import Residues, exact_products, hard_negatives

COLUMNS = "vec_id long, embedding array<float>, label int, block string, score string, place string"


def _score(a, b):
    return sum(x * y for x, y in zip(a, b))


def _brute_force(rows, every):
    rows = [
        (i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for anchor, a, own in rows:
        if anchor % every:
            continue
        ranked = sorted((-_score(a, v), i, label) for i, v, label in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == own][:5]:
            hard = [(n, i) for n, i, label in ranked if label != own and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(hard)]
    return sorted(found)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors of small numbers, so that many scores are equal, and rows that must be left out."""
    rng = random.Random(5)
    rows = [(i, [rng.randrange(-2, 6) / 8 for _ in range(6)], rng.randrange(3), "", "", "") for i in range(300)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [1.0, None], [nan] * 6, [1.0, inf], [-inf]]
    rows += [(400 + 10 * i, v, 1, None, None, None) for i, v in enumerate(odd)]
    rows += [(None, [1.0] * 6, 1, None, None, None), (470, [1.0] * 6, None, None, None, None)]
    return rows + [(480, [], 1, "", "", ""), (490, [0.5] * 9, 2, "", "", ""), (500, [0.5, 0.25], 0, "", "", "")]


def test_equal_brute_force(spark, vectors, monkeypatch):
    # Several small blocks of rows, each visited by all anchors.
    monkeypatch.setattr(module, "BLOCK_COMPONENTS", 500)
    found = hard_negatives(spark.createDataFrame(vectors, COLUMNS), F.col("vec_id") % 10 == 0)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == [
        "anchor_id bigint", "positive_id bigint", "rank int", "negative_id bigint", "positive_score bigint",
        "negative_score bigint",
    ]
    expected = _brute_force(vectors, 10)
    assert len(expected) > 500
    assert sorted(map(tuple, found.collect())) == expected


def test_repeated_rows_and_no_rows(spark, vectors):
    rows = spark.createDataFrame([*vectors[:40], *vectors[:3]], COLUMNS)
    found = hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert all(r.anchor_id != r.positive_id for r in found)
    assert hard_negatives(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(2)
    for largest, width in ((3, 5), (300, 64), (20_000, 3000), (2**29, 2)):
        a, b = rng.integers(-largest, largest + 1, (7, width)), rng.integers(-largest, largest + 1, (9, width))
        exact = [[sum(int(x) * int(y) for x, y in zip(row, other)) for other in b] for row in a]
        assert exact_products(Residues(a), Residues(b)).tolist() == exact
    assert exact_products(Residues(np.zeros((2, 0), int)), Residues(np.zeros((3, 0), int))).tolist() == [[0] * 3] * 2
