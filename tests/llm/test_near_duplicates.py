from __future__ import annotations

import random

import numpy as np

from immostat.llm.components import components
from immostat.llm.near_duplicates import (
    drop_near_duplicates,
    fewest_agreeing,
    near_duplicates,
    shingles,
    signature,
    surviving,
)


def _brute_force(rows):
    """Links and classes by comparing all pairs."""
    sets = [set(shingles(text).tolist()) for _, text in rows]
    label, links = list(range(len(rows))), [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a == b or len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label, links


def _edited(words, rng, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def test_links_and_classes_equal_brute_force(spark):
    rng, texts = random.Random(4), []
    for family in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 40, 150, 600]))]
        texts += [_edited(words, rng, rng.randrange(0, 6)) for _ in range(rng.choice([1, 2, 9, 30]))]
    rows = list(enumerate(texts))
    label, links = _brute_force(rows)
    least = {x: min(i for i, y in enumerate(label) if y == x) for x in label}
    found = {r.id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].class_id for i, _ in rows] == [least[x] for x in label]
    assert [found[i].n_links for i, _ in rows] == links


def test_odd_rows(odd_docs, odd_rows):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # The story and its copies in other case and with a short end are one class; null and empty texts another.
    classes = {(r.id, r.text_key): r.class_id for r in found}
    assert {c for (i, _), c in classes.items() if i in (4, 5, None)} == {3}
    assert {c for (i, _), c in classes.items() if i in (0, 1, 2)} == {0}


def test_no_rows(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert drop_near_duplicates(no_docs).count() == 0


def test_pruning_keeps_similar_pairs_and_drops_others():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 63, 400, np.uint64)
    similar = np.concatenate([base[:370], rng.integers(0, 1 << 63, 30, np.uint64)])
    other = np.concatenate([base[:150], rng.integers(0, 1 << 63, 250, np.uint64)])
    signatures = np.stack([signature(s) for s in (base, similar, other)])
    assert surviving(signatures, np.array([0, 0]), np.array([1, 2])).tolist() == [True, False]
    assert fewest_agreeing(16) < fewest_agreeing(128) < 103


def test_very_long_texts_are_candidates_only_if_similar():
    rng = np.random.default_rng(7)
    base = rng.integers(0, 1 << 63, 200_000, np.uint64)
    similar = np.concatenate([base[:185_000], rng.integers(0, 1 << 63, 15_000, np.uint64)])
    signatures = np.stack([signature(s) for s in (base, similar, *rng.integers(0, 1 << 63, (4, 200_000), np.uint64))])
    assert surviving(signatures, np.zeros(5, int), np.arange(1, 6)).tolist() == [True, False, False, False, False]
    assert (signatures[0] == signatures[2:]).mean() < 0.01


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(201, 200), (200, 201)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "node long, near long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
