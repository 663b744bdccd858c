from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

from immostat.llm.mixing import apportion, capped_targets, cycling_weights, mix, mixed_documents
from immostat.llm.sharding import assign_shards, deal


def _words(text):
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_apportion_gives_each_seat_to_the_highest_quotient():
    for targets in ([340.0, 280.0, 160.0, 60.0, 15.0], [5.0, 5.0, 5.0], [1000.0, 1.0, 0.0]):
        for seats in (0, 1, 2, 7, 40, 333):
            given = [0] * len(targets)
            for _ in range(seats):
                best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * given[i] + 1), -i))
                given[best] += 1
            assert apportion(targets, seats) == given


def test_excess_over_a_cap_is_shared_again():
    assert capped_targets([3, 1, 2], [10, 100, 100], 150) == [20.0, 130 / 3, 260 / 3]
    assert capped_targets([1], [0], 0) == [0.0]


def test_mix_comes_near_its_targets(odd_docs, odd_rows):
    rows = mix(odd_docs, cycling_weights, block_words=8).collect()
    assert sorted(r["size"] for r in rows) == sorted(_words(row[1]) for row in odd_rows)
    taken = Counter()
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[r.source] - r.target) <= 8 for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mix(odd_docs.repartition(5), cycling_weights, block_words=8).collect()))


def test_mixed_documents_are_whole_rows(spark):
    docs = spark.createDataFrame(
        [(i, " ".join(["word"] * (20 + i % 7)), f"s{i % 4}", i) for i in range(400)], "doc_id long, text string, source string, copies int"
    )
    times = Counter(r.doc_id for r in mixed_documents(docs).collect())
    expected = {r.id: round(r.taken / r["size"] + 1e-9) for r in mix(docs, cycling_weights).collect()}
    assert times == {i: n for i, n in expected.items() if n}
    assert mixed_documents(docs).columns == docs.columns


def test_no_rows(no_docs):
    assert mix(no_docs, cycling_weights).count() == 0
    assert mixed_documents(no_docs).count() == 0
    assert assign_shards(no_docs).count() == 0


def test_largest_load_goes_to_the_least_loaded_shard():
    assert deal([(7, "a"), (5, "b"), (4, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_shards_keep_equal_texts_together(odd_docs, odd_rows):
    rows = assign_shards(odd_docs, shards=3).collect()
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, *_ in odd_rows)
    assert Counter((r.id, r["size"], r.text_crc32) for r in rows) == expected
    shards, slots = defaultdict(set), defaultdict(list)
    for r in rows:
        shards[r.text_crc32].add(r.shard)
        slots[r.shard].append(r.slot)
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_are_near_equal(spark):
    docs = spark.createDataFrame([(i, "x" * (i * i % 997)) for i in range(3000)], "doc_id long, text string")
    bytes_ = Counter()
    for r in assign_shards(docs).collect():
        bytes_[r.shard] += r["size"]
    assert max(bytes_.values()) - min(bytes_.values()) < 0.001 * sum(bytes_.values())
