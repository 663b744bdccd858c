"""Columns, types and values of the jobs over a folder of tables, against plain-Python versions."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict

import pytest

from immostat.llm import byte_pairs, exact_dedup, license_scan, mixing, quality, sharding, token_files, url_filter
from immostat.llm.tables import table
from tests.llm.test_quality_and_urls import _statistics

SCHEMAS = {
    sharding.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    exact_dedup.document_duplicates: "doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string",
    token_files.document_token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    quality.document_quality: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "base_failed boolean, kept boolean"
    ),
    byte_pairs.document_byte_pairs: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    mixing.document_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint, source string, shard int",
    url_filter.page_verdicts: "page_id bigint, host string, path string, rule string, verdict string, score double",
    license_scan.document_licenses: (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double"
    ),
}


@pytest.mark.parametrize("job", SCHEMAS, ids=lambda job: job.__name__)
def test_columns_and_types(spark, data_root, tokenizer_dir, job):
    found = job(spark, f"{data_root}/sf0.001")
    assert ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema) == SCHEMAS[job]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return {r.doc_id: r for r in table(spark, f"{data_root}/odd", "documents").collect()}


def test_shards(spark, data_root, documents):
    found = sharding.document_shards(spark, f"{data_root}/odd").collect()
    assert sorted(r.doc_id for r in found) == sorted(documents)
    shards, groups = defaultdict(list), defaultdict(set)
    for r in found:
        text = (documents[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        shards[r.shard].append(r)
        groups[text].add(r.shard)
    assert all(len(s) == 1 for s in groups.values())
    assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
    loads = [sum(r.size for r in shards[s]) for s in range(8)]
    # Longest first leaves no two shards further apart than the largest group that is not alone in its shard.
    sizes = defaultdict(int)
    for r in found:
        sizes[documents[r.doc_id].text or ""] += r.size
    assert max(loads) - min(loads) <= max(sizes.values())


def test_base_rules(spark, data_root, documents):
    for r in quality.document_quality(spark, f"{data_root}/odd").collect():
        counts = _statistics(documents[r.doc_id].text)
        assert [r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.kept and r.base_failed)


def test_mix(spark, data_root, documents):
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for i, d in documents.items()}
    held = defaultdict(int)
    for i, d in documents.items():
        held[d.source] += sizes[i]
    sources = sorted(held, key=lambda s: (s is None, s or ""))
    weights = {s: (3, 1, 2)[k % 3] for k, s in enumerate(sources)}
    total, full = 1.5 * sum(held.values()), set()
    while True:
        left = total - sum(2 * held[s] for s in full)
        open_weight = sum(weights[s] for s in sources if s not in full)
        targets = {s: 2 * held[s] if s in full else left * weights[s] / open_weight for s in sources}
        above = {s for s in sources if targets[s] > 2 * held[s]}
        if not above:
            break
        full |= above
    taken = defaultdict(int)
    found = mixing.document_mix(spark, f"{data_root}/odd").collect()
    assert len(found) == len(documents)
    for r in found:
        source = documents[r.doc_id].source
        assert (r.size, r.source_size, r.target) == (sizes[r.doc_id], held[source], pytest.approx(targets[source]))
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 0.02 * targets[s] + 1 for s in sources)
    assert sorted(map(tuple, mixing.document_mix(spark, f"{data_root}/odd").collect())) == sorted(map(tuple, found))


def test_page_rules(spark, data_root):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    found = {r.page_id: r for r in url_filter.page_verdicts(spark, f"{data_root}/odd").collect()}
    pages = table(spark, f"{data_root}/odd", "pages").collect()
    assert sorted(found) == sorted(p.page_id for p in pages)
    for page in pages:
        parts = re.search(r"(?s)://([^/?#]*)([^?#]*)", page.url or "")
        host = re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]) if parts else ""
        path = parts[2] if parts else ""
        fits = [r for r in rules if f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        own = found[page.page_id]
        assert (own.host, own.path, own.rule) == (host, path, rule)
        assert own.verdict == rules[rule] if rule else own.verdict in ("allow", "block")
