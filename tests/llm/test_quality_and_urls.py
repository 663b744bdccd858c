from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from immostat.llm.boosting import train
from immostat.llm.quality import is_good, score_documents, text_statistics, train_quality
from immostat.llm.url_filter import RULES, filter_urls, train_urls


def _statistics(text, window=8):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, marked, lines, repeated = Counter(), set(), set(), 0
    for i in range(len(words) - window + 1):
        seen[tuple(words[i : i + window])] += 1
    for i in range(len(words) - window + 1):
        if seen[tuple(words[i : i + window])] > 1:
            marked.update(range(i, i + window))
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in lines
            lines.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(marked)]


def test_statistics_equal_brute_force(odd_rows):
    for _, text, *_ in odd_rows:
        assert text_statistics(text)[0] == _statistics(text)


def test_trees_learn_held_out_rows_and_keep_constraints():
    rng = np.random.default_rng(3)
    rows = rng.random((4000, 3))
    labels = (rows[:, 0] + 0.3 * np.sin(9 * rows[:, 1]) > 0.6) ^ (rng.random(4000) < 0.05)
    model = train(rows[:2000], labels[:2000], [1, 0, 0])
    assert ((model.probability(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.9
    line = np.repeat(rng.random((50, 1, 3)), 40, 1)
    line[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(model.probability(line.reshape(-1, 3)).reshape(50, 40)) >= -1e-12).all()


@pytest.mark.parametrize("labels", [[], [1], [0, 0, 0]])
def test_trees_without_two_labels(labels):
    model = train(np.zeros((len(labels), 2)), np.array(labels), [0, 0])
    assert 0 < model.probability(np.zeros((1, 2)))[0] < 1


def _made_up(rng, good):
    words = ["".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
    return " ".join(words) if good else " ".join(w + rng.choice(["$$$", "***", "!!"]) for w in words)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(2)
    docs = [(i, _made_up(rng, i % 3 > 0), i) for i in range(900)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, kept int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = train_quality(frame, labels)
    held_out = frame.where("doc_id >= 300")
    right = sum(r.kept == (r.doc_id % 3 > 0) for r in score_documents(held_out, model).collect())
    assert right > 0.97 * 600
    assert held_out.where(is_good(held_out["text"], model)).columns == frame.columns


def test_quality_of_odd_rows(odd_docs, odd_rows, no_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    model = train_quality(odd_docs, labels)
    assert score_documents(odd_docs, model).count() == len(odd_rows)
    assert score_documents(no_docs, train_quality(no_docs, labels)).count() == 0


# Made-up addresses.
URLS = [
    ("http://WWW.Example.com/en/1?x=2", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://shop.example.com/en/a#b", "shop.example.com", "/en/a", "example.com/en/", "block"),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://a.net/es/x", "a.net", "/es/x", "net/es/", "block"),
    ("http://a.com", "a.com", "", None, None),
    ("http://a.com?u=http://b.net/es/", "a.com", "", None, None),
    ("no scheme.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u[0], "") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    found = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    for i, (_, host, path, rule, verdict) in enumerate(URLS):
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule)
        assert found[i].verdict == verdict if verdict else found[i].verdict in ("allow", "block")
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_url_model_on_held_out_urls(spark):
    rng = random.Random(6)

    def url(bad):
        host = "-".join("".join(rng.choices("abcxyz", k=5)) for _ in range(4 if bad else 1))
        return f"http://{host}.org/{rng.randrange(10**9) if bad else 'about'}" + ("?a=1&b=2&c=3" if bad else "")

    rows = [(url(i % 2), i % 2) for i in range(1000)]
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows[500:])], "page_id long, url string")
    labelled = spark.createDataFrame(rows[:500] + [(None, 1)], "url string, blocked int")
    right = sum((r.verdict == "block") == bool(r.page_id % 2) for r in filter_urls(pages, {}, labelled).collect())
    assert right > 490
    assert train_urls(labelled.limit(0))[1] == {"": 0.5}


def test_suffix_with_one_verdict_says_nothing_about_its_other_urls(spark):
    # Made-up addresses: the rules only block on .net, and do both on .com.
    hosts = ["".join(random.Random(i).choices("abcxyz", k=6)) for i in range(300)]
    urls = [f"http://{h}.net/es/{i}" for i, h in enumerate(hosts)]
    urls += [f"http://{h}.{'example.com/en' if i % 2 else 'com/en'}/{i}" for i, h in enumerate(hosts)]
    free = [f"http://{h}.{suffix}/en/{i}" for i, h in enumerate(hosts) for suffix in ("net", "org")]
    pages = spark.createDataFrame(list(enumerate(free + urls)), "page_id long, url string")
    found = [r for r in filter_urls(pages, RULES).orderBy("page_id").collect() if r.rule is None]
    assert len(found) == len(free)
    assert {r.verdict for r in found} == {"allow"}
