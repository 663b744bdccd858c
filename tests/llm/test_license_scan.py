from __future__ import annotations

import random
import re

from immostat.llm.license_scan import PHRASES, TEMPLATES, Automaton, scan, scan_licenses, words_of


def _pattern(template):
    """The template as a regular expression over words that each end with a space."""
    parts = []
    for part in re.split(r"(\[|\]|\{\d+\})", template):
        if part in "[]" and part:
            parts.append("(?:" if part == "[" else ")?")
        elif part.startswith("{"):
            parts.append(rf"(?:\S+ ){{0,{part[1:-1]}}}")
        else:
            parts += [re.escape(w.decode()) + " " for w in words_of(part)]
    return re.compile("".join(parts))


def test_automata_equal_regular_expressions():
    rng = random.Random(8)
    for template in ("a b", "a [b] c", "a {2} b", "a [b [c] a] {1} c b", "a [b] [c] {3} a", "a b {2} [c c] b"):
        automaton, pattern = Automaton(template), _pattern(template)
        for _ in range(2000):
            words = rng.choices("abcd", k=rng.randrange(1, 9))
            ends = [n for n in range(1, len(words) + 1) if pattern.fullmatch("".join(w + " " for w in words[:n]))]
            assert automaton.accepts([w.encode() for w in words], 0) == max(ends, default=0), (template, words)


def test_each_template_accepts_its_own_wording_only():
    for label, templates in TEMPLATES.items():
        for template in templates:
            text = re.sub(r"\[|\]|\{\d+\}", " ", template)
            found = scan(f"Before. {text} After.", {}, [(label, Automaton(template))])
            assert found["labels"] == label
            assert found["score"] == (found["n_words"] - 2) / found["n_words"]
            fixed = words_of(re.sub(r"\[[^]]*\]|\{\d+\}", " ", template))
            spoilt = b" ".join([*fixed[:-1], b"other", fixed[-1]]).decode()
            assert scan(spoilt, {}, [(label, Automaton(template))])["labels"] == ""


def _phrases(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_brute_force(spark, odd_rows, no_docs):
    texts = [row[1] for row in odd_rows] + [
        "MIT License mit license; the MIT-license", "permit license", "CC BY CC BY-NC", "É MIT License mit\x00license",
        "Apache\nLicense. GNU General Public License, GNU General Public", "mit license " * 5000, "Kelvin K mit license",
    ]
    docs = spark.createDataFrame([(i, t, 1.0, "") for i, t in enumerate(texts)], "doc_id long, text string, score double, id string")
    found = {r.id: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _phrases(text), text
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
    assert scan_licenses(no_docs).count() == 0


def test_notices_of_a_text():
    automata = [(label, Automaton(t)) for label, templates in TEMPLATES.items() for t in templates]
    found = scan("Text. Licensed under CC BY-NC 4.0.", PHRASES, automata)
    assert (found["base_labels"], found["labels"]) == ("cc-by", "cc-by,cc-by-nc-4.0")
    assert found["notices"] == [{"label": "cc-by-nc-4.0", "start": 1, "words": 7}]
