"""License scans: fixed phrases, and notices whose wording follows a template with optional and free parts.

A template is a notice's text with two kinds of markup: ``[words]`` may be left out, and ``{n}`` stands for up
to n words of any kind. It is compiled into an automaton over words. A text holds the notice where the
automaton accepts: all wording outside the markup must be there, word by word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from immostat.llm.tables import table

#: Phrases that name a license, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices by label. Case and punctuation don't matter; each begins and ends with fixed words.
TEMPLATES = {
    "mit": [
        "released under the [terms of the] MIT License",
        "licensed under the [terms of the] MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions""",
    ],
    "apache-2.0": [
        """Licensed under the [terms of the] Apache License, Version 2.0 [(the "License"); you may not use this file
        except in compliance with the License]""",
    ],
    "gpl-2.0": ["licensed under the [terms of the] GNU General Public License [as published by {8}] version 2"],
    "gpl-3.0": ["licensed under the [terms of the] GNU General Public License [as published by {8}] version 3"],
    "gpl-or-later": [
        """This {3} is free software; you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation; either version {1} of the License, or [(at your
        option)] any later version""",
    ],
    "cc-by-4.0": ["licensed under [a] [the] [Creative Commons] [Attribution] CC BY 4.0"],
    "cc-by-sa-4.0": ["licensed under [a] [the] [Creative Commons] CC BY-SA 4.0"],
    "cc-by-nc-4.0": ["licensed under [a] [the] [Creative Commons] CC BY-NC 4.0"],
    "bsd": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {2} Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer""",
    ],
}

#: Bytes outside words become spaces; A-Z become a-z. Bytes above 127 belong to words.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_MARKUP = re.compile(r"(\[|\]|\{\d+\})")
#: An automaton that remembers more moves than this starts afresh.
MOST_MOVES = 100_000


def words_of(text: str | None) -> list[bytes]:
    """The text's words in lower case: runs of digits, a-z and characters beyond ASCII. A null text has none."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Automaton:
    """A template as states over words. ``begins`` are the fixed words before its first markup.

    State i waits for the template's i-th word. An optional part adds a way around itself; a free part of n
    words is n states that any word passes, with a way out of each.
    """

    def __init__(self, template: str):
        self.waits: list[bytes | None] = []  # None takes any word
        skips: list[tuple[int, int]] = []
        opened: list[int] = []
        self.begins: tuple[bytes, ...] = ()
        for part in _MARKUP.split(template):
            if part == "[":
                opened.append(len(self.waits))
            elif part == "]":
                skips.append((opened.pop(), len(self.waits)))
            elif part.startswith("{"):
                at, n = len(self.waits), int(part[1:-1])
                self.waits += [None] * n
                skips += [(k, at + n) for k in range(at, at + n)]
            else:
                self.waits += words_of(part)
                self.begins = self.begins or tuple(self.waits)
        self.end = len(self.waits)
        self._around = {state: [b for a, b in skips if a == state] for state in range(self.end + 1)}
        self._moves: dict[tuple[frozenset[int], bytes], frozenset[int]] = {}

    def _closed(self, states: set[int]) -> frozenset[int]:
        """The states and all that can be reached from them without a word."""
        found, new = set(states), list(states)
        while new:
            ahead = [b for b in self._around[new.pop()] if b not in found]
            found.update(ahead)
            new += ahead
        return frozenset(found)

    def _move(self, states: frozenset[int], word: bytes) -> frozenset[int]:
        key = (states, word)
        if key not in self._moves:
            if len(self._moves) >= MOST_MOVES:
                self._moves.clear()
            passed = {s + 1 for s in states if s < self.end and self.waits[s] in (None, word)}
            self._moves[key] = self._closed(passed)
        return self._moves[key]

    def accepts(self, words: list[bytes], start: int) -> int:
        """Length of the longest notice that begins at ``start``; 0 if there is none."""
        states, longest = self._closed({0}), 0
        for at in range(start, len(words)):
            states = self._move(states, words[at])
            if not states:
                break
            if self.end in states:
                longest = at + 1 - start
        return longest


@cache
def _automata(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton]]:
    return [(label, Automaton(template)) for label, template in templates]


def places(joined: bytes, phrase: tuple[bytes, ...] | list[bytes]) -> Iterator[int]:
    """Where the phrase's words stand one after the other, as numbers of words from 0.

    ``joined`` are a text's words with one space before, between and after them.
    """
    wanted, word, at = b" " + b" ".join(phrase) + b" ", 0, 0
    found = joined.find(wanted)
    while found >= 0:
        word += joined.count(b" ", at, found)
        yield word
        at, found = found, joined.find(wanted, found + 1)


def scan(text: str | None, phrases: dict[str, str], automata: list[tuple[str, Automaton]]) -> dict:
    """All phrases and notices of one text."""
    words = words_of(text)
    joined = b" " + b" ".join(words) + b" "
    named = [(at, label) for phrase, label in phrases.items() for at in places(joined, words_of(phrase))]
    notices = []
    for label, automaton in automata:
        for at in places(joined, automaton.begins):
            if length := automaton.accepts(words, at):
                notices.append({"label": label, "start": at, "words": length})
    covered, upto = 0, 0
    for start, stop in sorted((n["start"], n["start"] + n["words"]) for n in notices):
        covered, upto = covered + max(0, stop - max(start, upto)), max(upto, stop)
    base = {label for _, label in named}
    return {
        "n_words": len(words),
        "n_base": len(named),
        "first_word": min(named)[0] if named else None,
        "last_word": max(named)[0] if named else None,
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(base | {n["label"] for n in notices})),
        "score": covered / len(words) if words else 0.0,
        "notices": sorted(notices, key=lambda n: (n["start"], n["label"], n["words"])),
    }


_FOUND = pa.schema(
    [(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")]
    + [("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]
    + [("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())])))]
)


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] | None = None,
    templates: dict[str, list[str]] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License phrases and notices in every whole text, one row per row of ``docs``.

    id; n_words; n_base, first_word and last_word: number, first and last place of the phrases (null without
    any); base_labels: labels of the phrases; labels: those and the labels of the notices; score: share of the
    text's words that belong to notices; notices: each one's label, first word and number of words. Null and
    empty texts have no words, no labels and a score of 0. Repeated rows are scanned each by itself.
    """
    phrases = PHRASES if phrases is None else phrases
    wanted = tuple((label, t) for label, each in (TEMPLATES if templates is None else templates).items() for t in each)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = _automata(wanted)
        for batch in batches:
            found = [scan(text.as_py(), phrases, automata) for text in batch.column("text")]
            columns = pa.RecordBatch.from_pylist(found, _FOUND).columns
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", *_FOUND.names])

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return rows.mapInArrow(
        scanned,
        f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double, notices array<struct<label:string,start:long,words:long>>",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that the documents name or quote."""
    found = scan_licenses(table(spark, data_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id").drop("notices")
