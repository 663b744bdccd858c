"""Re-Pair grammars: sequences of ids in which frequent pairs are replaced by new symbols."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Pairs replaced in one pass over a shard, at most.
PAIRS_PER_ROUND = 16_384
LEAST_COUNT = 8
#: Pairs are first counted by a hash of so many bits. Only pairs whose hash is frequent are counted exactly.
HASH_BITS = 18


@dataclass(frozen=True)
class Grammar:
    """``symbols`` from ``first`` on stand for the two symbols in ``rules`` and for ``lengths`` ids."""

    first: int
    rules: np.ndarray  # n x 2
    lengths: np.ndarray  # ids that each rule expands to
    symbols: np.ndarray

    def spans(self) -> np.ndarray:
        """Number of ids behind each symbol."""
        return _lengths(self.symbols, self.first, self.lengths)

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids behind the symbols from ``start`` to ``stop``; no other symbol is touched."""
        ids = self.symbols[start:stop]
        while len(ids) and ids.max() >= self.first:
            ruled = ids >= self.first
            at = np.cumsum(1 + ruled) - 1 - ruled
            wider = np.empty(len(ids) + int(ruled.sum()), ids.dtype)
            left_right = self.rules[ids[ruled].astype(np.int64) - self.first]
            wider[at[~ruled]] = ids[~ruled]
            wider[at[ruled]], wider[at[ruled] + 1] = left_right[:, 0], left_right[:, 1]
            ids = wider
        return ids


    def expand_all(self) -> np.ndarray:
        """The ids behind all symbols. Each rule is expanded once, then copied wherever it stands."""
        rules = Grammar(self.first, self.rules, self.lengths, np.arange(self.first, self.first + len(self.rules), dtype=np.uint32))
        # A literal id is a rule of its own length 1, kept after the rules' ids.
        ruled = self.symbols >= self.first
        known = np.concatenate([rules.expand(), self.symbols[~ruled]])
        starts, spans = np.empty(len(self.symbols), np.int64), self.spans()
        total = int(self.lengths.sum())
        starts[ruled] = (np.cumsum(self.lengths) - self.lengths)[self.symbols[ruled].astype(np.int64) - self.first]
        starts[~ruled] = total + np.arange(len(self.symbols) - int(ruled.sum()))
        shifts = starts - (np.cumsum(spans) - spans)
        return known[np.repeat(shifts, spans) + np.arange(int(spans.sum()))]


def _lengths(symbols: np.ndarray, first: int, lengths: np.ndarray) -> np.ndarray:
    spans = np.ones(len(symbols), np.int64)
    ruled = symbols >= first
    spans[ruled] = lengths[symbols[ruled].astype(np.int64) - first]
    return spans


def _hashed(pairs: np.ndarray) -> np.ndarray:
    """A hash of each pair below ``2 ** HASH_BITS``; the product wraps around."""
    return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray, vocabulary: int) -> tuple[Grammar, np.ndarray]:
    """Replace frequent pairs, round by round, and return the grammar and where documents end.

    ``ends`` marks the last id of each document. Its id is never part of a pair, so every document
    keeps symbols of its own. A round counts all pairs, gives the most frequent ones a new symbol each,
    and replaces their occurrences from left to right, until no pair is frequent.
    """
    symbols, last = ids.astype(np.uint32), ends
    rules, lengths = np.zeros((0, 2), np.uint32), np.zeros(0, np.int64)
    while True:
        free = np.flatnonzero(~(last[:-1] | last[1:]))
        pairs = (symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:])[free]
        hashes = _hashed(pairs)
        frequent = np.bincount(hashes, minlength=1 << HASH_BITS) >= LEAST_COUNT
        kinds, counts = np.unique(pairs[frequent[hashes]], return_counts=True)
        often = np.flatnonzero(counts >= LEAST_COUNT)
        if not len(often):
            break
        kinds = kinds[often[np.argsort(-counts[often], kind="stable")][:PAIRS_PER_ROUND]]
        # Of pairs that share a hash the most frequent one is taken; the others wait for the next round.
        kinds = kinds[np.sort(np.unique(_hashed(kinds), return_index=True)[1])]
        rule_of = np.full(1 << HASH_BITS, -1, np.int32)
        rule_of[_hashed(kinds)] = np.arange(len(kinds), dtype=np.int32)
        found = rule_of[hashes]
        likely = np.flatnonzero(found >= 0)
        likely = likely[kinds[found[likely]] == pairs[likely]]
        hit, rule = free[likely], found[likely]
        # Of occurrences that overlap in a row, every other one is replaced.
        starts = np.concatenate([[True], np.diff(hit) > 1])
        run = hit[np.maximum.accumulate(np.where(starts, np.arange(len(hit)), 0))]
        kept = (hit - run) % 2 == 0
        hit, rule = hit[kept], rule[kept]
        new = np.stack([kinds >> np.uint64(32), kinds & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32)
        lengths = np.concatenate([lengths, _lengths(new.ravel(), vocabulary, lengths).reshape(-1, 2).sum(1)])
        symbols = symbols.copy()
        symbols[hit] = vocabulary + len(rules) + rule
        rules = np.concatenate([rules, new])
        stay = np.ones(len(symbols), bool)
        stay[hit + 1] = False
        symbols, last = symbols[stay], last[stay]
    return Grammar(vocabulary, rules, lengths, symbols), last
