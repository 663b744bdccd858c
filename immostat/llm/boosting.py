"""Gradient-boosted trees on numpy arrays, with monotonic constraints.

Training runs on a bounded sample in one process. A model is a set of flat node arrays, small enough to
travel with a task, and scores a whole batch at once: all rows step down one level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class TreeEnsemble:
    """Complete trees of equal depth. Node ``i`` of a tree has the children ``2 i + 1`` and ``2 i + 2``."""

    base: float
    depth: int
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # rows with a value above it go right
    value: np.ndarray  # trees x leaves

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        score = np.full(len(rows), self.base)
        each = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[each, feature[node]] > threshold[node])
            score += value[node - len(feature)]
        return 1 / (1 + np.exp(-score))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: list[int],
    trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    least_rows: int = 5,
    penalty: float = 1.0,
    balanced: bool = False,
) -> TreeEnsemble:
    """Fit trees to labels 0 and 1 by logistic loss; ``balanced`` gives both labels the same total weight.

    ``monotonic`` has 1, -1 or 0 per feature: the probability never falls, never rises, or is free as
    the feature grows. Without rows, or with one label only, the model answers the smoothed share of 1.
    """
    rows, labels = np.asarray(rows, float).reshape(-1, len(monotonic)), np.asarray(labels, float)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    if balanced:
        share = 0.5
    weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) if balanced and len(labels) else 1.0
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    if len(np.unique(labels)) < 2:
        none = np.zeros((0, inner))
        return TreeEnsemble(base, depth, none.astype(int), none, np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T, strict=True)], 1)
    score, features, thresholds, values = np.full(len(rows), base), [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        feature, threshold, value, reached = _grow(
            binned, cuts, weights * (labels - p), weights * p * (1 - p), monotonic, depth, least_rows, penalty
        )
        features.append(feature)
        thresholds.append(threshold)
        values.append(rate * value)
        score += values[-1][reached]
    return TreeEnsemble(base, depth, np.array(features), np.array(thresholds), np.array(values))


def _grow(binned, cuts, gradient, curvature, monotonic, depth, least_rows, penalty):
    """One tree, level by level. A node carries bounds that keep its leaves on its side of each constraint."""
    inner = 2**depth - 1
    feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)  # unsplit nodes send all rows left
    node = np.zeros(len(binned), int)
    low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
    best_value = np.zeros(2 * inner + 1)
    best_value[0] = gradient.sum() / (curvature.sum() + penalty)
    for at in range(inner):
        low[[2 * at + 1, 2 * at + 2]], high[[2 * at + 1, 2 * at + 2]] = low[at], high[at]
        best_value[[2 * at + 1, 2 * at + 2]] = best_value[at]
        here = np.flatnonzero(node == at)
        best = 1e-9
        for f, cut in enumerate(cuts):
            g, h, n = (
                np.bincount(binned[here, f], w, len(cut) + 1).cumsum() for w in (gradient[here], curvature[here], None)
            )
            left, right = (np.clip(a / (b + penalty), low[at], high[at]) for a, b in ((g, h), (g[-1] - g, h[-1] - h)))
            gain = _gain(g, h, left, penalty) + _gain(g[-1] - g, h[-1] - h, right, penalty)
            gain -= _gain(g[-1], h[-1], np.clip(g[-1] / (h[-1] + penalty), low[at], high[at]), penalty)
            gain[(n < least_rows) | (n[-1] - n < least_rows) | (monotonic[f] * (right - left) < 0)] = 0
            i = int(gain[:-1].argmax()) if len(cut) else 0
            if len(cut) and gain[i] > best:
                best, feature[at], threshold[at] = gain[i], f, cut[i]
                best_value[2 * at + 1], best_value[2 * at + 2] = left[i], right[i]
        if np.isfinite(threshold[at]) and (way := monotonic[feature[at]]):
            middle = (best_value[2 * at + 1] + best_value[2 * at + 2]) / 2
            lower, upper = (2 * at + 1, 2 * at + 2) if way > 0 else (2 * at + 2, 2 * at + 1)
            high[lower], low[upper] = min(high[lower], middle), max(low[upper], middle)
        cut = cuts[feature[at]]
        limit = np.searchsorted(cut, threshold[at]) if np.isfinite(threshold[at]) else len(cut)
        node[here] = 2 * at + 1 + (binned[here, feature[at]] > limit)
    return feature, threshold, best_value[inner:], node - inner


def _gain(gradient, curvature, value, penalty):
    """Loss saved by giving rows of these sums ``value``."""
    return 2 * gradient * value - (curvature + penalty) * value**2
