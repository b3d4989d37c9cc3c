"""Small gradient-boosted regression trees for binary labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node ``k`` has children ``2k + 1`` and ``2k + 2``; a row goes right if its feature exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node - len(feature)]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 30, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Boost ``trees`` trees on logistic loss; splits are tried at up to ``bins`` quantiles of each feature."""
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, x.T)])  # column > cuts[b] where bin > b
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    score, inner = np.full(len(y), start), (1 << depth) - 1
    features, thresholds, values = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for k in range(inner):
            mine = np.flatnonzero(node == k)
            g, h, best = slope[mine].sum(), bend[mine].sum(), 1e-6
            for f, c in enumerate(cuts):
                low_g = np.cumsum(np.bincount(binned[f, mine], slope[mine], len(c) + 1))[:-1]
                low_h = np.cumsum(np.bincount(binned[f, mine], bend[mine], len(c) + 1))[:-1]
                gain = low_g**2 / (low_h + 1) + (g - low_g) ** 2 / (h - low_h + 1) - g**2 / (h + 1)
                if len(gain) and gain.max() > best:
                    best, features[t, k], thresholds[t, k] = gain.max(), f, c[gain.argmax()]
            node[mine] = 2 * k + 1 + (x[mine, features[t, k]] > thresholds[t, k])
        leaf = node - inner
        values[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        score = score + values[t][leaf]
    return Trees(features, thresholds, values, start)
