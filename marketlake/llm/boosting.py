"""Gradient-boosted trees for two classes, small enough to fit on a bounded sample and to score inside any task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored level by level; a split sends larger values right."""

    depth: int
    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def chance(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(x), dtype="i8")
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, bins: int = 32) -> BoostedTrees:
    """Fit to rows ``x`` and classes ``y``; without both classes the answer is the share of class 1."""
    share = np.clip((y.sum() + 0.5) / (len(y) + 1), 1e-4, 1 - 1e-4)
    base, inner = float(np.log(share / (1 - share))), (1 << depth) - 1
    features = np.zeros((trees, inner), dtype="i8")
    thresholds = np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if 0 < y.sum() < len(y):
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for c in x.T]
        binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, x.T)], axis=1)
        total = np.full(len(x), base)
        for t in range(trees):
            p = 1 / (1 + np.exp(-total))
            slope, bend, node = y - p, p * (1 - p), np.zeros(len(x), dtype="i8")
            for level in range(depth):
                first, n = (1 << level) - 1, 1 << level
                gain = np.full(n, 1e-6)
                for f, edge in enumerate(edges):
                    cell = (node - first) * bins + binned[:, f]
                    g, h = (np.bincount(cell, w, minlength=n * bins).reshape(n, bins).cumsum(axis=1) for w in (slope, bend))
                    right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                    own = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:]**2 / (h[:, -1:] + 1)
                    own = own[:, :len(edge)]
                    if own.shape[1]:
                        best = own.argmax(axis=1)
                        better = own[np.arange(n), best] > gain
                        at = np.flatnonzero(better)
                        gain[at] = own[at, best[at]]
                        features[t, first + at], thresholds[t, first + at] = f, edge[best[at]]
                node = 2 * node + 1 + (x[np.arange(len(x)), features[t, node]] > thresholds[t, node])
            leaf = node - inner
            g, h = (np.bincount(leaf, w, minlength=inner + 1) for w in (slope, bend))
            leaves[t] = rate * g / (h + 1)
            total += leaves[t, leaf]
    return BoostedTrees(depth, base, features, thresholds, leaves)
