"""Histogram gradient-boosted trees for yes/no questions, stored as flat arrays.

Training bins every feature once and grows complete trees level by level from
gradient histograms. A model is three arrays (feature, threshold, value), so
workers score a batch of rows with a few numpy steps per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # a row goes right where its feature exceeds it
    value: np.ndarray  # (trees, leaves), in log odds

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of yes for each row of features."""
        total = np.full(len(rows), self.base)
        depth, everyone = (self.feature.shape[1] + 1).bit_length() - 1, np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[everyone, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    answers: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    rate: float = 0.15,
    bins: int = 64,
    smoothing: float = 5.0,
) -> BoostedTrees:
    """Fit to 0/1 answers by logistic loss; without rows every probability is a half."""
    rows, answers = np.asarray(rows, float), np.asarray(answers, float)
    n, width = rows.shape
    inner = 2**depth - 1
    share = (answers.sum() + 1) / (n + 2)
    model = BoostedTrees(
        float(np.log(share / (1 - share))),
        np.zeros((trees, inner), np.int64),
        np.full((trees, inner), np.inf),
        np.zeros((trees, inner + 1)),
    )
    if not n:
        return model
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    codes = np.stack([np.searchsorted(e, rows[:, f]) for f, e in enumerate(edges)])
    total = np.full(n, model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = answers - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, size = 2**level - 1, 2**level
            best = np.full(size, 1e-6)
            for f in range(width):
                cell = (node - first) * bins + codes[f]
                g = np.bincount(cell, gradient, size * bins).reshape(size, bins)
                h = np.bincount(cell, weight, size * bins).reshape(size, bins)
                gl, hl = g.cumsum(1)[:, :-1], h.cumsum(1)[:, :-1]
                ga, ha = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
                gain = (
                    gl**2 / (hl + smoothing)
                    + (ga - gl) ** 2 / (ha - hl + smoothing)
                    - ga**2 / (ha + smoothing)
                )[:, : len(edges[f])]
                if gain.shape[1]:
                    at = gain.argmax(1)
                    better = gain[np.arange(size), at] > best
                    best = np.where(better, gain[np.arange(size), at], best)
                    model.feature[t, first : first + size][better] = f
                    model.threshold[t, first : first + size][better] = edges[f][at[better]]
            node = 2 * node + 1 + (rows[np.arange(n), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g = np.bincount(leaf, gradient, inner + 1)
        model.value[t] = rate * g / (np.bincount(leaf, weight, inner + 1) + smoothing)
        total += model.value[t, leaf]
    return model
