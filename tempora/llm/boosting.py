"""Histogram gradient-boosted trees in numpy.

Training works on binned features, level by level, and runs on one bounded
sample. The fitted trees are complete binary trees stored as flat arrays, so
scoring a batch is one vectorised step per tree level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` have a column per inner node, in heap order; ``leaf`` one per leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``x``."""
        depth = self.leaf.shape[1].bit_length() - 1
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (leaf.size - 1)]
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
    bins: int = 64, min_weight: float = 2.0, penalty: float = 1.0,
) -> Trees:
    """Fit trees to 0/1 labels ``y`` by Newton boosting of the logistic loss.

    Without rows, every score is 0.5. With one label only, the score is that
    label's smoothed share.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    base, inner, leaves = float(np.log(share / (1 - share))), (1 << depth) - 1, 1 << depth
    features = x.shape[1]
    edges = np.full((features, bins - 1), np.inf)
    for f in range(features if len(x) else 0):
        cut = np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1]))
        edges[f, : len(cut)] = cut
    # x <= edges[b] exactly where its bin is at most b.
    binned = np.stack([np.searchsorted(edges[f], x[:, f], side="left") for f in range(features)], axis=1)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), base)
    total = np.full(len(x), base)
    for t in range(trees if len(x) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            best = np.zeros(width)
            for f in range(features):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (gradient, weight))
                gl, hl, gt, ht = g[:, :-1], h[:, :-1], g[:, -1:], h[:, -1:]
                gain = gl**2 / (hl + penalty) + (gt - gl) ** 2 / (ht - hl + penalty) - gt**2 / (ht + penalty)
                gain[(hl < min_weight) | (ht - hl < min_weight)] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(width), at]
                for n in np.flatnonzero(top > best + 1e-9):
                    best[n] = top[n]
                    out.feature[t, first + n], out.threshold[t, first + n] = f, edges[f, at[n]]
            node = 2 * node + 1 + (x[np.arange(len(x)), out.feature[t][node]] > out.threshold[t][node])
        node -= inner
        g, h = np.bincount(node, gradient, leaves), np.bincount(node, weight, leaves)
        out.leaf[t] = rate * g / (h + penalty)
        total += out.leaf[t][node]
    return out
