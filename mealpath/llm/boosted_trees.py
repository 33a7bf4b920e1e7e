"""Gradient-boosted trees over binned features, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete binary trees, one to a row, with node ``i``'s children at ``2 * i + 1`` and ``2 * i + 2``.

    A row goes right where its feature exceeds the node's limit. Unused nodes send all to the left.
    """

    base: float
    depth: int
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row, all rows moving down a tree at once."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.2, bins: int = 64,
        least: float = 5.0, damping: float = 1.0) -> Trees:
    """Fit by logistic loss. Splits are sought between quantile bins, from each node's sums of gradients by bin.

    ``least`` is the least weight (sum of second derivatives) on either side of a split.
    Without rows, or with a single label, the result is a constant.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    inner = (1 << depth) - 1
    model = Trees(float(np.log(share / (1 - share))), depth, np.zeros((0, inner), np.int64),
                  np.zeros((0, inner)), np.zeros((0, inner + 1)))
    if not len(labels) or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)])
    total = np.full(len(labels), model.base)
    features, limits, values = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            best = np.full(count, 1e-6)
            cut = np.full(count, bins)
            for k, edge in enumerate(edges):
                cell = (node - first) * bins + binned[:, k]
                g = np.bincount(cell, slope, count * bins).reshape(count, bins).cumsum(axis=1)
                h = np.bincount(cell, weight, count * bins).reshape(count, bins).cumsum(axis=1)
                g_all, h_all = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + damping) + (g_all - g) ** 2 / (h_all - h + damping) - g_all**2 / (h_all + damping)
                gain[(h < least) | (h_all - h < least)] = 0
                gain[:, len(edge):] = 0
                at = gain.argmax(axis=1)
                top = gain[np.arange(count), at]
                better = np.flatnonzero(top > best)
                best[better], cut[better] = top[better], at[better]
                feature[first + better], limit[first + better] = k, edge[at[better]]
            node = 2 * node + 1 + (binned[np.arange(len(node)), feature[node]] > cut[node - first])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + damping)
        total += value[leaf]
        features.append(feature)
        limits.append(limit)
        values.append(value)
    return Trees(model.base, depth, np.array(features), np.array(limits), np.array(values))
