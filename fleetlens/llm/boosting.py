"""Histogram gradient-boosted trees for two classes, stored as flat arrays."""

from typing import NamedTuple

import numpy as np

BINS = 64


class Trees(NamedTuple):
    """Complete trees of one depth. Node i of a tree has the children 2i + 1 and 2i + 2."""

    base: float
    features: np.ndarray  # [trees, inner nodes]
    limits: np.ndarray  # [trees, inner nodes]: larger values go right
    values: np.ndarray  # [trees, leaves]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of features; all rows go down a tree together."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.features.shape[1]
        for features, limits, values in zip(self.features, self.limits, self.values):
            node = np.zeros(len(rows), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (rows[every, features[node]] > limits[node])
            total += values[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2,
        least: float = 2.0) -> Trees:
    """Fit to log loss with second-order steps. `least` is added to each node's curvature.

    With no rows, or rows of one class only, the score is the smoothed share of class 1.
    """
    inner = (1 << depth) - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(labels)) < 2:
        return Trees(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))

    width = rows.shape[1]
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(width)], axis=1)
    cells = bins + np.arange(width) * BINS
    total, every = np.full(len(rows), base), np.arange(len(rows))
    out = Trees(base, np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, count = (1 << level) - 1, 1 << level
            key = ((node - first)[:, None] * width * BINS + cells).ravel()
            sums = [
                np.bincount(key, np.repeat(w, width), count * width * BINS).reshape(count, width, BINS).cumsum(axis=2)
                for w in (slope, curve)
            ]
            (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
            gain = g**2 / (h + least) + (all_g - g) ** 2 / (all_h - h + least) - all_g**2 / (all_h + least)
            best = gain[:, :, :-1].reshape(count, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            useful = gain[np.arange(count), feature, cut] > 1e-6
            out.features[t, first : first + count] = feature
            out.limits[t, first : first + count] = np.where(useful, edges[np.minimum(cut, BINS - 2), feature], np.inf)
            node = 2 * node + 1 + (rows[every, out.features[t, node]] > out.limits[t, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, w, inner + 1) for w in (slope, curve))
        out.values[t] = rate * g / (h + least)
        total += out.values[t, leaf]
    return out
