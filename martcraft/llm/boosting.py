"""Gradient-boosted trees on histograms of feature values, for yes/no labels.

Feature values are binned once by their quantiles, so a split is found from sums over
bins instead of sorted rows.  The fitted trees are flat arrays: all rows walk down all
trees together, one level at a time, without a Python loop over rows or trees.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 80
DEPTH = 4
BINS = 64
_LEARNING_RATE = 0.15
_LEAST_WEIGHT = 2.0  # of the second derivatives on either side of a split
_PENALTY = 1.0


@dataclass(frozen=True)
class Trees:
    """Complete trees of one depth; node i of a tree has children 2i + 1 and 2i + 2."""

    feature: np.ndarray  # (trees, inner nodes)
    limit: np.ndarray  # go right where the value is above it
    leaf: np.ndarray  # (trees, leaves)
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of feature values."""
        trees = np.arange(len(self.feature))
        node = np.zeros((len(rows), len(trees)), np.int64)
        for _ in range(int(np.log2(self.leaf.shape[1]))):
            above = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.limit[trees, node]
            node = 2 * node + 1 + above
        odds = self.base + self.leaf[trees, node - self.feature.shape[1]].sum(axis=1)
        return 1 / (1 + np.exp(-odds))


def _best_split(bins: np.ndarray, slope: np.ndarray, curve: np.ndarray) -> tuple[int, int] | None:
    """The feature and bin after which to split, or None if no split lowers the loss."""
    features = bins.shape[1]
    cell = (bins + np.arange(features) * BINS).ravel()
    g, h = (
        np.bincount(cell, np.repeat(x, features), features * BINS).reshape(features, BINS).cumsum(axis=1)
        for x in (slope, curve)
    )
    g_all, h_all = g[:, -1:], h[:, -1:]
    gain = g**2 / (h + _PENALTY) + (g_all - g) ** 2 / (h_all - h + _PENALTY) - g_all**2 / (h_all + _PENALTY)
    gain[(h < _LEAST_WEIGHT) | (h_all - h < _LEAST_WEIGHT)] = 0
    best = int(np.argmax(gain))
    return divmod(best, BINS) if gain.flat[best] > 1e-6 else None


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Trees:
    """Fit to ``rows`` of finite feature values and their labels, 0 or 1."""
    labels = np.asarray(labels, float)
    inner, leaves = 2**depth - 1, 2**depth
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return Trees(np.zeros((1, inner), np.int64), np.zeros((1, inner)), np.zeros((1, leaves)), base)
    borders = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0).T
    bins = np.stack([np.searchsorted(b, column) for b, column in zip(borders, rows.T)], axis=1)
    feature, limit = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf, odds = np.zeros((trees, leaves)), np.full(len(labels), base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = chance - labels, chance * (1 - chance)
        node = np.zeros(len(labels), np.int64)
        for n in range(inner):
            own = np.flatnonzero(node == n)
            split = _best_split(bins[own], slope[own], curve[own]) if len(own) > 1 else None
            above = np.zeros(len(own), np.int64)
            if split and split[1] < BINS - 1:
                feature[t, n], limit[t, n] = split[0], borders[split[0], split[1]]
                above = (bins[own, split[0]] > split[1]).astype(np.int64)
            node[own] = 2 * n + 1 + above
        g, h = (np.bincount(node - inner, x, leaves) for x in (slope, curve))
        leaf[t] = -_LEARNING_RATE * g / (h + _PENALTY)
        odds += leaf[t][node - inner]
    return Trees(feature, limit, leaf, base)
