"""Gradient-boosted trees for two classes, on features cut into a few steps."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth; each is fitted to what the earlier ones leave of the logistic loss."""

    def __init__(self, trees: int = 48, depth: int = 4, rate: float = 0.25, steps: int = 24, penalty: float = 2.0):
        self.trees, self.depth, self.rate, self.steps, self.penalty = trees, depth, rate, steps, penalty

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, self.steps + 1)[1:-1])) for c in x.T]
        binned, inner = self._binned(x), 2**self.depth - 1
        n, width, bins = len(x), x.shape[1], self.steps
        self.feature = np.zeros((self.trees, inner), dtype=np.int32)
        self.split = np.full((self.trees, inner), bins, dtype=np.int32)
        self.value = np.zeros((self.trees, inner + 1))
        margin = np.zeros(n)
        for t in range(self.trees):
            p = 1 / (1 + np.exp(-margin))
            slope, weight, node = y - p, p * (1 - p), np.zeros(n, dtype=np.int64)
            for level in range(self.depth):
                here = 2**level
                place = ((node - here + 1)[:, None] * width + np.arange(width)) * bins + binned
                g, h = (np.bincount(place.ravel(), np.repeat(v, width), here * width * bins)
                        .reshape(here, width, bins).cumsum(axis=2) for v in (slope, weight))
                total_g, total_h = g[:, :1, -1:], h[:, :1, -1:]
                gain = g**2 / (h + self.penalty) + (total_g - g) ** 2 / (total_h - h + self.penalty)
                best = gain.reshape(here, -1).argmax(axis=1)
                self.feature[t, here - 1:2 * here - 1], self.split[t, here - 1:2 * here - 1] = best // bins, best % bins
                node = self._step(t, node, binned)
            leaf = node - (2**self.depth - 1)
            g, h = (np.bincount(leaf, v, 2**self.depth) for v in (slope, weight))
            self.value[t] = self.rate * g / (h + self.penalty)
            margin += self.value[t][leaf]
        return self

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="left") for e, c in zip(self.edges, x.T)], axis=1)

    def _step(self, t, node, binned):
        right = binned[np.arange(len(node)), self.feature[t][node]] > self.split[t][node]
        return 2 * node + 1 + right

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log odds of the second class."""
        binned, total = self._binned(x), np.zeros(len(x))
        for t in range(self.trees):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = self._step(t, node, binned)
            total += self.value[t][node - (2**self.depth - 1)]
        return total
