"""Gradient-boosted decision trees for small training sets, in numpy."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees of a fixed depth over binned features, fitted to the log loss."""

    def __init__(self, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 24):
        self.trees, self.depth, self.rate, self.bins = trees, depth, rate, bins

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.cuts)], axis=1)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.cuts = [np.unique(np.quantile(column, np.linspace(0, 1, self.bins + 1)[1:-1])) for column in x.T]
        binned, features = self._binned(x), x.shape[1]
        width, inner = self.bins + 1, 2**self.depth - 1
        flat = binned + np.arange(features) * width
        self.base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        self.feature = np.zeros((self.trees, inner), np.int64)
        self.cut = np.full((self.trees, inner), width)
        self.value = np.zeros((self.trees, 2**self.depth))
        score = np.full(len(y), self.base)
        for t in range(self.trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            node = np.zeros(len(y), np.int64)
            for level in range(self.depth):
                first, count = 2**level - 1, 2**level
                cell = ((node - first)[:, None] * features * width + flat).ravel()
                sums = [np.bincount(cell, np.repeat(v, features), count * features * width)
                        .reshape(count, features, width).cumsum(axis=2) for v in (slope, bend)]
                left, all_ = np.stack(sums), np.stack(sums)[:, :, :, -1:]
                gain = (left[0]**2 / (left[1] + 1) + (all_ - left)[0]**2 / ((all_ - left)[1] + 1)
                        - all_[0]**2 / (all_[1] + 1)).reshape(count, -1)
                best = gain.argmax(axis=1)
                good = gain[np.arange(count), best] > 1e-6
                self.feature[t, first:first + count] = best // width
                self.cut[t, first:first + count] = np.where(good, best % width, width)
                node = 2 * node + 1 + (binned[np.arange(len(y)), self.feature[t, node]] > self.cut[t, node])
            leaf = node - inner
            up, down = (np.bincount(leaf, v, 2**self.depth) for v in (slope, bend))
            self.value[t] = self.rate * up / (down + 1)
            score += self.value[t][leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of each row."""
        binned, rows = self._binned(x), np.arange(len(x))
        score = np.full(len(x), self.base)
        for t in range(self.trees):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[rows, self.feature[t, node]] > self.cut[t, node])
            score += self.value[t][node - 2**self.depth + 1]
        return score
