"""A small gradient-boosted tree classifier over numpy arrays.

Rows are learned from by the bins that their values fall into, so equal ones need to be given
only once, with their number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Trees of fixed depth over features binned at ``edges``; scores are log odds."""

    edges: list[np.ndarray]
    depth: int = 3
    trees: int = 40
    rate: float = 0.3
    ridge: float = 1.0
    start: float = 0.0
    grown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    def bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, rows[:, k], "right") for k, e in enumerate(self.edges)], 1)

    def fit(self, binned: np.ndarray, labels: np.ndarray, times: np.ndarray) -> BoostedTrees:
        """Learn from binned rows, each of which counts ``times`` as often."""
        count, width = binned.shape
        slots = binned + np.arange(width) * (BINS + 1)
        mean = np.clip(np.average(labels, weights=times), 1e-3, 1 - 1e-3)
        self.start = float(np.log(mean / (1 - mean)))
        score = np.full(count, self.start)
        for _ in range(self.trees):
            odds = 1 / (1 + np.exp(-score))
            slope, curve = times * (labels - odds), times * odds * (1 - odds)
            node = np.zeros(count, np.int64)
            feature, cut = np.zeros(2 ** self.depth - 1, np.int64), np.full(2 ** self.depth - 1, BINS + 1)
            for level in range(self.depth):
                nodes, first = 2 ** level, 2 ** level - 1
                size = nodes * width * (BINS + 1)
                where = ((node - first)[:, None] * width * (BINS + 1) + slots).ravel()
                sums = [np.bincount(where, np.repeat(x, width), size).reshape(nodes, width, BINS + 1) for x in (slope, curve)]
                low = [s.cumsum(2) for s in sums]
                high = [s[:, :, -1:] - s for s in low]
                gain = sum(g ** 2 / (h + self.ridge) for g, h in (low, high)).reshape(nodes, -1)
                best = gain.argmax(1)
                feature[first:first + nodes], cut[first:first + nodes] = best // (BINS + 1), best % (BINS + 1)
                node = 2 * node + 1 + (binned[np.arange(count), feature[node]] > cut[node])
            leaf = node - (2 ** self.depth - 1)
            sums = [np.bincount(leaf, x, 2 ** self.depth) for x in (slope, curve)]
            values = self.rate * sums[0] / (sums[1] + self.ridge)
            self.grown.append((feature, cut, values))
            score += values[leaf]
        return self

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        return self.predict_binned(self.bins(rows))

    def predict_binned(self, binned: np.ndarray) -> np.ndarray:
        at, score = np.arange(len(binned)), np.full(len(binned), self.start)
        for feature, cut, values in self.grown:
            node = np.zeros(len(binned), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[at, feature[node]] > cut[node])
            score += values[node - (2 ** self.depth - 1)]
        return 1 / (1 + np.exp(-score))
