"""Small gradient-boosted trees for a yes-or-no question, trained and applied with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth: split columns, limits and leaf values, one row per tree."""

    start: float
    columns: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.columns.shape[1]
        for column, limit, leaf in zip(self.columns, self.limits, self.leaves, strict=True):
            at = np.zeros(len(x), np.int64)
            while inner and at[:1].size and at[0] < inner:
                at = 2 * at + 1 + (x[rows, column[at]] > limit[at])
            out += leaf[at - inner]
        return out


def train(
    x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 32, least: float = 2.0
) -> BoostedTrees:
    """Fit log-loss by Newton steps; `least` is the smallest curvature that a branch may hold."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T, strict=True)])
    inner = 2**depth - 1
    mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(mean / (1 - mean)))
    columns, limits = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves, score = np.zeros((trees, inner + 1)), np.full(len(y), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, curve = y - p, p * (1 - p)
        at = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            cut = np.full(nodes, bins)
            for c, b in enumerate(binned):
                cell = (at - first) * bins + b
                g = np.bincount(cell, slope, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                h = np.bincount(cell, curve, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + rest_g**2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < least) | (rest_h < least)] = 0
                where = gain.argmax(axis=1)
                gain = gain[np.arange(nodes), where]
                for n in np.flatnonzero(gain > best):
                    best[n], cut[n] = gain[n], where[n]
                    columns[t, first + n], limits[t, first + n] = c, cuts[c][where[n]]
            chosen = columns[t, at]
            at = 2 * at + 1 + (binned[chosen, np.arange(len(y))] > cut[at - first])
        g, h = np.bincount(at - inner, slope, inner + 1), np.bincount(at - inner, curve, inner + 1)
        leaves[t] = rate * g / (h + 1)
        score += leaves[t][at - inner]
    return BoostedTrees(start, columns, limits, leaves)
