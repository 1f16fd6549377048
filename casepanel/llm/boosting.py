"""Gradient-boosted trees for two classes, held as flat node arrays and scored without a Python loop over rows.

Trees are complete to a fixed depth: the children of node i are 2i+1 and 2i+2, and a branch that
stops early repeats its value below.  A feature can be bound to raise (+1) or lower (-1) the score
only; splits that would break this are not taken, and children keep to their parent's range.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    feature: np.ndarray  # [tree, node]
    threshold: np.ndarray  # [tree, node]; greater values go right
    value: np.ndarray  # [tree, node]
    base: float
    depth: int


def predict(trees: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of ``x``."""
    total = np.full(len(x), trees.base)
    rows = np.arange(len(x))
    for feature, threshold, value in zip(trees.feature, trees.threshold, trees.value, strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(trees.depth):
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += value[node]
    return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    monotone: np.ndarray,
    n_trees: int = 60,
    depth: int = 3,
    rate: float = 0.2,
    n_bins: int = 64,
    smallest: int = 10,
    ridge: float = 1.0,
) -> Trees:
    """Boost ``n_trees`` trees on log loss.  With a single class (or no rows) there are no trees."""
    share = float(np.clip(y.mean(), 1e-3, 1 - 1e-3)) if len(y) else 0.5
    base = float(np.log(share / (1 - share)))
    n_nodes, n_features = 2 ** (depth + 1) - 1, x.shape[1]
    feature = np.zeros((n_trees, n_nodes), np.int64)
    threshold = np.full((n_trees, n_nodes), np.inf)
    value = np.zeros((n_trees, n_nodes))
    if len(np.unique(y)) < 2:
        return Trees(feature[:0], threshold[:0], value[:0], 4.0 if len(y) == 0 or y[0] else -4.0, depth)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in x.T]
    bins = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T, strict=True)], 1)
    slots = np.arange(n_features) * n_bins + bins
    total = np.full(len(x), base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = p - y, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        low, high = np.full(n_nodes, -np.inf), np.full(n_nodes, np.inf)
        value[t, 0] = -slope.sum() / (curve.sum() + ridge)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            flat = ((node - first)[:, None] * (n_features * n_bins) + slots).ravel()

            def histogram(weights: np.ndarray | None, flat=flat, width=width) -> np.ndarray:
                weights = None if weights is None else np.repeat(weights, n_features)
                counts = np.bincount(flat, weights, width * n_features * n_bins)
                return counts.reshape(width, n_features, n_bins).cumsum(2)

            g, h, n = histogram(slope), histogram(curve), histogram(None)
            gr, hr, nr = g[..., -1:] - g, h[..., -1:] - h, n[..., -1:] - n
            bounds = low[first : first + width, None, None], high[first : first + width, None, None]
            left, right = np.clip(-g / (h + ridge), *bounds), np.clip(-gr / (hr + ridge), *bounds)
            gain = -(g * left + (h + ridge) * left**2 / 2 + gr * right + (hr + ridge) * right**2 / 2)
            whole = np.clip(value[t, first : first + width], low[first : first + width], high[first : first + width])
            gain += (g[:, 0, -1] * whole + (h[:, 0, -1] + ridge) * whole**2 / 2)[:, None, None]
            bad = (n < smallest) | (nr < smallest) | (monotone[:, None] * (right - left) < 0)
            gain = np.where(bad, -np.inf, gain).reshape(width, -1)
            best = gain.argmax(1)
            for i in range(width):
                at, f, b = first + i, best[i] // n_bins, best[i] % n_bins
                children = [2 * at + 1, 2 * at + 2]
                low[children], high[children] = low[at], high[at]
                if gain[i, best[i]] <= 1e-6 or b >= len(cuts[f]):
                    value[t, children] = value[t, at]
                    continue
                feature[t, at], threshold[t, at] = f, cuts[f][b]
                value[t, children] = left[i, f, b], right[i, f, b]
                if monotone[f]:
                    middle = (left[i, f, b] + right[i, f, b]) / 2
                    below, above = children if monotone[f] > 0 else children[::-1]
                    high[below], low[above] = middle, middle
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[t, node]] > threshold[t, node])
        value[t] *= rate
        total += value[t, node]
    return Trees(feature, threshold, value, base, depth)
