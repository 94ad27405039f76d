"""Histogram gradient-boosted trees for a binary label, in flat arrays.

Every feature is cut into at most ``BINS`` quantile bins, so a split is found
from sums of gradients per bin, not from sorted rows. All trees are complete
binary trees of one depth and lie in three arrays (feature, threshold, leaf
value): scoring is ``depth`` indexing steps for all rows and trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    feature: np.ndarray  # trees x inner nodes
    threshold: np.ndarray  # trees x inner nodes; larger values go right
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        trees, inner = self.feature.shape
        total = np.full(len(x), self.base)
        if trees:
            tree, rows = np.arange(trees), np.arange(len(x))[:, None]
            node = np.zeros((len(x), trees), np.int64)
            while node.size and node[0, 0] < inner:
                right = x[rows, self.feature[tree, node]] > self.threshold[tree, node]
                node = 2 * node + 1 + right
            total = total + self.leaf[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit(
    x: np.ndarray,
    y: np.ndarray,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    least_weight: float = 2.0,
    shrink: float = 1.0,
) -> BoostedTrees:
    """Trees for features ``x`` and labels ``y`` (0 or 1).

    Without rows, or with one label only, the result is a constant: the
    smoothed share of label 1.
    """
    inner, width = 2**depth - 1, x.shape[1]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    if len(np.unique(y)) < 2:
        none = np.zeros((0, inner))
        return BoostedTrees(base, none.astype(np.int64), none, np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS)[1:-1])) for c in x.T]
    # A row's bin counts the cuts below it, so "bin > k" is "value > cuts[k]".
    bins = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    edges = np.full((width, BINS), np.inf)
    for f, c in enumerate(cuts):
        edges[f, : len(c)] = c
    feature = np.zeros((trees, inner), np.int64)
    threshold = np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    score = np.full(len(y), base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            place = (node - first) * BINS
            sums = np.empty((2, width, nodes, BINS))
            for f in range(width):
                at = place + bins[:, f]
                sums[0, f] = np.bincount(at, gradient, nodes * BINS).reshape(nodes, BINS)
                sums[1, f] = np.bincount(at, weight, nodes * BINS).reshape(nodes, BINS)
            left = sums.cumsum(axis=3)
            both = left[..., -1:]
            right = both - left
            gain = sum(g**2 / (h + shrink) for g, h in (left, right)) - both[0] ** 2 / (
                both[1] + shrink
            )
            gain[(left[1] < least_weight) | (right[1] < least_weight)] = 0
            flat = gain.transpose(1, 0, 2).reshape(nodes, -1)
            best = flat.argmax(axis=1)
            f, k = np.divmod(best, BINS)
            worth = flat[np.arange(nodes), best] > 1e-6
            feature[t, first : first + nodes] = f
            threshold[t, first : first + nodes] = np.where(worth, edges[f, k], np.inf)
            goes_right = x[np.arange(len(x)), feature[t, node]] > threshold[t, node]
            node = 2 * node + 1 + goes_right
        at = node - inner
        g, h = (np.bincount(at, v, inner + 1) for v in (gradient, weight))
        leaf[t] = rate * g / (h + shrink)
        score += leaf[t, at]
    return BoostedTrees(base, feature, threshold, leaf)
