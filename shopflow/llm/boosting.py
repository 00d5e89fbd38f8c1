"""Gradient-boosted decision trees for yes/no labels, in numpy, with calibrated scores."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Tree levels below the root; a tree has 2 ** DEPTH leaves.
DEPTH = 3


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as arrays: per tree and inner node a feature and a cut, per leaf a value."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    scale: tuple[float, float]

    def margin(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        at_row = np.arange(len(rows))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[at_row, feature[node]] > cut[node])
            total += leaf[node - (2**DEPTH - 1)]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Calibrated probability of a yes for each row of features."""
        slope, offset = self.scale
        return _sigmoid(slope * self.margin(rows) + offset)


def _best_cut(bins: np.ndarray, grad: np.ndarray, hess: np.ndarray, n_bins: int) -> tuple[float, int, int]:
    """``(gain, feature, bin)`` of the best split of these rows; rows above the bin go right."""
    n_features = bins.shape[1]
    slot = (bins + n_bins * np.arange(n_features)).ravel()
    g = np.bincount(slot, np.repeat(grad, n_features), n_features * n_bins).reshape(n_features, n_bins).cumsum(axis=1)
    h = np.bincount(slot, np.repeat(hess, n_features), n_features * n_bins).reshape(n_features, n_bins).cumsum(axis=1)
    whole_g, whole_h = g[:, -1:], h[:, -1:]
    gain = g**2 / (h + 1) + (whole_g - g) ** 2 / (whole_h - h + 1) - whole_g**2 / (whole_h + 1)
    best = int(gain.argmax())
    return float(gain.flat[best]), best // n_bins, best % n_bins


def fit(rows: np.ndarray, yes: np.ndarray, trees: int = 40, rate: float = 0.3, n_bins: int = 24) -> BoostedTrees:
    """Fit on four fifths of the rows, taken in turn, and calibrate on the rest."""
    held = np.arange(len(rows)) % 5 == 0
    x, y = rows[~held], yes[~held].astype(float)
    edges = np.quantile(x, np.linspace(0, 1, n_bins + 1)[1:-1], axis=0)
    bins = np.stack([np.searchsorted(edges[:, j], x[:, j], side="left") for j in range(x.shape[1])], axis=1)
    inner = 2**DEPTH - 1
    features, cuts, leaves = [], [], []
    score = np.zeros(len(x))
    for _ in range(trees):
        p = _sigmoid(score)
        grad, hess = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        node = np.zeros(len(x), np.int64)
        for k in range(inner):
            own = np.flatnonzero(node == k)
            if len(own):
                gain, j, b = _best_cut(bins[own], grad[own], hess[own], n_bins)
                if gain > 1e-6 and b < n_bins - 1:
                    feature[k], cut[k] = j, edges[b, j]
                right = x[own, feature[k]] > cut[k]
                node[own] = 2 * k + 1 + right
        leaf = node - inner
        value = rate * np.bincount(leaf, grad, inner + 1) / (np.bincount(leaf, hess, inner + 1) + 1)
        score += value[leaf]
        features.append(feature)
        cuts.append(cut)
        leaves.append(value)
    model = BoostedTrees(np.array(features), np.array(cuts), np.array(leaves), (1.0, 0.0))
    return BoostedTrees(model.features, model.cuts, model.leaves, calibrate(model.margin(rows[held]), yes[held]))


def calibrate(margins: np.ndarray, yes: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that best fits held-out labels (Newton steps)."""
    targets = np.where(yes, (yes.sum() + 1) / (yes.sum() + 2), 1 / ((~yes.astype(bool)).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    weights, start, ridge = np.array([1.0, 0.0]), np.array([1.0, 0.0]), np.array([1.0, 0.1])
    for _ in range(50):
        p = _sigmoid(x @ weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (targets - p) - ridge * (weights - start))
        weights = weights + step / max(1.0, float(np.abs(step).max()))
    return float(weights[0]), float(weights[1])


def threshold_for(scores: np.ndarray, yes: np.ndarray, precision: float) -> float:
    """Lowest score from which on at least this share of the rows is a yes."""
    order = np.argsort(-scores, kind="stable")
    right = np.cumsum(yes[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return float(scores[order[good[-1]]]) if len(good) else 1.0
