"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

BINS = 64
MIN_LEAF_ROWS = 3
L2_PENALTY = 1.0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as parallel node arrays.

    A row moves to a node's `left` child if its `feature` is at most `threshold`, and otherwise to the right
    child at `left + 1`. A leaf has an infinite threshold and points to itself as its left child.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of each row. Traversal is vectorized across rows and trees, one level at a time."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return self.bias + self.value[nodes].sum(axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.margins(features))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    n_trees: int = 60,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit an ensemble to 0/1 labels, minimizing log loss with Newton boosting.

    A constraint of 1 makes the probability non-decreasing in that feature, -1 makes it non-increasing, and
    0 leaves it unconstrained. With no training rows, the model always predicts 0.5.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(features, np.asarray(monotone_constraints), learning_rate)
    margins = np.full(len(labels), bias)
    roots = [builder.add_tree(labels, margins, depth) for _ in range(n_trees)]
    return Forest(
        *map(np.array, zip(*builder.nodes, strict=True)), np.array(roots), depth, bias
    )


class _TreeBuilder:
    """Builds trees from histograms of quantile-binned features."""

    def __init__(
        self,
        features: np.ndarray,
        monotone_constraints: np.ndarray,
        learning_rate: float,
    ) -> None:
        self.directions = monotone_constraints[:, None]
        self.learning_rate = learning_rate
        self.cuts = [_cut_points(column) for column in features.T]
        self.bins = np.array(list(map(np.searchsorted, self.cuts, features.T)))
        self.nodes: list[tuple | None] = []

    def add_tree(self, labels: np.ndarray, margins: np.ndarray, depth: int) -> int:
        """Fit a tree to the current residuals, update `margins` in place, and return the root index."""
        probabilities = _sigmoid(margins)
        grad_stats = np.array(
            [
                labels - probabilities,
                probabilities * (1 - probabilities),
                np.ones(len(labels)),
            ]
        )
        root = self._reserve(1)
        stack = [(root, np.arange(len(labels)), depth, -np.inf, np.inf)]
        while stack:
            node, rows, remaining_depth, low, high = stack.pop()
            split = (
                self._best_split(self.bins[:, rows], grad_stats[:, rows], low, high)
                if remaining_depth
                else None
            )
            if split is None:
                leaf_value = (
                    self.learning_rate
                    * _optimal_leaf_value(grad_stats[:, rows].sum(axis=1), low, high)[0]
                )
                self.nodes[node] = (0, np.inf, node, leaf_value)
                margins[rows] += leaf_value
                continue
            feature, split_bin, midpoint = split
            left = self._reserve(2)
            goes_left = self.bins[feature, rows] <= split_bin
            self.nodes[node] = (feature, self.cuts[feature][split_bin], left, 0.0)
            # For a constrained feature, bound both subtrees' leaf values at the midpoint to enforce monotonicity.
            bounds = {
                0: [(low, high)] * 2,
                1: [(low, midpoint), (midpoint, high)],
                -1: [(midpoint, high), (low, midpoint)],
            }
            left_bounds, right_bounds = bounds[self.directions[feature, 0]]
            stack.append((left, rows[goes_left], remaining_depth - 1, *left_bounds))
            stack.append(
                (left + 1, rows[~goes_left], remaining_depth - 1, *right_bounds)
            )
        return root

    def _reserve(self, count: int) -> int:
        self.nodes += [None] * count
        return len(self.nodes) - count

    def _best_split(
        self, bins: np.ndarray, grad_stats: np.ndarray, low: float, high: float
    ) -> tuple | None:
        """Return (feature, last left bin, midpoint of child values), or None if no valid split reduces the loss."""
        left = np.array(
            [
                [np.bincount(column, stat, BINS) for column in bins]
                for stat in grad_stats
            ]
        ).cumsum(axis=2)
        parent = left[:, :, -1:]
        right = parent - left
        (left_value, left_gain), (right_value, right_gain) = _optimal_leaf_value(
            left, low, high
        ), _optimal_leaf_value(right, low, high)
        is_valid = (np.minimum(left[2], right[2]) >= MIN_LEAF_ROWS) & (
            self.directions * (right_value - left_value) >= 0
        )
        gains = np.where(
            is_valid,
            left_gain + right_gain - _optimal_leaf_value(parent, low, high)[1],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )


def _cut_points(column: np.ndarray) -> np.ndarray:
    """Return up to `BINS - 1` split thresholds, each midway between two adjacent distinct values."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    return (
        midpoints
        if len(midpoints) < BINS
        else midpoints[np.arange(1, BINS) * len(midpoints) // BINS]
    )


def _optimal_leaf_value(
    grad_stats: np.ndarray, low: float, high: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value within [`low`, `high`] and its gain (loss reduction)."""
    residual = grad_stats[0]
    hessian = grad_stats[1] + L2_PENALTY
    value = np.clip(residual / hessian, low, high)
    return value, value * (residual - hessian * value / 2)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
