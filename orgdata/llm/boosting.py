"""Gradient-boosted decision trees with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 256


@dataclass(frozen=True)
class BoostingOptions:
    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.3
    l2: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier. The node arrays have one element per node across all trees.

    A row descends to the child ``left`` if its ``feature`` is at most ``threshold``, otherwise to
    ``left + 1``. Leaves point to themselves, so traversal is vectorized over all rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of a feature matrix."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    monotonic: Sequence[int],
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Fit 0/1 labels with histogram-based Newton boosting (Chen and Guestrin, 2016).

    ``monotonic`` constrains each feature's effect on the probability: 1 for non-decreasing, -1 for
    non-increasing and 0 for unconstrained. With no training rows, every prediction is 0.5.
    """
    bin_edges = [_compute_bin_edges(column) for column in features.T]
    bins = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, features.T, strict=True)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    builder = _TreeBuilder(bins, bin_edges, np.asarray(monotonic), options)
    margins = np.full(len(labels), bias)
    roots = []
    nodes = []
    for _ in range(options.trees):
        predicted = _sigmoid(margins)
        roots.append(len(nodes))
        margins += builder.add_tree(
            nodes, predicted - labels, predicted * (1 - predicted)
        )
    return BoostedTrees(
        bias, options.depth, np.array(roots), *map(np.array, zip(*nodes))
    )


@dataclass(frozen=True)
class _TreeBuilder:
    bins: np.ndarray
    cuts: list[np.ndarray]
    monotonic: np.ndarray
    options: BoostingOptions

    def add_tree(
        self, nodes: list[tuple], gradient: np.ndarray, hessian: np.ndarray
    ) -> np.ndarray:
        """Append one tree to ``nodes``, breadth first, and return its output for every row.

        A split on a constrained feature also tightens the leaf value bounds of both subtrees,
        which keeps the whole tree monotonic.
        """
        output = np.zeros(len(gradient))
        queue = deque([(np.arange(len(gradient)), 0, -np.inf, np.inf)])
        while queue:
            rows, depth, lower, upper = queue.popleft()
            split = depth < self.options.depth and self._best_split(
                self.bins[rows], gradient[rows], hessian[rows], lower, upper
            )
            if not split:
                value, _ = self._leaf(
                    gradient[rows].sum(), hessian[rows].sum(), lower, upper
                )
                output[rows] = scaled_value = self.options.learning_rate * value
                nodes.append((0, np.inf, len(nodes), scaled_value))
                continue
            feature, split_bin, midpoint = split
            left_child = len(nodes) + len(queue) + 1
            nodes.append((feature, self.cuts[feature][split_bin], left_child, 0.0))
            direction = self.monotonic[feature]
            split_bounds = [(lower, midpoint), (midpoint, upper)]
            child_bounds = (
                split_bounds[::direction] if direction else [(lower, upper)] * 2
            )
            left_mask = self.bins[rows, feature] <= split_bin
            queue.append((rows[left_mask], depth + 1, *child_bounds[0]))
            queue.append((rows[~left_mask], depth + 1, *child_bounds[1]))
        return output

    def _best_split(
        self,
        bins: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
        lower: float,
        upper: float,
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, last left bin and midpoint of child values, or None."""
        left_sums = np.array(
            [
                [np.bincount(column, weights, _BINS).cumsum() for column in bins.T]
                for weights in (gradient, hessian, None)
            ]
        )
        right_sums = left_sums[:, :, -1:] - left_sums
        left_value, left_gain = self._leaf(left_sums[0], left_sums[1], lower, upper)
        right_value, right_gain = self._leaf(right_sums[0], right_sums[1], lower, upper)
        is_valid = (
            np.minimum(left_sums[2], right_sums[2])
            >= max(self.options.min_leaf_rows, 1)
        ) & (self.monotonic[:, None] * (right_value - left_value) >= 0)
        _, parent_gain = self._leaf(gradient.sum(), hessian.sum(), lower, upper)
        gains = np.where(is_valid, left_gain + right_gain - parent_gain, 0)
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left_value[best] + right_value[best]) / 2)
            if gains[best] > 1e-6
            else None
        )

    def _leaf(self, gradient_sum, hessian_sum, lower: float, upper: float):
        """Return the optimal leaf value within the bounds and the resulting loss reduction."""
        regularized_hessian = hessian_sum + self.options.l2
        value = np.clip(-gradient_sum / regularized_hessian, lower, upper)
        return value, -gradient_sum * value - regularized_hessian * value**2 / 2


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between adjacent values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    quantile_indices = np.linspace(0, len(midpoints) - 1, _BINS * 3 // 4 - 1).astype(
        int
    )
    return midpoints[
        np.union1d(quantile_indices, np.argsort(np.diff(distinct))[-_BINS // 4 :])
    ]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
