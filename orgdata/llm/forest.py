"""A forest of random-projection trees, searched with a shared priority queue."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Added to each split threshold so duplicate vectors stay on the same side despite rounding errors.
_EPSILON = 1e-9


@dataclass(frozen=True)
class RandomProjectionForest:
    """Complete binary trees that partition unit-normalized vectors.

    Each tree level projects onto one random direction (Hyvönen et al., 2016), and each node splits
    at the median of its sample rows. Nodes are stored in heap order, with the root at index 1.
    Tree depth is based on the size of the full table. Levels deeper than ``thresholds`` have too
    few sample rows per node, so they use the per-level median of the whole sample from ``medians``.
    Leaf IDs are unique across the forest.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    medians: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        trees: int,
        leaf_size: int,
        seed: int,
        table_rows: int = 0,
    ) -> RandomProjectionForest:
        fitted_depth, depth = (
            max(num_rows // leaf_size, 1).bit_length() - 1
            for num_rows in (len(sample), max(len(sample), table_rows))
        )
        directions = np.random.default_rng(seed).normal(
            size=(trees, sample.shape[1], depth)
        )
        if depth <= sample.shape[1]:
            directions = np.linalg.qr(directions).Q
        thresholds = np.zeros((trees, 2**fitted_depth))
        medians = np.zeros((trees, depth))
        normalized = normalize_vectors(sample)
        for tree in range(trees):
            level_projections = (normalized @ directions[tree]).T
            medians[tree] = np.median(level_projections, axis=1) + _EPSILON
            nodes = np.ones(len(sample), np.min_scalar_type(2 ** (fitted_depth + 1)))
            for projections in level_projections[:fitted_depth]:
                order = np.argsort(projections)
                order = order[np.argsort(nodes[order], kind="stable")]
                node_ids, starts, sizes = np.unique(
                    nodes[order], True, return_counts=True
                )
                middle_values = projections[
                    order[[starts + (sizes - 1) // 2, starts + sizes // 2]]
                ]
                thresholds[tree, node_ids] = middle_values.mean(axis=0) + _EPSILON
                nodes = 2 * nodes + (projections > thresholds[tree, nodes])
        return cls(directions, thresholds, medians)

    @property
    def leaf_count(self) -> int:
        trees, depth = self.medians.shape
        return trees * 2**depth

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf ID of each vector in each tree."""
        trees, depth = self.medians.shape
        normalized = normalize_vectors(vectors)
        leaf_ids = np.empty((len(vectors), trees), np.int64)
        for tree, splits in enumerate(self.thresholds):
            nodes = np.ones(len(vectors), np.int64)
            for level, projections in enumerate((normalized @ self.directions[tree]).T):
                threshold = (
                    splits[nodes]
                    if 2**level < len(splits)
                    else self.medians[tree, level]
                )
                nodes = 2 * nodes + (projections > threshold)
            leaf_ids[:, tree] = nodes + (tree - 1) * 2**depth
        return leaf_ids

    def walks(self, queries: np.ndarray) -> Iterator[Iterator[int]]:
        """Yield one iterator per query over the leaf IDs of all trees, in best-first order."""
        thresholds = self.thresholds.tolist()
        medians = self.medians.tolist()
        for query in normalize_vectors(queries):
            projections = (query @ self.directions).tolist()
            levels = [
                list(zip(*tree, strict=True))
                for tree in zip(projections, medians, strict=True)
            ]
            yield _best_first_search(levels, thresholds)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _best_first_search(
    levels: list[list[tuple[float, float]]], thresholds: list[list[float]]
) -> Iterator[int]:
    """Yield leaf IDs by ascending cost: the sum of squared distances to the hyperplanes crossed."""
    num_fitted_nodes = len(thresholds[0])
    leaves_per_tree = 2 ** len(levels[0])
    queue = [(0.0, tree, 1) for tree in range(len(thresholds))]
    while queue:
        cost, tree, node = heapq.heappop(queue)
        splits = thresholds[tree]
        for projection, median in levels[tree][node.bit_length() - 1 :]:
            margin = projection - (splits[node] if node < num_fitted_nodes else median)
            node = 2 * node + (margin > 0)
            heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
        yield node + (tree - 1) * leaves_per_tree
