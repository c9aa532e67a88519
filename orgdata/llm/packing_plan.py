"""Plan which chunk lengths to pack together, using only their histogram.

The method is non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends on
the number of length classes and not on the number of chunks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

Pattern = tuple[int, ...]


def plan_sequences(
    histogram: np.ndarray, depth: int = 3, length_classes: int = 256
) -> list[tuple[Pattern, int]]:
    """Return length patterns and repeat counts that exactly cover the histogram's chunks.

    ``histogram[n]`` is the number of chunks of length ``n``, and its last index is the capacity.
    Lengths are rounded up into at most ``length_classes`` buckets for the solver only. Remaining
    chunks are packed greedily by exact length, filling free space in the solver's sequences first.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    class_width = -(-capacity // length_classes)
    class_of = np.minimum(
        -(-np.arange(capacity + 1) // class_width), capacity // class_width
    )
    class_histogram = np.zeros(capacity // class_width + 1, np.int64)
    np.add.at(class_histogram, class_of, remaining)

    solver_plan, plan = [], []
    for classes, repeats in _solve_patterns(class_histogram, depth):
        solver_plan += _allocate_patterns(
            remaining,
            partial(_longest_in_classes, remaining, class_of, classes),
            repeats,
        )
    for pattern, repeats in solver_plan:
        fillers = _allocate_patterns(
            remaining,
            partial(_greedy_pattern, remaining, capacity - sum(pattern)),
            repeats,
        )
        plan += [(pattern + filler, count) for filler, count in fillers]
    while remaining.any():
        plan.append(
            _allocate_pattern(
                remaining, _greedy_pattern(remaining, capacity), remaining.max()
            )
        )
    return plan


def _solve_patterns(histogram: np.ndarray, depth: int) -> list[tuple[Pattern, int]]:
    """Fit least-squares repeat counts for patterns of up to ``depth`` lengths that fill a sequence.

    Counts are rounded and capped by the available chunks, so some chunks may remain unassigned.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    patterns = list(
        iter_full_patterns(capacity, np.flatnonzero(remaining).tolist(), depth)
    )
    packing_matrix = np.zeros((capacity + 1, len(patterns)))
    for index, pattern in enumerate(patterns):
        packing_matrix[:, index] = np.bincount(pattern, minlength=capacity + 1)
    repeats = solve_nnls(packing_matrix, remaining.astype(float))

    plan = [
        _allocate_pattern(remaining, patterns[index], round(repeats[index]))
        for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]
    ]
    return [(pattern, count) for pattern, count in plan if count]


def iter_full_patterns(space: int, lengths: list[int], depth: int) -> Iterator[Pattern]:
    """Yield combinations of up to ``depth`` of the ascending ``lengths`` that sum to ``space``."""
    for index, length in enumerate(lengths):
        if length == space:
            yield (length,)
        elif length < space <= length * depth:
            for rest in iter_full_patterns(
                space - length, lengths[: index + 1], depth - 1
            ):
                yield (length, *rest)


def solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the ``x >= 0`` that minimises ``|matrix @ x - target|`` (Lawson-Hanson method)."""
    tolerance = 1e-9 * max(np.abs(target).max(initial=0), 1)
    passive_set = np.empty(0, int)
    values = np.empty(0)
    gram = np.empty((0, 0))
    for _ in range(3 * matrix.shape[1]):
        neg_gradient = (target - matrix[:, passive_set] @ values) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        values = np.append(values, 0)
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = matrix[:, passive_set[-1]] @ matrix[:, passive_set]
        # Step towards the unconstrained optimum; variables that reach zero leave the passive set.
        while (
            (optimum := np.linalg.solve(gram, target @ matrix[:, passive_set])) < 0
        ).any():
            is_negative = optimum < 0
            values += (optimum - values) * np.min(
                values[is_negative] / (values - optimum)[is_negative]
            )
            is_positive = values > tolerance * 1e-3
            passive_set = passive_set[is_positive]
            values = values[is_positive]
            gram = gram[np.ix_(is_positive, is_positive)]
        values = optimum
    solution = np.zeros(matrix.shape[1])
    solution[passive_set] = values
    return solution


def _allocate_pattern(
    left: np.ndarray, pattern: Pattern, max_repeats: int
) -> tuple[Pattern, int]:
    """Allocate a pattern up to ``max_repeats`` times, decrementing histogram ``left`` in place."""
    length_counts = Counter(pattern)
    repeats = int(
        min(
            [
                max_repeats,
                *(left[length] // count for length, count in length_counts.items()),
            ]
        )
    )
    for length, count in length_counts.items():
        left[length] -= repeats * count
    return pattern, repeats


def _allocate_patterns(
    left: np.ndarray, next_pattern: Callable[[], Pattern], repeats_needed: int
) -> list[tuple[Pattern, int]]:
    """Allocate ``repeats_needed`` repeats in total, switching pattern when a length runs out."""
    allocations = []
    while repeats_needed:
        allocations.append(_allocate_pattern(left, next_pattern(), repeats_needed))
        repeats_needed -= allocations[-1][1]
    return allocations


def _longest_in_classes(
    left: np.ndarray, class_of: np.ndarray, classes: Pattern
) -> Pattern:
    """Return the longest remaining chunk length for each slot in a pattern of length classes."""
    available, pattern = left.copy(), []
    for length_class in classes:
        pattern.append(
            int(np.flatnonzero((class_of == length_class) & (available > 0))[-1])
        )
        available[pattern[-1]] -= 1
    return tuple(pattern)


def _greedy_pattern(left: np.ndarray, space: int) -> Pattern:
    """Build a pattern by repeatedly adding the longest remaining chunk that fits in ``space``."""
    max_length, pattern = space, []
    while (candidates := np.flatnonzero(left[: max_length + 1])).size:
        length = int(candidates[-1])
        count = int(min(left[length], space // length))
        pattern += [length] * count
        space -= length * count
        max_length = min(space, length - 1)
    return tuple(pattern)
