"""Align two tokenizations of the same bytes using merge-path partitioning (Odeh et al., 2012).

Merging the two sorted lists of token end offsets traces a path through the grid of token pairs. A
binary search along a diagonal finds where the path intersects it without performing the merge. This
splits the path into chunks with equal step counts, regardless of text and token lengths. All chunks
are processed together, with one vectorized operation per step, and each emits its own overlaps.
Token groups that span chunk boundaries are merged afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from orgdata.llm.batches import lengths_to_offsets

STEPS_PER_CHUNK = 64


@dataclass(frozen=True)
class Overlaps:
    """Overlaps in byte order: tokens ``a`` and ``b`` share ``sizes`` bytes in group ``groups``.

    ``closes`` marks the last overlap of a group, where both tokens end at the same offset.
    """

    a: np.ndarray
    b: np.ndarray
    sizes: np.ndarray
    groups: np.ndarray
    closes: np.ndarray


def find_overlaps(
    a_ends: np.ndarray, b_ends: np.ndarray, steps_per_chunk: int = STEPS_PER_CHUNK
) -> Overlaps:
    """Find the token overlaps between two arrays of end offsets.

    Both arrays must be positive, strictly increasing, and end at the same offset.
    """
    diagonals = np.arange(0, len(a_ends) + len(b_ends), steps_per_chunk)
    a = find_diagonal_intersections(a_ends, b_ends, diagonals)
    b = diagonals - a
    # Pad the offsets because the last chunk runs past the end, where all overlaps are empty.
    padding = np.full(steps_per_chunk + 1, a_ends.max(initial=0))
    a_offsets, b_offsets = (
        np.concatenate(([0], ends, padding)) for ends in (a_ends, b_ends)
    )
    a_ends, b_ends = a_offsets[1:], b_offsets[1:]

    position = np.maximum(a_offsets[a], b_offsets[b])
    num_closed = np.zeros_like(a)
    a_tokens, sizes, groups = np.empty((3, steps_per_chunk, len(a)), np.int32)
    closes = np.empty(sizes.shape, bool)
    for step in range(steps_per_chunk):
        a_end, b_end = a_ends[a], b_ends[b]
        end = np.minimum(a_end, b_end)
        a_tokens[step], sizes[step], groups[step] = a, end - position, num_closed
        closes[step] = a_end == b_end
        # On a tie, advance A first; the next step advances B and produces an empty overlap.
        a, b = a + (a_end <= b_end), b + (a_end > b_end)
        position = end
        num_closed = num_closed + closes[step]

    groups += lengths_to_offsets(num_closed)[:-1].astype(np.int32)
    steps = np.flatnonzero(sizes.T)
    a, sizes, groups, closes = (
        arr.T.ravel()[steps] for arr in (a_tokens, sizes, groups, closes)
    )
    return Overlaps(a, steps - a, sizes, groups, closes)


def find_diagonal_intersections(
    a_ends: np.ndarray, b_ends: np.ndarray, diagonals: np.ndarray
) -> np.ndarray:
    """For each diagonal d, count how many of the first d merged offsets come from ``a_ends``."""
    low = np.maximum(diagonals - len(b_ends), 0)
    high = np.minimum(diagonals, len(a_ends))
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        take_a = a_ends[mid] <= b_ends[diagonals[active] - mid - 1]
        low[active[take_a]], high[active[~take_a]] = mid[take_a] + 1, mid[~take_a]
    return low
