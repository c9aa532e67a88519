"""Sort suffixes using prefix-free parsing (Boucher, Gagie, Kuhnle and Manzini, 2018).

Triggers are fixed-length strings selected by a rolling hash. A phrase runs from the start of one
trigger to the end of the next. No phrase suffix longer than a trigger is a prefix of another, so
text suffixes can be compared by their phrase suffixes, with ties broken by the phrases that
follow. Bytes are sorted only in the dictionary of distinct phrases, which is small if the texts
are repetitive.

A string is a trigger if its minimum rolling hash is the first or the last (a closed syncmer; Edgar,
2021). Unlike a test for a zero remainder, this bounds the distance between triggers, so the first
``depth`` bytes of every suffix contain its entire phrase suffix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from orgdata.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    flatten_bytes,
    sort_rows,
)

_ROLLING_BYTES, _ROLLING_BASE = 4, 0x9E3779B1
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93

# Number of bytes hashed at a time, small enough to stay in the CPU cache.
_CHUNK_SIZE = 32_768


@dataclass(frozen=True)
class Phrases:
    """Phrases parsed from a buffer of concatenated texts.

    For each phrase, ``owners`` holds its text index, ``starts`` its byte offset in the buffer and
    ``strides`` the distance to the next phrase. ``suffixes`` counts its suffixes with at least
    ``depth`` bytes remaining in the text, which is zero for a text's last phrase.
    """

    owners: np.ndarray
    starts: np.ndarray
    strides: np.ndarray
    suffixes: np.ndarray
    is_last: np.ndarray


@dataclass(frozen=True)
class SuffixOrder:
    """Suffixes identified by text index (``owners``) and ``offsets``, with their sort ``order``.

    ``run_sizes`` holds the size of each run of sorted suffixes sharing their first ``depth`` bytes.
    """

    owners: np.ndarray
    offsets: np.ndarray
    order: np.ndarray
    run_sizes: np.ndarray


class PrefixFreeParser:
    """Parses texts into phrases for comparing suffixes of at least ``depth`` bytes."""

    def __init__(self, depth: int) -> None:
        if depth < 3:
            raise ValueError("strings must be at least three bytes long")
        self.depth = depth
        self._rolled = min(_ROLLING_BYTES, depth - 2)
        self.longest_stride = (depth - self._rolled) // 2
        self.trigger_bytes = self._rolled + self.longest_stride

    def parse(self, data: np.ndarray, text_offsets: np.ndarray) -> Phrases:
        """Split the texts at ``text_offsets`` into phrases. Each text starts a new phrase."""
        is_phrase_start = np.zeros(len(data) + 1, bool)
        for chunk_start in range(0, len(data) - self.trigger_bytes + 1, _CHUNK_SIZE):
            is_trigger = self._triggers(
                data[chunk_start : chunk_start + _CHUNK_SIZE + self.trigger_bytes - 1]
            )
            is_phrase_start[chunk_start : chunk_start + len(is_trigger)] = is_trigger
        tail_lengths = np.minimum(np.diff(text_offsets), self.trigger_bytes - 1)
        is_phrase_start[
            concat_ranges(text_offsets[1:] - tail_lengths, tail_lengths)
        ] = False
        is_phrase_start[text_offsets] = True

        phrase_offsets = np.flatnonzero(is_phrase_start)
        starts = phrase_offsets[:-1]
        strides = np.diff(phrase_offsets)
        text_indices = lengths_to_parent_indices(
            np.diff(np.searchsorted(phrase_offsets, text_offsets))
        )
        remaining_bytes = text_offsets[text_indices + 1] - starts
        suffix_counts = np.clip(remaining_bytes - self.depth + 1, 0, strides)
        return Phrases(
            text_indices, starts, strides, suffix_counts, strides == remaining_bytes
        )

    def trigger_hashes(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a non-negative 63-bit hash of the trigger at each offset in ``starts``."""
        triggers = _extract_windows(
            data, starts, self.trigger_bytes + -self.trigger_bytes % 8
        )
        triggers[:, self.trigger_bytes :] = 0
        hashes = np.ones(len(starts), np.uint64)
        for block in triggers.view("<u8").T:
            hashes = (hashes ^ block) * np.uint64(_HASH_MULTIPLIER)
            hashes ^= hashes >> np.uint64(32)
        return (hashes * np.uint64(_HASH_MULTIPLIER) >> np.uint64(1)).view(np.int64)

    def sort_suffixes(self, texts: pa.Array) -> SuffixOrder:
        """Sort all suffixes of at least ``depth`` bytes. Suffixes never cross text boundaries."""
        data, text_offsets = flatten_bytes(texts)
        phrases = self.parse(data, text_offsets)
        lengths = phrases.strides + np.where(phrases.is_last, 0, self.trigger_bytes)
        encoded = extract_substrings(data, phrases.starts, lengths).dictionary_encode()
        dictionary = encoded.dictionary
        parse = encoded.indices.to_numpy()

        max_suffix_counts = np.zeros(len(dictionary), np.int64)
        np.maximum.at(max_suffix_counts, parse, phrases.suffixes)
        dictionary_ranks = _dictionary_suffix_ranks(dictionary, max_suffix_counts)
        parse_ranks = _parse_suffix_ranks(
            _rank_strings(dictionary)[parse], phrases.is_last
        )

        phrase_indices = lengths_to_parent_indices(phrases.suffixes)
        phrase_suffix_ranks = dictionary_ranks[
            concat_ranges(
                lengths_to_offsets(max_suffix_counts)[parse], phrases.suffixes
            )
        ]
        order, group_sizes = sort_rows(
            phrase_suffix_ranks, parse_ranks[phrase_indices + 1]
        )

        # Adjacent suffixes can only match if their phrase suffixes are equal, in which case the
        # leading bytes are already known to match.
        starts = concat_ranges(phrases.starts, phrases.suffixes)
        group_offsets = lengths_to_offsets(group_sizes)
        distinct_indices = order[group_offsets[:-1]]
        candidates = np.flatnonzero(np.diff(phrase_suffix_ranks[distinct_indices]) == 0)
        left_windows, right_windows = (
            _extract_windows(
                data,
                starts[indices] + self.trigger_bytes,
                self.depth - self.trigger_bytes,
            )
            for indices in (
                distinct_indices[candidates],
                distinct_indices[candidates + 1],
            )
        )
        run_offsets = np.delete(
            group_offsets, candidates[(left_windows == right_windows).all(axis=1)] + 1
        )
        text_indices = phrases.owners[phrase_indices]
        return SuffixOrder(
            text_indices,
            starts - text_offsets[text_indices],
            order,
            np.diff(run_offsets),
        )

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(data) - self._rolled + 1, np.uint32)
        for offset in range(self._rolled):
            hashes += data[offset : offset + len(hashes)]
            hashes *= np.uint32(_ROLLING_BASE)
        min_hashes = hashes
        window_size = 1
        last_offset = self.longest_stride
        while window_size <= last_offset:
            step = min(window_size, last_offset + 1 - window_size)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            window_size = window_size + step
        return min_hashes == np.minimum(hashes[:-last_offset], hashes[last_offset:])


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    """Copy short, possibly overlapping byte ranges into a binary array."""
    width = int(lengths.max(initial=0))
    length_mask = np.tri(width + 1, width, -1, bool)[lengths]
    return to_binary_array(
        _extract_windows(data, starts, width)[length_mask], lengths_to_offsets(lengths)
    )


def _extract_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a row of ``width`` bytes for each offset in ``starts``, zero-padded past the end."""
    return sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]


def _rank_strings(strings: pa.BinaryArray) -> np.ndarray:
    """Return the 1-based dense rank of each string."""
    return pc.rank(strings, tiebreaker="dense").to_numpy().view(np.int64)


def _dictionary_suffix_ranks(
    dictionary: pa.BinaryArray, counts: np.ndarray
) -> np.ndarray:
    """Return the inverse suffix array over each dictionary phrase's ``counts`` longest suffixes."""
    data, offsets = flatten_bytes(dictionary)
    starts = concat_ranges(offsets[:-1], counts)
    return _rank_strings(
        extract_substrings(data, starts, np.repeat(offsets[1:], counts) - starts)
    )


def _parse_suffix_ranks(ranks: np.ndarray, is_last: np.ndarray) -> np.ndarray:
    """Compute the parse's inverse suffix array by prefix doubling. End of text sorts first."""
    num_phrases = len(ranks)
    ranks = np.append(ranks, 0)
    next_indices = np.append(
        np.where(is_last, num_phrases, np.arange(1, num_phrases + 1)), num_phrases
    )
    while (next_indices < num_phrases).any():
        order, group_sizes = sort_rows(ranks, ranks[next_indices])
        ranks[order] = lengths_to_parent_indices(group_sizes)
        next_indices = next_indices[next_indices]
    return ranks
