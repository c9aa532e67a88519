"""Arrow and NumPy helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 1024 * 1024


@dataclass(frozen=True)
class EncodedWords:
    """The words of several texts in one run of ``codes``; text ``i`` starts at ``offsets[i]``."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        flat = parts.flatten().cast(pa.binary())
        is_word = pc.binary_length(flat).to_numpy() > 0
        encoded = flat.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each word, the index of its text."""
        return lengths_to_parent_indices(self.counts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs of these lengths, the index of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the half-open intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def sort_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order that sorts rows of non-negative integers, and the sizes of the equal runs."""
    key = columns[0].astype(np.int64)
    bound = int(columns[0].max(initial=0)) + 1
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if bound * width >= 2**63:
            key, bound = np.unique(key, return_inverse=True)[1], len(key)
        key *= width
        key += column
        bound *= width
    row_bits = len(key).bit_length()
    if bound << row_bits < 2**63:
        # Sorting numbers that carry their row along is several times faster than an argsort.
        key <<= row_bits
        key |= np.arange(len(key))
        key.sort()
        order = key & (1 << row_bits) - 1
        key >>= row_bits
    else:
        order = np.argsort(key)
        key = key[order]
    return order, np.diff(np.flatnonzero(np.diff(key, prepend=-1)), append=len(key))


def slices_by_weight(weights: np.ndarray, budget: float) -> list[slice]:
    """Cut a sequence into slices that weigh no more than ``budget`` plus their last element."""
    firsts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*firsts.tolist(), len(weights)])]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_texts(texts: pa.Array) -> list[slice]:
    """Slices of whole texts that are small enough for per-word arrays; at least one."""
    return slices_by_weight(byte_lengths(texts), BLOCK_BYTES) or [slice(0, 0)]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup a task's rows into blocks of about ``block_bytes``. No ``text`` is ever cut."""
    pending, size = [], 0
    for batch in batches:
        weights = byte_lengths(batch["text"]) + 8
        for part in slices_by_weight(weights, max(block_bytes // 16, 1)):
            pending.append(batch[part])
            size += weights[part].sum()
            if size >= block_bytes:
                yield pa.concat_batches(pending)
                pending, size = [], 0
    if pending:
        yield pa.concat_batches(pending)


def to_list_array(
    values: pa.Array | np.ndarray,
    lengths: np.ndarray,
    is_null: np.ndarray | None = None,
) -> pa.ListArray:
    """Consecutive runs of ``values`` as lists."""
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values, mask=mask
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all the strings in one run, and their offsets in it; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``raw_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
