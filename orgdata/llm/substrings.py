"""Cross-document passage deduplication using difference-cover anchors.

A difference cover modulo ``period`` is a set of residues whose pairwise differences include every
residue (Burkhardt and Kärkkäinen, 2003). Whatever the offset between two copies of a passage,
one of its first ``period`` words falls on a cover position in both. It is therefore enough to hash
short anchors at cover positions, about a fifth of all positions with the default period of 31.

Only anchors found in at least two documents are extended to the full windows that contain them.
Windows are compared by a 128-bit hash. There is no pairwise comparison: each window only needs the
minimum id of the documents that contain it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    when,
)

from orgdata.llm.batches import (
    EncodedWords,
    interval_mask,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    flatten_bytes,
    iter_text_blocks,
    slice_texts,
)
from orgdata.llm.frames import unwrap_row, wrap_row
from orgdata.storage.scratch import materialize

# Perfect difference sets, the smallest possible covers of their periods.
_PERFECT_COVERS = {
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
}

# Odd multipliers for the two 64-bit halves of the rolling hash.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

_BLOCK_BYTES = 4 * 1024 * 1024

# Status of an occurrence within its block (the ``standing`` column): its hash appears in no other
# document, only in documents with larger ids, or in a document with a smaller id.
_ALONE, _FIRST, _LATER = 0, 1, 2

_DOCUMENT_KEYS = ["doc_id", "version"]
_OCCURRENCES_SCHEMA = (
    "doc_id long, version int, standing byte, start int, again array<int>, hash long"
)


def difference_cover(period: int) -> tuple[int, ...]:
    """Return residues modulo ``period`` whose pairwise differences include every residue."""
    step = math.isqrt(period - 1) + 1
    fallback_cover = {
        *range(step),
        *(multiple % period for multiple in range(0, period + step, step)),
    }
    return _PERFECT_COVERS.get(period) or tuple(sorted(fallback_cover))


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 50, period: int = 31
) -> DataFrame:
    """Remove from ``text`` every ``window``-word sequence found in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the half-open word
    ranges (``start``, ``end``) that were removed. Words are removed with their trailing whitespace;
    everything else is preserved. Windows are matched against the original input, and duplicates
    within a single document are kept.

    Null, empty and short texts are returned unchanged, as are rows with a null id, which are
    excluded from matching. Rows sharing an id are all returned and are not deduplicated against
    each other.
    """
    deduped_df = _deduplicate_windows(docs, window, period)
    field_names = deduped_df.schema["cut"].dataType.names
    return unwrap_row(deduped_df, **{name: col("cut")[name] for name in field_names})


def strip_repeated_passages(
    docs: DataFrame, *, window: int = 50, period: int = 31
) -> DataFrame:
    """Like ``remove_repeated_passages``, but add no columns and drop fully duplicated documents."""
    deduped_df = _deduplicate_windows(docs, window, period).select(
        "row", inline(array("cut"))
    )
    return unwrap_row(
        deduped_df.where("n_removed = 0 OR n_removed < n_words"), text=col("text")
    )


def _deduplicate_windows(docs: DataFrame, window: int, period: int) -> DataFrame:
    if not 1 <= period <= window:
        raise ValueError("the period must be from 1 to the window's length")
    anchors = _Anchors(window, period, difference_cover(period))
    keyed_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
        wrap_row(),
    )
    texts = keyed_df.where("doc_id IS NOT NULL").select(*_DOCUMENT_KEYS, "row.text")

    # Partition keys depend on block contents, so sort to give a retried task the same blocks.
    anchors_df = texts.sortWithinPartitions(*_DOCUMENT_KEYS).mapInArrow(
        anchors.place, _OCCURRENCES_SCHEMA
    )
    anchor_spec = _hash_window_spec("hash")
    in_multiple_docs = F.min("doc_id").over(anchor_spec) < F.max("doc_id").over(
        anchor_spec
    )
    shared_starts = _collect_starts_by_document(
        anchors_df, in_multiple_docs | (col("standing") != _ALONE)
    )

    candidates_df = texts.join(shared_starts, _DOCUMENT_KEYS).sortWithinPartitions(
        *_DOCUMENT_KEYS
    )
    windows_df = candidates_df.mapInArrow(
        anchors.extend, f"{_OCCURRENCES_SCHEMA}, check long"
    )
    is_duplicate = F.min("doc_id").over(_hash_window_spec("hash", "check")) < col(
        "doc_id"
    )
    duplicate_starts = _collect_starts_by_document(
        windows_df, is_duplicate | (col("standing") == _LATER)
    )

    return keyed_df.join(duplicate_starts, _DOCUMENT_KEYS, "left").select(
        "row", _remove_windows(window).alias("cut")
    )


def _hash_window_spec(*hash_cols: str) -> WindowSpec:
    """Partition by hash, salting ``_LATER`` occurrences with their document id.

    Those are already known to be duplicates within their block. Salting them prevents a passage
    that appears in, say, a third of all documents from becoming a hot key.
    """
    return Window.partitionBy(
        *hash_cols, when(col("standing") == _LATER, col("doc_id"))
    )


def _collect_starts_by_document(occurrences: DataFrame, condition: Column) -> DataFrame:
    filtered_df = occurrences.withColumn("wanted", condition).where("wanted")
    starts = concat(collect_list("start"), flatten(collect_list("again")))
    return materialize(filtered_df.groupBy(*_DOCUMENT_KEYS).agg(starts.alias("starts")))


@dataclass(frozen=True)
class _Anchors:
    window: int
    period: int
    cover: tuple[int, ...]

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield anchors at the cover positions of each document with at least ``window`` words."""
        anchor_length = self.window - self.period + 1
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = EncodedWords.of(block["text"])
            start_counts = np.where(
                words.counts >= self.window, words.counts - anchor_length + 1, 0
            )
            doc_indices = lengths_to_parent_indices(start_counts)
            starts = concat_ranges(np.zeros_like(start_counts), start_counts)
            in_cover = np.isin(starts % self.period, self.cover)
            yield _build_occurrences(
                block,
                words,
                doc_indices[in_cover],
                starts[in_cover],
                anchor_length,
                ["hash"],
            )

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the windows that contain one of the anchors at ``starts``."""
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            words = EncodedWords.of(block["text"])
            doc_indices = pc.list_parent_indices(block["starts"]).to_numpy()
            anchor_starts = (
                words.offsets[doc_indices] + block["starts"].flatten().to_numpy()
            )
            min_starts = np.maximum(
                anchor_starts - self.period + 1, words.offsets[doc_indices]
            )
            max_starts = np.minimum(
                anchor_starts, words.offsets[doc_indices + 1] - self.window
            )
            flat_starts = np.flatnonzero(
                interval_mask(min_starts, max_starts + 1, len(words.codes))
            )
            doc_indices = words.owners[flat_starts]
            starts = flat_starts - words.offsets[doc_indices]
            yield _build_occurrences(
                block, words, doc_indices, starts, self.window, ["hash", "check"]
            )


def _build_occurrences(
    block: pa.RecordBatch,
    words: EncodedWords,
    doc_indices: np.ndarray,
    starts: np.ndarray,
    length: int,
    hash_cols: list[str],
) -> pa.RecordBatch:
    """Build rows for the ``length``-word n-grams at ``starts`` in the texts at ``doc_indices``.

    An n-gram repeated within a text produces one row, with its other start positions in ``again``.
    """
    hashes = _rolling_hashes(
        words, words.offsets[doc_indices] + starts, length, len(hash_cols)
    )
    order = np.argsort(hashes[0], kind="stable")
    hashes = hashes[:, order]
    doc_indices = doc_indices[order]
    starts = starts[order].astype(np.int32)
    is_new_hash = np.ones(len(order), bool)
    is_new_hash[1:] = np.diff(hashes).any(axis=0)
    is_first_in_doc = is_new_hash | (np.diff(doc_indices, prepend=-1) != 0)
    repeat_counts = np.diff(np.flatnonzero(is_first_in_doc), append=len(order)) - 1

    doc_ids = block["doc_id"].to_numpy()[doc_indices[is_first_in_doc]]
    columns = {
        "doc_id": doc_ids,
        "version": block["version"].take(doc_indices[is_first_in_doc]),
        "standing": _classify_occurrences(doc_ids, is_new_hash[is_first_in_doc]),
        "start": starts[is_first_in_doc],
        "again": to_list_array(
            starts[~is_first_in_doc], repeat_counts, is_null=repeat_counts == 0
        ),
        **dict(zip(hash_cols, hashes[:, is_first_in_doc], strict=True)),
    }
    # Restore document order so that adjacent rows are similar and compress well.
    return pa.record_batch(columns).take(np.argsort(order[is_first_in_doc]))


def _rolling_hashes(
    words: EncodedWords, flat_starts: np.ndarray, length: int, num_hashes: int
) -> np.ndarray:
    """Compute polynomial hashes of the word hashes modulo 2**64, using one prefix sum per base."""
    digests = b"".join(map(xxhash.xxh3_128_digest, words.vocabulary.to_numpy(False)))
    word_hashes = np.frombuffer(digests, "<u8").reshape(-1, 2).T

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(words.codes), base, np.uint64))

    hashes = np.empty((num_hashes, len(flat_starts)), np.uint64)
    for i, base in enumerate(_HASH_BASES[:num_hashes]):
        terms = word_hashes[i][words.codes] * compute_powers(base)
        prefix_sums = np.cumulative_sum(terms, include_initial=True)
        hashes[i] = (
            prefix_sums[flat_starts + length] - prefix_sums[flat_starts]
        ) * compute_powers(pow(base, -1, 2**64))[flat_starts]
    return hashes.view(np.int64)


def _classify_occurrences(doc_ids: np.ndarray, is_new_hash: np.ndarray) -> np.ndarray:
    group_starts = np.flatnonzero(is_new_hash)
    group_indices = np.cumsum(is_new_hash) - 1
    min_ids, max_ids = (
        ufunc.reduceat(doc_ids, group_starts)[group_indices]
        for ufunc in (np.minimum, np.maximum)
    )
    return np.select(
        [doc_ids > min_ids, doc_ids < max_ids], [_LATER, _FIRST], _ALONE
    ).astype(np.int8)


def _remove_windows(window: int) -> Column:
    spans_type = "array<struct<start: long, end: long>>"

    @arrow_udf(f"text string, n_words long, n_removed long, removed_spans {spans_type}")
    def remove_spans(texts: pa.Array, starts: pa.Array) -> pa.Array:
        chunks = [
            _cut(texts[row_slice], starts[row_slice], window)
            for row_slice in slice_texts(texts)
        ]
        return pa.concat_arrays(chunks)

    return remove_spans("row.text", "starts")


def _cut(texts: pa.Array, starts: pa.ListArray, window: int) -> pa.StructArray:
    data, byte_offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    after_space = np.concatenate(([True], is_space))
    after_space[byte_offsets] = True
    word_byte_starts = np.flatnonzero(after_space[:-1] & ~is_space)
    word_offsets = np.searchsorted(word_byte_starts, byte_offsets)

    # Pad each text with one unused position so that spans in adjacent texts do not merge.
    padded_offsets = word_offsets + np.arange(len(word_offsets))
    window_starts = (
        padded_offsets[pc.list_parent_indices(starts).to_numpy()]
        + starts.flatten().to_numpy()
    )
    is_removed = interval_mask(
        window_starts, window_starts + window, padded_offsets[-1]
    )
    spans = np.flatnonzero(np.diff(is_removed, prepend=False)).reshape(-1, 2).T
    doc_indices = np.searchsorted(padded_offsets, spans[0], side="right") - 1
    start, end = spans - padded_offsets[doc_indices]

    start_byte, end_byte = np.append(word_byte_starts, len(data))[spans - doc_indices]
    end_byte = np.minimum(end_byte, byte_offsets[doc_indices + 1])
    segment_lengths = np.diff(
        np.column_stack([start_byte, end_byte]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_byte_counts = np.bincount(
        doc_indices, end_byte - start_byte, len(texts)
    ).astype(np.int64)
    cleaned_texts = to_binary_array(
        retained_bytes, byte_offsets - lengths_to_offsets(removed_byte_counts)
    ).view(pa.string())
    return pa.record_batch(
        {
            "text": pc.if_else(texts.is_valid(), cleaned_texts, None),
            "n_words": np.diff(word_offsets),
            "n_removed": np.bincount(doc_indices, end - start, len(texts)).astype(
                np.int64
            ),
            "removed_spans": to_list_array(
                pa.StructArray.from_arrays([start, end], ["start", "end"]),
                np.bincount(doc_indices, minlength=len(texts)),
            ),
        }
    ).to_struct_array()
