"""Exact cross-document substring deduplication using suffix arrays.

Suffixes with a common prefix are adjacent in the corpus's suffix order, which is built from a
prefix-free parse (see ``prefix_free``). Such suffixes also start in phrases that end with the same
trigger, so the sort can be split into independent partitions, one per set of triggers:

1. Parse all texts. A phrase with a unique closing trigger has no duplicate suffixes and need not
   be sorted. Filtering these out leaves the highly repetitive portion of the corpus.
2. Partition the remaining phrases by trigger, each with the bytes that follow it.
3. In each partition, combine the suffix arrays of the dictionary and the parse. In each run of
   suffixes with a common prefix, all but those with the minimum document id are duplicates.
4. Salt hot triggers across several partitions. These emit the heads of their runs, which are
   deduplicated in a second pass, again keeping the minimum document id.

Hashes are only used for routing. Strings are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from orgdata.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    flatten_bytes,
    sort_rows,
    iter_text_blocks,
    slice_texts,
)
from orgdata.llm.frames import get_shuffle_partitions, unwrap_row, wrap_row
from orgdata.llm.parcels import Records, deliver, for_each_number
from orgdata.llm.prefix_free import PrefixFreeParser, extract_substrings
from orgdata.operators.joins import inner_join, lookup
from orgdata.storage.scratch import materialize, materialize_with_metrics

_DOCUMENT = ["doc_id", "version"]

# ``place`` packs a start offset and a count of consecutive suffixes as start * depth + count.
_PLACES = "doc_id long, version int, place long"
_PLACE_FIELDS = [("doc_id", "<i8"), ("version", "<i4"), ("place", "<i8")]
_SIGHTING = np.dtype([("trigger", "<u4"), ("is_shared", "?"), *_PLACE_FIELDS])

_TEXT_BYTES_PER_SCREEN = 12 * 1024 * 1024
_OFTEN_IF_SHARED, _OFTEN_IN_ONE_TEXT = 4, 512
_PHRASES_PER_BATCH = 65_536


def remove_repeated_strings(
    docs: DataFrame, *, length: int = 50, part_phrases: int = 65_536
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes also found in a document with a smaller id.

    Adds ``n_bytes`` (before removal), ``n_removed``, ``removed_spans``, the maximal half-open byte
    ranges (``start``, ``end``) that were removed, and ``kept``, the remaining bytes. A span may
    split a multi-byte character. Substrings are matched against the original input, and duplicates
    within a single document are kept. Each task sorts about ``part_phrases`` phrases at a time.

    Null and empty texts produce an empty ``kept``. Short texts are kept in full, as are rows with a
    null id, which are excluded from matching. Rows sharing an id are all returned and are not
    deduplicated against each other.
    """
    parser = PrefixFreeParser(length)
    keyed_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("version"),
        wrap_row(),
    )
    texts = keyed_df.where("doc_id IS NOT NULL").select(*_DOCUMENT, "row.text")
    candidates_df = inner_join(
        texts,
        _collect_positions_by_document(_find_shared_phrases(texts, parser)),
        _DOCUMENT,
    )
    phrases = candidates_df.mapInArrow(
        partial(_extract_phrases, parser=parser),
        f"{_PLACES}, trigger int, bytes binary",
    )
    duplicate_positions = _collect_positions_by_document(
        _find_duplicate_positions(phrases, parser, part_phrases)
    )
    deduped_df = lookup(keyed_df, duplicate_positions, _DOCUMENT).select(
        "row", _remove_at_positions(length).alias("cut")
    )
    field_names = deduped_df.schema["cut"].dataType.names
    return unwrap_row(deduped_df, **{name: col("cut")[name] for name in field_names})


def _collect_positions_by_document(positions: DataFrame) -> DataFrame:
    """Collect positions per document, shuffling first because each task has few per document."""
    grouped = positions.repartition(*_DOCUMENT).groupBy(*_DOCUMENT)
    return materialize(grouped.agg(sort_array(collect_set("place")).alias("places")))


def _find_shared_phrases(texts: DataFrame, parser: PrefixFreeParser) -> DataFrame:
    """Locate phrases whose closing trigger is in multiple documents, allowing false positives."""
    (total_bytes,) = texts.agg(F.sum(octet_length("text"))).first()
    num_buckets = _round_up_group_count(
        texts, (total_bytes or 0) // _TEXT_BYTES_PER_SCREEN
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        return (
            _emit_trigger_occurrences(block, parser, num_buckets)
            for block in iter_text_blocks(batches)
        )

    # Routing depends on block contents, so sort to give a retried task the same blocks.
    sorted_texts = texts.sortWithinPartitions(*_DOCUMENT)
    return deliver(
        sorted_texts,
        emit_occurrences,
        _filter_shared_occurrences,
        _PLACES,
        groups=num_buckets,
        divert=_redistribute_hot_triggers,
    )


def _round_up_group_count(df: DataFrame, groups: int) -> int:
    """Return the next multiple of the shuffle partition count above ``groups`` to balance tasks."""
    return (groups // get_shuffle_partitions(df) + 1) * get_shuffle_partitions(df)


def _emit_trigger_occurrences(
    block: pa.RecordBatch, parser: PrefixFreeParser, screens: int
) -> Records:
    """Emit each phrase's closing trigger, hash-partitioned into ``screens`` buckets."""
    data, byte_offsets = flatten_bytes(block["text"])
    phrases = parser.parse(data, byte_offsets)
    phrase_indices = np.flatnonzero(phrases.suffixes)
    doc_indices = phrases.owners[phrase_indices]
    starts = phrases.starts[phrase_indices]
    strides = phrases.strides[phrase_indices]
    hashes = parser.trigger_hashes(data, starts + strides)

    occurrences = np.zeros(len(phrase_indices), _SIGHTING)
    occurrences["trigger"] = hashes
    occurrences["place"] = (starts - byte_offsets[doc_indices]) * parser.depth + strides
    for name in _DOCUMENT:
        occurrences[name] = block[name].to_numpy()[doc_indices]
    return (hashes >> 32) % screens, _serialize_occurrences(occurrences)


def _redistribute_hot_triggers(records: Records, screens: range) -> Records:
    """Mark triggers that are frequent in ``records`` as shared, without a global check.

    To avoid skew, one occurrence stays in its original bucket and the rest are spread across the
    buckets in ``screens``.
    """
    bucket_ids = records[0].copy()
    occurrences = flatten_bytes(records[1])[0].copy().view(_SIGHTING)
    order, sizes = sort_rows(bucket_ids, occurrences["trigger"])
    thresholds = np.where(
        _shared_trigger_mask(occurrences, order, sizes),
        _OFTEN_IF_SHARED,
        _OFTEN_IN_ONE_TEXT,
    )
    run_starts = lengths_to_offsets(sizes)[:-1][sizes > thresholds]
    counts = sizes[sizes > thresholds]
    hot_indices = order[concat_ranges(run_starts, counts)]
    # Input order is not guaranteed, so sort to make the bucket assignment deterministic.
    sort_keys = [occurrences[name][hot_indices] for name, _ in _PLACE_FIELDS]
    hot_indices = hot_indices[
        np.lexsort([*sort_keys, lengths_to_parent_indices(counts)])
    ]
    salted_indices = np.delete(hot_indices, lengths_to_offsets(counts)[:-1])
    bucket_ids[salted_indices] = screens.start + (
        occurrences["version"][salted_indices] + np.arange(len(salted_indices))
    ) % len(screens)
    occurrences["is_shared"][hot_indices] = True
    return bucket_ids, _serialize_occurrences(occurrences)


def _filter_shared_occurrences(_: int, records: pa.BinaryArray) -> pa.Table:
    occurrences = flatten_bytes(records)[0].view(_SIGHTING)
    order, sizes = sort_rows(occurrences["trigger"])
    shared_indices = np.sort(
        order[np.repeat(_shared_trigger_mask(occurrences, order, sizes), sizes)]
    )
    return pa.table(
        {name: occurrences[name][shared_indices] for name, _ in _PLACE_FIELDS}
    )


def _shared_trigger_mask(
    occurrences: np.ndarray, order: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return whether each trigger's run spans multiple documents or is already marked as shared."""
    doc_ids = occurrences["doc_id"][order]
    run_starts = lengths_to_offsets(sizes)[:-1]
    is_shared = occurrences["is_shared"][order] | (
        doc_ids != np.repeat(doc_ids[run_starts], sizes)
    )
    return np.logical_or.reduceat(is_shared, run_starts)


def _serialize_occurrences(occurrences: np.ndarray) -> pa.BinaryArray:
    return to_binary_array(
        occurrences.view(np.uint8),
        np.arange(len(occurrences) + 1) * occurrences.itemsize,
    )


def _extract_phrases(
    batches: Iterator[pa.RecordBatch], parser: PrefixFreeParser
) -> Iterator[pa.RecordBatch]:
    """Yield the phrases at ``places``, with the trailing bytes needed to compare their suffixes."""
    for block in iter_text_blocks(batches):
        data, byte_offsets = flatten_bytes(block["text"])
        all_doc_indices = pc.list_parent_indices(block["places"]).to_numpy()
        all_positions = block["places"].flatten().to_numpy()
        for batch_start in range(0, len(all_positions), _PHRASES_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _PHRASES_PER_BATCH)
            doc_indices, (offsets, strides) = all_doc_indices[batch_slice], divmod(
                all_positions[batch_slice], parser.depth
            )
            starts = byte_offsets[doc_indices] + offsets
            lengths = np.minimum(
                strides + parser.depth - 1, byte_offsets[doc_indices + 1] - starts
            )
            columns = {
                **{name: block[name].take(doc_indices) for name in _DOCUMENT},
                "place": all_positions[batch_slice],
                "trigger": parser.trigger_hashes(data, starts + strides).astype(
                    np.int32
                ),
                "bytes": extract_substrings(data, starts, lengths),
            }
            yield pa.record_batch(columns)


def _find_duplicate_positions(
    phrases: DataFrame, parser: PrefixFreeParser, part_phrases: int
) -> DataFrame:
    """Return the positions of suffixes whose prefix also occurs in a document with a smaller id."""
    phrases, metrics = materialize_with_metrics(phrases, bulky=True, count=count("*"))
    num_partitions = _round_up_group_count(phrases, metrics["count"] // part_phrases)
    phrases_per_salt = metrics["count"] // num_partitions // 4 + 1
    salt_counts = phrases.groupBy("trigger").agg(
        ceil(count("*") / phrases_per_salt).alias("lanes")
    )
    hot_triggers = materialize(salt_counts.where("lanes > 1"))

    salt = pmod(xxhash64("doc_id", "place"), "lanes")
    partition_id = (
        pmod(xxhash64("trigger", salt), lit(num_partitions)).cast("int").alias("part")
    )
    salted_df = lookup(phrases, hot_triggers, "trigger").select(
        partition_id, *_DOCUMENT, "place", "bytes", isnotnull("lanes").alias("is_split")
    )
    results_df = for_each_number(
        salted_df,
        "part",
        lambda _, part: _find_partition_duplicates(part, parser),
        f"{_PLACES}, head binary",
    )
    results_df = materialize(results_df, bulky=True)
    run_heads = results_df.where("head IS NOT NULL")
    min_ids = run_heads.groupBy("head").agg(F.min("doc_id").alias("least"))
    duplicate_heads = (
        inner_join(run_heads, min_ids, "head").where("doc_id > least").drop("least")
    )
    return results_df.where("head IS NULL").unionByName(duplicate_heads)


def _find_partition_duplicates(part: pa.Table, parser: PrefixFreeParser) -> pa.Table:
    """Return the positions of a partition's duplicates and of its cross-partition candidates.

    ``head`` holds the substring for candidates and is null for confirmed duplicates.
    """
    texts = part["bytes"].combine_chunks()
    suffixes = parser.sort_suffixes(texts)
    phrase_indices = suffixes.owners
    offsets = suffixes.offsets
    sizes = suffixes.run_sizes
    doc_ids = part["doc_id"].to_numpy()[phrase_indices[suffixes.order]]
    is_duplicate = np.empty(len(doc_ids), bool)
    min_ids = np.minimum.reduceat(doc_ids, lengths_to_offsets(sizes)[:-1])
    is_duplicate[suffixes.order] = doc_ids > np.repeat(min_ids, sizes)

    boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False) | (offsets == 0))
    range_starts = boundaries[is_duplicate[boundaries]]
    counts = np.diff(boundaries, append=len(doc_ids))[is_duplicate[boundaries]]
    head_indices = np.flatnonzero(
        ~is_duplicate & part["is_split"].to_numpy()[phrase_indices]
    )
    data, byte_offsets = flatten_bytes(texts)
    lengths = np.full_like(head_indices, parser.depth)
    prefixes = extract_substrings(
        data,
        byte_offsets[phrase_indices[head_indices]] + offsets[head_indices],
        lengths,
    )

    range_starts, counts = np.append(range_starts, head_indices), np.append(
        counts, np.ones_like(head_indices)
    )
    starts = (
        part["place"].to_numpy()[phrase_indices[range_starts]] // parser.depth
        + offsets[range_starts]
    )
    return pa.table(
        {
            **{
                name: part[name].take(phrase_indices[range_starts])
                for name in _DOCUMENT
            },
            "place": starts * parser.depth + counts,
            "head": pa.concat_arrays(
                [pa.nulls(len(range_starts) - len(head_indices), pa.binary()), prefixes]
            ),
        }
    )


def _remove_at_positions(length: int) -> Column:
    spans_type = "array<struct<start: long, end: long>>"

    @arrow_udf(f"n_bytes long, n_removed long, removed_spans {spans_type}, kept binary")
    def remove_spans(texts: pa.Array, positions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _cut(texts[row_slice], positions[row_slice], length)
                for row_slice in slice_texts(texts)
            ]
        )

    return remove_spans("row.text", "places")


def _cut(texts: pa.Array, positions: pa.ListArray, length: int) -> pa.StructArray:
    """Merge the substrings at each text's ascending ``positions`` into spans and remove them."""
    data, byte_offsets = flatten_bytes(texts)
    doc_indices = pc.list_parent_indices(positions).to_numpy()
    starts, counts = divmod(positions.flatten().to_numpy(), length)
    ends = starts + counts + length - 1
    is_span_start = (np.diff(doc_indices, prepend=-1) != 0) | (
        starts > np.roll(ends, 1)
    )
    doc_indices = doc_indices[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    boundaries = (
        byte_offsets[doc_indices, None] + np.column_stack([starts, ends])
    ).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    retained_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    removed_byte_counts = np.bincount(doc_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return pa.record_batch(
        {
            "n_bytes": np.diff(byte_offsets),
            "n_removed": removed_byte_counts,
            "removed_spans": to_list_array(
                spans, np.bincount(doc_indices, minlength=len(texts))
            ),
            "kept": to_binary_array(
                retained_bytes, byte_offsets - lengths_to_offsets(removed_byte_counts)
            ),
        }
    ).to_struct_array()
