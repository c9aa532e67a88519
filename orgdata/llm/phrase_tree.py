"""Count short phrases (n-grams) with a word suffix tree built in independent partitions.

This is the vertical partitioning of ERA (Mansour, Allam, Skiadopoulos and Kalnis, 2011):

1. Suffixes are counted by their first word. A prefix with more suffixes than fit in memory is
   replaced by its one-word extensions, and so on.
2. The prefixes are packed into groups that each fill the memory budget.
3. Each group builds the subtrees below its prefixes, truncated to the maximum phrase length. The
   count of a phrase is the sum of the leaf counts below its node.
4. A few nodes span group boundaries, and their partial counts are summed across groups.

A prefix is identified by a key built from its word hashes, and a group is a key range, so tasks
need only one bound per group and no vocabulary. Keys are used only to route suffixes; the trees
hold the words themselves, so the counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orgdata.llm.batches import (
    EncodedWords,
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    sort_rows,
    iter_text_blocks,
)
from orgdata.llm.frames import with_small_batches, get_shuffle_partitions
from orgdata.llm.parcels import deliver
from orgdata.operators.ordering import OrderedGroups
from orgdata.operators.sets import union_by_name
from orgdata.storage.scratch import materialize, materialize_with_metrics

UNKNOWN_LANGUAGE = "und"
MEMORY_BUDGET = 96 * 1024 * 1024

# Phrases never span these delimiters. The first also pads suffixes past the end of a segment.
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_TERMINATOR = _PHRASE_DELIMITERS[:1]

# Total key width, and the bits remaining after the first, second and third word hashes.
_KEY_BITS, _BITS_LEFT = 62, (38, 19, 0)

_BYTES_PER_SUFFIX = 256
# Caps the range bounds at 64 MB. Past this limit, groups grow beyond the memory budget instead.
_MAX_GROUPS = 2**23

_LEAF_BLOCK_BYTES = 1024 * 1024

_NODES_SCHEMA = "lang string, phrase string, n_words int, count long"


def count_phrases(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 1,
    memory_budget: int = MEMORY_BUDGET,
) -> DataFrame:
    """Count the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. ASCII letters are lower-cased, and
    texts are split into segments at line breaks and at ``.,;:!?``. A phrase is up to ``max_words``
    consecutive words of a segment, joined by spaces; overlapping occurrences count. The empty
    phrase holds its language's total word count, even if that is below ``min_count``.
    ``memory_budget`` is in bytes per task.

    A null ``lang`` becomes ``und``, and null or empty texts have no words. Rows are not
    deduplicated. Other columns are ignored.
    """
    if max_words < 1:
        raise ValueError("a phrase has at least one word")
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    texts = with_small_batches(texts)
    # Halve the budget: a group's last prefix can take it to just under twice its target size.
    range_bounds = _compute_range_bounds(
        texts, max_words, memory_budget // _BYTES_PER_SUFFIX // 2
    )
    broadcast_bounds = docs.sparkSession.sparkContext.broadcast(range_bounds)

    def emit_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, pa.BinaryArray]]:
        for block in iter_text_blocks(batches, _LEAF_BLOCK_BYTES):
            leaves = _Suffixes.of_texts(block, max_words).merged()
            yield _assign_groups(
                leaves.keys(), broadcast_bounds.value
            ), leaves.records()

    def build_subtrees(group_id: int, records: pa.BinaryArray) -> pa.Table:
        leaves = _Suffixes.of_records(records, max_words).merged()
        return _build_nodes(
            leaves, min_count, cuts=broadcast_bounds.value[group_id : group_id + 2]
        )

    nodes_df = deliver(
        texts, emit_suffixes, build_subtrees, _NODES_SCHEMA, groups=len(range_bounds)
    )
    counts_df = nodes_df.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    frequent_df = counts_df.where((col("count") >= min_count) | (col("n_words") == 0))
    return materialize(frequent_df, docs.sparkSession)


def _compute_range_bounds(
    texts: DataFrame, depth: int, suffix_budget: int
) -> np.ndarray:
    """Return the lower key bound of each group.

    Groups hold about ``suffix_budget`` suffixes, or fewer if needed for full parallelism.
    """
    counts_df, metrics = materialize_with_metrics(
        _count_prefixes(texts, 1), total=F.sum("count")
    )
    num_suffixes = metrics["total"] or 0
    target_size = max(
        min(suffix_budget, num_suffixes // (2 * get_shuffle_partitions(texts))),
        num_suffixes // _MAX_GROUPS + 1,
    )

    small_prefix_dfs = []
    fits_in_group = col("count") <= target_size
    for num_words in range(2, min(depth, len(_BITS_LEFT)) + 1):
        # Safe to collect: there are fewer oversized prefixes than groups.
        hot_keys = (
            counts_df.where(~fits_in_group).select("key").toArrow()["key"].to_numpy()
        )
        if not len(hot_keys):
            break
        small_prefix_dfs.append(counts_df.where(fits_in_group))
        counts_df = materialize(_count_prefixes(texts, num_words, np.sort(hot_keys)))

    prefixes_df = union_by_name(*small_prefix_dfs, counts_df).withColumn(
        "corpus", lit(0)
    )
    ordered_prefixes = OrderedGroups.of(prefixes_df, ["corpus"], ["key"])
    cumulative_df = ordered_prefixes.scan(total_before={"before": col("count")}).rows
    groups_started_sql = f"(before + count + {target_size - 1}) DIV {target_size} - (before + {target_size - 1}) DIV {target_size}"
    group_starts = (
        cumulative_df.selectExpr("key", f"{groups_started_sql} AS groups")
        .where("groups > 0")
        .toArrow()
    )
    keys = np.sort(
        np.repeat(group_starts["key"].to_numpy(), group_starts["groups"].to_numpy())
    )
    return np.append(0, keys[1:])


def _count_prefixes(
    texts: DataFrame, num_words: int, parent_keys: np.ndarray | None = None
) -> DataFrame:
    """Count suffixes per ``num_words``-word prefix key, optionally only under ``parent_keys``."""
    broadcast_parents = texts.sparkSession.sparkContext.broadcast(parent_keys)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            keys = _Suffixes.of_texts(block, num_words).keys()
            if (allowed_parents := broadcast_parents.value) is not None:
                parents = _truncate_keys(keys, num_words - 1)
                keys = keys[
                    allowed_parents.take(
                        np.searchsorted(allowed_parents, parents), mode="clip"
                    )
                    == parents
                ]
            yield pa.record_batch(
                list(np.unique(keys, return_counts=True)), ["key", "count"]
            )

    partial_counts_df = texts.mapInArrow(count_keys, "key long, count long")
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def _truncate_keys(keys: np.ndarray, num_words: int) -> np.ndarray:
    """Truncate each key to its first ``num_words`` words by zeroing the remaining bits."""
    shift = (_KEY_BITS, *_BITS_LEFT)[min(num_words, len(_BITS_LEFT))]
    return keys >> shift << shift


def _assign_groups(keys: np.ndarray, range_bounds: np.ndarray) -> np.ndarray:
    """Return the group id of each key.

    A hot key that is too frequent even at full length is the lower bound of several groups. It is
    spread across them by partition id.
    """
    group_ids = np.searchsorted(range_bounds, keys, side="right") - 1
    boundary_indices = np.flatnonzero(range_bounds[group_ids] == keys)
    num_candidates = (
        group_ids[boundary_indices]
        - np.searchsorted(range_bounds, keys[boundary_indices])
        + 1
    )
    group_ids[boundary_indices] -= TaskContext.get().partitionId() % num_candidates
    return group_ids


@dataclass(frozen=True)
class _Suffixes:
    """Suffixes truncated to a fixed depth, with their occurrence counts in ``totals``.

    Row 0 of ``paths`` holds their languages and the following rows their words, as indices into
    ``symbols``. Languages are hex-encoded with a colon prefix, so they cannot collide with words.
    """

    symbols: pa.BinaryArray
    paths: np.ndarray
    totals: np.ndarray

    @classmethod
    def of_texts(cls, block: pa.RecordBatch, depth: int) -> _Suffixes:
        data, text_offsets = flatten_bytes(block["text"])
        text = (
            data.tobytes()
            .lower()
            .translate(
                bytes.maketrans(_PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS))
            )
        )
        data = np.frombuffer(text, np.uint8)
        segment_offsets = np.sort(
            np.append(text_offsets, np.flatnonzero(data == ord("\n")))
        )
        words = EncodedWords.of(
            to_binary_array(data, segment_offsets).view(pa.string())
        )

        languages = block["lang"].dictionary_encode()
        language_symbols = [
            f":{name.encode().hex()}".encode()
            for name in languages.dictionary.to_pylist()
        ]
        terminator_code = len(words.vocabulary)
        num_words = len(words.codes)
        paths = np.full((depth + 1, num_words), terminator_code, np.int32)
        words_per_text = np.diff(
            words.offsets[np.searchsorted(segment_offsets, text_offsets)]
        )
        paths[0] = np.repeat(
            terminator_code + 1 + languages.indices.to_numpy(), words_per_text
        )
        paths[1], last_word_indices = (
            words.codes,
            words.offsets[1:][words.counts > 0] - 1,
        )
        for level in range(2, depth + 1):
            paths[level, :-1] = paths[level - 1, 1:]
            paths[level, last_word_indices] = terminator_code
        symbols = pa.concat_arrays(
            [words.vocabulary, pa.array([_TERMINATOR, *language_symbols])]
        )
        return cls(symbols, paths, np.ones(num_words, np.int64))

    @classmethod
    def of_records(cls, records: pa.BinaryArray, depth: int) -> _Suffixes:
        words = EncodedWords.of(records.view(pa.string()))
        fields = words.codes.reshape(-1, depth + 2).T
        totals = words.vocabulary.take(fields[-1]).view(pa.string()).cast(pa.int64())
        return cls(words.vocabulary, fields[:-1], totals.to_numpy())

    def records(self) -> pa.BinaryArray:
        """Serialise each path and its count as text, which is portable across tasks."""
        totals = pa.array(self.totals).cast(pa.string()).view(pa.binary())
        return pc.binary_join_element_wise(
            *map(self.symbols.take, self.paths), totals, b" "
        )

    def merged(self) -> _Suffixes:
        """Merge duplicate suffixes and sum their counts, returning the tree's leaves in order."""
        order, run_sizes = sort_rows(
            self.paths[0] - self.paths[0].min(initial=2**30), *self.paths[1:]
        )
        run_starts = lengths_to_offsets(run_sizes)[:-1]
        totals = np.add.reduceat(self.totals[order], run_starts)
        return _Suffixes(self.symbols, self.paths[:, order[run_starts]], totals)

    def keys(self) -> np.ndarray:
        symbol_bytes = self.symbols.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, symbol_bytes), np.int64, len(symbol_bytes)
        )
        keys = np.zeros(len(self.totals), np.int64)
        available_bits = _KEY_BITS
        language_hashes = hashes[self.paths[0]]
        for word_codes, shift in zip(self.paths[1:], _BITS_LEFT, strict=False):
            keys |= (
                (hashes[word_codes] ^ language_hashes)
                & (1 << available_bits - shift) - 1
            ) << shift
            available_bits = shift
        return keys


def _build_nodes(leaves: _Suffixes, min_count: int, cuts: np.ndarray) -> pa.Table:
    """Return the tree nodes that are frequent or may span one of the range bounds in ``cuts``.

    At each level, a new node starts at every leaf whose path has diverged from that of the
    previous leaf.
    """
    symbols = leaves.symbols.view(pa.string())
    keys = leaves.keys()
    terminator_code = leaves.symbols.index(_TERMINATOR).as_py()
    is_node_start = np.zeros(len(keys), bool)
    level_tables = []
    for depth, codes in enumerate(leaves.paths):
        is_node_start |= np.diff(codes, prepend=-1) != 0
        node_starts = np.flatnonzero(is_node_start)
        counts = np.add.reduceat(leaves.totals, node_starts)
        is_boundary = np.isin(
            _truncate_keys(keys[node_starts], depth), _truncate_keys(cuts, depth)
        )
        keep_mask = ((counts >= min_count) | is_boundary) & (
            codes[node_starts] != terminator_code
        )
        languages, *words = map(
            symbols.take, leaves.paths[: depth + 1, node_starts[keep_mask]]
        )
        num_nodes = len(languages)
        columns = {
            "lang": _decode_languages(languages),
            "phrase": (
                pc.binary_join_element_wise(*words, " ")
                if words
                else pa.repeat("", num_nodes)
            ),
            "n_words": np.full(num_nodes, depth, np.int32),
            "count": counts[keep_mask],
        }
        level_tables.append(pa.table(columns))
    return pa.concat_tables(level_tables)


def _decode_languages(symbols: pa.StringArray) -> pa.StringArray:
    encoded = symbols.dictionary_encode()
    names = [
        bytes.fromhex(symbol[1:]).decode() for symbol in encoded.dictionary.to_pylist()
    ]
    return pa.array(names, pa.string()).take(encoded.indices)
