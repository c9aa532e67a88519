"""Token alignment between two tokenizers, for distillation or tokenizer transfer.

Tokenizers A and B segment the same bytes: the text with a leading space. Two tokens overlap if they
share a byte. An A token and a B token that end at the same offset are linked and close a group; a
group's A tokens and B tokens decode to the same bytes. Overlaps are computed by ``merge_path``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    monotonically_increasing_id,
    zeroifnull,
)

from orgdata.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    flatten_bytes,
    iter_text_blocks,
)
from orgdata.llm.frames import unwrap_row
from orgdata.llm.merge_path import STEPS_PER_CHUNK, find_overlaps
from orgdata.llm.spellings import (
    TokenBytesEncoder,
    prepend_space,
    load_token_bytes_config,
)
from orgdata.storage.scratch import materialize

OUTPUTS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "overlaps": "array<struct<a: int, b: int, bytes: int, group: int>>",
    "groups": "string",
    "links": "array<struct<a_id: int, b_id: int, count: int>>",
}

_TOKEN_PAIR_KEYS = ["a_id", "b_id"]
_BLOCK_BYTES = 1024 * 1024


def align_tokens(
    docs_df: DataFrame,
    a_path: str,
    b_path: str,
    *,
    outputs: Sequence[str] = tuple(OUTPUTS),
    piece_steps: int = STEPS_PER_CHUNK,
) -> DataFrame:
    """Return each row's ``doc_id``, token counts ``n_a`` and ``n_b``, ``n_groups`` and ``outputs``.

    - ``a_ids`` and ``b_ids`` are the token IDs.
    - ``overlaps`` has the positions ``a`` and ``b`` of each overlapping token pair, the number of
      shared ``bytes`` and the ``group`` index. All indices are zero-based.
    - ``groups`` lists the token IDs by group, as in ``a1,a2|b1;a3|b2,b3``.
    - ``links`` has the ``count`` of each linked (``a_id``, ``b_id``) pair.

    A text has no tokens and empty outputs if it is null, is empty, or fails to round-trip through
    either tokenizer. Each row is a separate document, even with a duplicate or null ID, and other
    columns are ignored. The tokenizer files only need to exist on the machine that submits the job.
    """
    broadcast_configs = docs_df.sparkSession.sparkContext.broadcast(
        [load_token_bytes_config(a_path), load_token_bytes_config(b_path)]
    )
    column_types = dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups"], "long")
    column_types |= {name: OUTPUTS[name] for name in outputs}

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = None
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            encoders = encoders or [
                TokenBytesEncoder(**config) for config in broadcast_configs.value
            ]
            aligned = _AlignedBlock(block, encoders, piece_steps)
            yield pa.record_batch(
                {name: getattr(aligned, name) for name in column_types}
            )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    return docs_df.selectExpr("bigint(doc_id) AS doc_id", "text AS text").mapInArrow(
        align_partition, schema
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count ``total`` links per token pair; ``is_best`` flags each B ID's most frequent A IDs.

    When two tokens end at the same offset, one is a suffix of the other. The number of pairs is
    therefore roughly bounded by the byte size of the two vocabularies, regardless of corpus size.
    """
    pair_counts_df = (
        aligned_df.select(inline("links"))
        .groupBy(*_TOKEN_PAIR_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    max_total = F.max("total").over(Window.partitionBy("b_id"))
    return pair_counts_df.withColumn("is_best", col("total") == max_total)


def score_links(aligned_df: DataFrame) -> DataFrame:
    """Replace each row's ``links`` with scores based on corpus-wide link frequencies.

    Of a row's ``n_links`` links, ``n_best`` pair a B ID with its most frequently linked A ID, ties
    included. ``count_sum`` sums each link's corpus-wide total. All are 0 for a row without links.
    """
    rows_df = aligned_df.selectExpr("struct(* EXCEPT (links)) AS row", "links")
    rows_df = materialize(rows_df.withColumn("serial", monotonically_increasing_id()))
    pair_counts_df = broadcast(materialize(count_links(rows_df)))
    score_exprs = {
        "n_links": "count",
        "n_best": "if(is_best, count, 0)",
        "count_sum": "count * total",
    }
    scores_df = (
        rows_df.select("serial", inline("links"))
        .join(pair_counts_df, _TOKEN_PAIR_KEYS)
        .groupBy("serial")
        .agg(*[F.sum(F.expr(expr)).alias(name) for name, expr in score_exprs.items()])
    )
    scored_df = rows_df.drop("links").join(scores_df, "serial", "left")
    return unwrap_row(scored_df, **{name: zeroifnull(name) for name in score_exprs})


@dataclass(frozen=True)
class _Tokens:
    """Flattened token ``ids`` and byte ``sizes``, with per-text token ``counts``."""

    ids: np.ndarray
    sizes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, encoder: TokenBytesEncoder
    ) -> tuple[_Tokens, np.ndarray]:
        """Tokenize ``texts``; return the tokens and a mask of the texts that round-trip exactly."""
        ids, offsets = encoder.encode(texts)
        data, byte_offsets = flatten_bytes(encoder.spellings.take(ids))
        is_lossless = pc.equal(
            to_binary_array(data, byte_offsets[offsets]),
            prepend_space(texts).cast(pa.binary()),
        )
        tokens = cls(ids.view(np.int32), np.diff(byte_offsets), np.diff(offsets))
        return tokens, is_lossless.to_numpy(zero_copy_only=False)

    def only(self, text_mask: np.ndarray) -> _Tokens:
        selector = slice(None) if text_mask.all() else np.repeat(text_mask, self.counts)
        return _Tokens(
            self.ids[selector], self.sizes[selector], self.counts * text_mask
        )


class _AlignedBlock:
    """The result columns for a block. Texts are concatenated, and each text end closes a group."""

    def __init__(
        self, block: pa.RecordBatch, encoders: list[TokenBytesEncoder], piece_steps: int
    ) -> None:
        (a, a_lossless), (b, b_lossless) = (
            _Tokens.of(block["text"], encoder) for encoder in encoders
        )
        self._a = a.only(a_lossless & b_lossless)
        self._b = b.only(a_lossless & b_lossless)
        self._ids = max(len(encoder.spellings) for encoder in encoders)
        self._overlaps = find_overlaps(
            np.cumsum(self._a.sizes), np.cumsum(self._b.sizes), piece_steps
        )
        group_ends = np.flatnonzero(self._overlaps.closes)
        self._a_lasts, self._b_lasts = (
            self._overlaps.a[group_ends],
            self._overlaps.b[group_ends],
        )

        self.doc_id, self.n_a, self.n_b = (
            block["doc_id"],
            self._a.counts,
            self._b.counts,
        )
        self.n_groups = np.diff(
            np.searchsorted(self._a_lasts, lengths_to_offsets(self.n_a))
        )

    @property
    def a_ids(self) -> pa.ListArray:
        return to_list_array(self._a.ids, self.n_a)

    @property
    def b_ids(self) -> pa.ListArray:
        return to_list_array(self._b.ids, self.n_b)

    @property
    def overlaps(self) -> pa.ListArray:
        overlaps = self._overlaps
        counts = np.diff(np.searchsorted(overlaps.a, lengths_to_offsets(self.n_a)))

        def to_text_relative(
            block_indices: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            return block_indices - np.repeat(lengths_to_offsets(lengths)[:-1], counts)

        a = to_text_relative(overlaps.a, self.n_a)
        b = to_text_relative(overlaps.b, self.n_b)
        group = to_text_relative(overlaps.groups, self.n_groups)
        return to_list_array(
            _to_struct_array(a=a, b=b, bytes=overlaps.sizes, group=group), counts
        )

    @property
    def groups(self) -> pa.StringArray:
        """Format the groups using a lookup table of token IDs with each trailing delimiter."""
        id_strings = pa.array(np.arange(self._ids)).cast(pa.string())
        delimited_ids = [
            pc.binary_join_element_wise(id_strings, delimiter, "")
            for delimiter in (",", "|", ";", "")
        ]
        a, b = self._a.ids.copy(), self._b.ids.copy()
        a[self._a_lasts] += self._ids
        b[self._b_lasts] += 2 * self._ids
        b[np.cumsum(self.n_b)[self.n_b > 0] - 1] += self._ids

        group_sizes = np.diff(
            np.column_stack([self._a_lasts, self._b_lasts]), axis=0, prepend=-1
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        interleaved = np.empty(len(is_a), np.int32)
        interleaved[np.flatnonzero(is_a)], interleaved[np.flatnonzero(~is_a)] = a, b
        data, byte_offsets = flatten_bytes(
            pa.concat_arrays(delimited_ids).take(interleaved)
        )
        return to_binary_array(
            data, byte_offsets[lengths_to_offsets(self.n_a + self.n_b)]
        ).view(pa.string())

    @property
    def links(self) -> pa.ListArray:
        pair_keys = (
            self._a.ids[self._a_lasts].astype(np.int64) * self._ids
            + self._b.ids[self._b_lasts]
        )
        text_pair_keys = (
            lengths_to_parent_indices(self.n_groups) * self._ids**2 + pair_keys
        )
        unique_keys, counts = np.unique(text_pair_keys, return_counts=True)
        text_indices, pair_keys = divmod(unique_keys, self._ids**2)
        links = _to_struct_array(
            a_id=pair_keys // self._ids, b_id=pair_keys % self._ids, count=counts
        )
        return to_list_array(
            links, np.bincount(text_indices, minlength=len(self.n_groups))
        )


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    arrays = [values.astype(np.int32) for values in fields.values()]
    return pa.StructArray.from_arrays(arrays, list(fields))
