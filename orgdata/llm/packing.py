"""Pack tokenised documents into training sequences with little padding.

Documents are tokenised once and split into chunks only if they exceed the sequence length. The
packing plan is computed from the histogram of chunk lengths. Each chunk is then assigned to a
sequence by its rank among chunks of the same length, which avoids skew. Token ids are excluded from
that step: they are shuffled once to join the assignments, and again if sequences are assembled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    struct,
    when,
)

from orgdata.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_blocks,
)
from orgdata.llm.frames import add_running_total, unwrap_row, wrap_row
from orgdata.llm.packing_plan import Pattern, plan_sequences
from orgdata.llm.tokens import TOKEN_ID_DTYPE, Encoder, load_encoder_config
from orgdata.storage.scratch import materialize

_CHUNKS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    depth: int = 3,
    length_classes: int = 256,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into ``window``-token sequences.

    Returns one row per chunk: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens``, its ``token_ids`` (little-endian unsigned 32-bit), its ``sequence_id`` and its
    ``offset`` in that sequence. The last two start at 0 and leave no gaps. The solver combines up
    to ``depth`` lengths, rounded up into at most ``length_classes`` buckets; all other chunks are
    packed by exact length.

    A null or empty text produces only the end id. Each row is treated as a separate document, even
    with a duplicate or null id, and other columns are ignored. The tokenizer file only needs to
    exist on the machine that submits the job.
    """
    chunks = chunk_documents(docs, tokenizer_path, end_id=end_id, window=window)
    return pack_chunks(
        chunks, window=window, depth=depth, length_classes=length_classes
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, *, end_id: int, window: int = 2048
) -> DataFrame:
    """Tokenise documents and split them into chunks (the first step of ``pack_documents``)."""
    encoder_config = docs.sparkSession.sparkContext.broadcast(
        load_encoder_config(tokenizer_path)
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for block in iter_text_blocks(batches):
            encoder = encoder or Encoder(**encoder_config.value)
            ids, offsets = encoder.encode(block["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // window)
            doc_indices = lengths_to_parent_indices(chunk_counts)
            starts = window * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            token_ids = to_binary_array(
                ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize,
            )
            yield pa.record_batch(
                [
                    block["doc_id"].take(doc_indices),
                    starts,
                    lengths,
                    doc_lengths[doc_indices],
                    token_ids,
                ],
                ["doc_id", "start", "length", "doc_tokens", "token_ids"],
            )

    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_chunk, _CHUNKS_SCHEMA
    )


def pack_chunks(
    chunks: DataFrame, *, window: int = 2048, depth: int = 3, length_classes: int = 256
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` (the second step of ``pack_documents``).

    Chunks need a ``doc_id``, a ``start`` and a ``length`` from 1 to ``window``; any other length
    raises an error. Other columns are passed through, so packing can be planned without token ids.
    """
    is_valid_length = col("length").between(1, window)
    validated_length = when(is_valid_length, col("length")).otherwise(
        raise_error(f"a piece must have from 1 to {window} tokens")
    )
    indexed_df = chunks.select(
        monotonically_increasing_id().alias("piece"),
        validated_length.alias("length"),
        wrap_row(),
    )
    materialized_df = materialize(indexed_df, bulky=True)
    lengths_df = materialized_df.select("piece", "row.doc_id", "row.start", "length")

    histogram = np.zeros(window + 1, np.int64)
    for length, count in lengths_df.groupBy("length").count().collect():
        histogram[length] = count
    # The pattern count is bounded by a small multiple of the window, regardless of corpus size.
    plan = plan_sequences(histogram, depth, length_classes)
    assignments_df = broadcast(_build_sequence_assignments(chunks.sparkSession, plan))

    sequence_window = Window.partitionBy("sequence_id").orderBy(desc("length"), "rank")
    key_columns = ["doc_id", "start", "length"]
    positions_df = (
        add_running_total(
            lengths_df, ["length"], key_columns, lit(1), "rank", tie_break=["piece"]
        )
        .join(assignments_df, "length")
        .where("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select("piece", "sequence_id", "offset")
    )
    packed_df = materialized_df.join(materialize(positions_df), "piece")
    return unwrap_row(packed_df, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(
    chunks: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate chunks into rows of ``sequence_id``, ``piece_lengths`` and ``token_ids``.

    A sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "length", "token_ids")))
    sequences_df = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("parts"), F.sum("length").alias("n")
    )
    token_ids = aggregate(
        "parts.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        token_ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        col("parts.length").alias("piece_lengths"),
        when(bit_count("n") == 1, token_ids).otherwise(padded_ids).alias("token_ids"),
    )


def _build_sequence_assignments(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Build a lookup table from chunk length and rank range to each pattern's sequences."""
    assignments = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, repeats in plan:
        for length, per_sequence in Counter(pattern).items():
            end_rank = next_rank[length] + per_sequence * repeats
            assignments.append(
                (length, next_rank[length], end_rank, per_sequence, first_sequence)
            )
            next_rank[length] = end_rank
        first_sequence += repeats
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
    ]
    columns = np.array(assignments, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
