"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftright,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from orgdata.session import transfer_to_session, create_isolated_session

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    return regexp_extract_all(empty_if_null(text), lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return regexp_count(empty_if_null(text), lit(WORD_PATTERN)).cast("long")


def wrap_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct("*").alias("row")


def unwrap_row(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct. ``new_columns`` replace same-named fields or are appended."""
    fields = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *fields, *[column.alias(name) for name, column in new_columns.items()]
    )


def deduplicate_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one ``row`` per value of ``keys``. Rows with different texts must have different keys.

    The row whose non-text fields sort first as JSON is kept. Each task drops its local duplicates
    before the shuffle, so a heavily duplicated row does not become a hot key.
    """
    metadata_json = to_json(col("row").dropFields("text"))
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(metadata_json))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_small_batches(df: DataFrame) -> DataFrame:
    """Move ``df`` to an isolated session with 2 MB Arrow batches, unless a size is already set.

    Text sent to Python workers passes through several buffers, each as large as a full batch.
    """
    batch_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}
    return transfer_to_session(create_isolated_session(df.sparkSession, batch_conf), df)


def bounded_sample(df: DataFrame, key: str, limit: int, row_count: int) -> DataFrame:
    """Sample up to ``limit`` of the ``row_count`` rows by hashing ``key``; keep all if they fit."""
    key_hash = xxhash64(key, lit("sample"))
    return (
        df.where(pmod(key_hash, lit(max(row_count, 1))) < limit)
        .orderBy(key_hash)
        .limit(limit)
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    amount: Column,
    output_col: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``amount`` over the preceding rows with the same ``keys``.

    Rows are ordered by a hash of ``id_cols``. Its leading bits split each group into evenly sized
    buckets, so no task processes a whole group, no sampling is needed, and the result does not
    depend on the partitioning. Keys must not be null. ``tie_break`` orders rows with equal
    ``id_cols``, which keeps the totals deterministic across task retries.
    """
    bucket_bits = get_shuffle_partitions(df).bit_length()
    row_hash = xxhash64(*id_cols)
    bucketed = df.withColumn("_slice", shiftright(row_hash, 64 - bucket_bits))

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_buckets = preceding.partitionBy(*keys).orderBy("_slice")
    bucket_offsets = (
        bucketed.groupBy(*keys, "_slice")
        .agg(F.sum(amount).alias("_carried"))
        .withColumn("_carried", zeroifnull(F.sum("_carried").over(preceding_buckets)))
    )
    preceding_rows = preceding.partitionBy(*keys, "_slice").orderBy(
        row_hash, *id_cols, *tie_break
    )
    total = col("_carried") + zeroifnull(F.sum(amount).over(preceding_rows))
    joined = bucketed.join(bucket_offsets, [*keys, "_slice"])
    return joined.withColumn(output_col, total).drop("_slice", "_carried")
