"""Per-key aggregates. All use partial aggregation, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    min_by,
    rtrim,
    struct,
)
from pyspark.sql.types import StringType

from orgdata.functions.text import column

_SAMPLES_PER_HOT_KEY = 100


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in ascending order, nulls first."""
    return _select_row_per_key(
        df, keys, min_by(_non_key_struct(df, keys), struct(*order_by))
    )


def last_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in ascending order. Also supports streaming DataFrames."""
    return _select_row_per_key(
        df, keys, max_by(_non_key_struct(df, keys), struct(*order_by))
    )


def count_per_key(
    df: DataFrame, keys: Sequence[Column | str], count_col: str
) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias(count_col))


def duplicate_key_counts(
    df: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the keys that occur more than once, with their counts in ``count_col``."""
    return count_per_key(df, keys, count_col).where(col(count_col) > 1)


def has_hot_key(df: DataFrame, key: str, threshold: int) -> bool:
    """Estimate whether any key has at least ``threshold`` rows. Use only for plan selection."""
    min_count = min(threshold, _SAMPLES_PER_HOT_KEY)
    sample = df.select(column(key).alias("key")).sample(min_count / threshold, seed=0)
    return (
        not count_per_key(sample, ["key"], "found")
        .where(col("found") >= min_count)
        .isEmpty()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position and its row, null and blank counts, in a single scan.

    The output has one row per column, even if the input is empty.
    """
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        value = column(field.name)
        is_text = isinstance(field.dataType, StringType)
        column_stats.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                count("*").alias("row_count"),
                count_if(value.isNull()).alias("null_count"),
                count_if(rtrim(value) == "" if is_text else lit(False)).alias(
                    "blank_count"
                ),
            )
        )
    return df.agg(array(*column_stats).alias("entries")).select(inline("entries"))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*[column(name) for name in df.columns if name not in keys])


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return df.groupBy(*keys).agg(agg_expr.alias("_row")).select(*keys, "_row.*")
