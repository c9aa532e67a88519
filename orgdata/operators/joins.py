"""Skew-tolerant equi-joins.

Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
a shuffle and the next operator does not rely on the join's partitioning. Joining to an aggregate,
or joining twice in a row on the same key, silently disables that optimization. These joins always
preserve it: each adds its own routing column to the join key, so its partitioning is never shared
with another operator. Spark can still broadcast a side that is small enough.

Null keys never match unless ``null_safe`` is set. If the key is unique on both sides, there are no
hot keys and a plain ``DataFrame.join`` is cheaper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from orgdata.functions.rules import holds
from orgdata.operators.sets import union_by_name
from orgdata.storage.scratch import materialize

Keys = str | Sequence[str]

_REPEAT_CHUNK_SIZE = 65_536


def lookup(
    rows: DataFrame, table: DataFrame, on: Keys, *, null_safe: bool = False
) -> DataFrame:
    """Left join to a table that has at most one row per key."""
    return _join(rows, table, on, "left", null_safe)


def inner_join(
    rows: DataFrame, other: DataFrame, on: Keys, *, null_safe: bool = False
) -> DataFrame:
    """Inner join, tolerating key skew on either side."""
    return _join(rows, other, on, "inner", null_safe)


def fan_out(rows: DataFrame, details: DataFrame, on: Keys) -> DataFrame:
    """Left join to a table that may have many rows per key.

    AQE cannot split the right side of a left join, so matches come from an inner join.
    """
    return union_by_name(inner_join(rows, details, on), anti_join(rows, details, on))


def fan_out_by_kind(
    rows: DataFrame,
    details: DataFrame,
    key: str,
    kinds: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Left join (key, ``kind``, ``value``) details, adding a value column for each of ``kinds``.

    The key must be unique and non-null in ``rows``. One pass over the details counts each key's
    kinds, computes any ``extra_aggs``, and resolves keys with at most one value per kind. The other
    keys are joined to the details for each multi-valued kind, or to a placeholder row otherwise.
    These are all inner joins, which AQE can split, and they share one additional pass.
    """
    kind, value = col("kind"), col("value")
    flags = {name: f"_several_{name}" for name in kinds}
    value_aggs = [F.max(when(kind == name, value)).alias(name) for name in kinds]
    flag_aggs = [
        (count_if(kind == name) > 1).alias(flag) for name, flag in flags.items()
    ]
    summary = details.groupBy(key).agg(*extra_aggs, *value_aggs, *flag_aggs)
    enriched = materialize(rows.join(summary, key, "left"), compact=True)

    is_multi_valued = holds(expr(" OR ".join(flags.values())))
    rows = enriched.where(is_multi_valued)
    values = union_by_name(
        details.where(kind.isin(*kinds)), rows.select(key, lit("").alias("kind"))
    )
    for name, flag in flags.items():
        keyed = rows.withColumn("kind", when(col(flag), name).otherwise(""))
        joined = inner_join(keyed, values, [key, "kind"])
        resolved_value = when(col(flag), value).otherwise(col(name))
        rows = joined.withColumn(name, resolved_value).select(*rows.columns)
    return union_by_name(enriched.where(~is_multi_valued), rows).drop(*flags.values())


def semi_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in ``other``."""
    return _join(rows, _distinct_keys(other, on), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in ``other``."""
    return _join(rows, _distinct_keys(other, on), on, "left_anti")


def flag_match(
    rows: DataFrame, other: DataFrame, on: Keys, flag: str, *, null_safe: bool = False
) -> DataFrame:
    """Add a boolean column ``flag`` indicating whether the row's key exists in ``other``."""
    flagged_keys = _distinct_keys(other, on).withColumn(flag, lit(True))
    return lookup(rows, flagged_keys, on, null_safe=null_safe).withColumn(
        flag, holds(flag)
    )


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint that the next join should be a sort-merge join instead of a broadcast join.

    Spark estimates exploded rows by their pre-explode size, and may broadcast far too much data.
    """
    return rows.hint("merge")


def repeat_rows(rows: DataFrame, times: Column) -> DataFrame:
    """Repeat each row ``times`` times (at least once) to reproduce a join's fan-out from a count.

    Copies are generated in chunks, so memory usage does not grow with the count.
    """
    with_counts = rows.withColumn("_times", greatest(times, lit(1)))
    remaining = explode(sequence("_times", lit(1), lit(-_REPEAT_CHUNK_SIZE)))
    copies = explode(sequence(lit(1), least("_remaining", lit(_REPEAT_CHUNK_SIZE))))
    repeated = with_counts.withColumn("_remaining", remaining).withColumn(
        "_copy", copies
    )
    return repeated.drop("_times", "_remaining", "_copy")


def _join(
    left: DataFrame, right: DataFrame, on: Keys, how: str, null_safe: bool = False
) -> DataFrame:
    keys = _as_list(on)
    for key in keys:
        # Equal numbers of different types hash differently and would never match.
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the key {key!r} has different types on the two sides")
    if null_safe:
        # Struct equality compares fields null-safely.
        route, join_keys = struct(*keys), []
        right = right.withColumn("_route", route).drop(*keys)
    else:
        route, join_keys = F.hash(*keys), keys
        right = right.withColumn("_route", route)
    return (
        left.withColumn("_route", route)
        .join(right, ["_route", *join_keys], how)
        .drop("_route")
    )


def _distinct_keys(rows: DataFrame, on: Keys) -> DataFrame:
    return rows.select(*_as_list(on)).distinct()


def _as_list(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
