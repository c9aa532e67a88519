"""Nesting of flat rows into arrays of structs, based on ``group@field`` column names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType

from orgdata.functions.text import column, null_if_empty


def nest_by_prefix(
    df: DataFrame,
    key: str = "uuid",
    order_by: Sequence[Column | str] = (),
    separator: str = "@",
    *,
    in_key_order: bool = False,
) -> DataFrame:
    """Return one record per key: its first row's unprefixed columns, then one array per prefix.

    Empty strings in array entries become null. All-null entries are dropped and the rest are
    deduplicated, which undoes join fan-out. With ``order_by`` (ascending, nulls first), entries are
    in first-seen order; otherwise they are sorted by their fields.

    Deduplication happens before the shuffle, so no task holds more data for a key than its final
    record. ``in_key_order`` sorts the records within and across partitions; with ``order_by`` this
    needs no extra shuffle. Input that is already partitioned by the key is nested without a shuffle.
    """
    base_cols, groups = _split_headers(df.schema, separator)
    if key not in base_cols:
        raise ValueError(f"the key {key!r} is not among the plain columns {base_cols}")
    entries = {
        f"_list{i}": _build_entry_struct(fields)
        for i, fields in enumerate(groups.values())
    }
    base = struct(*map(column, base_cols))
    projected = df.select(
        column(key).alias("_key"),
        base.alias("_base"),
        (struct(*map(column, order_by)) if order_by else base).alias("_order"),
        *[entry.alias(name) for name, entry in entries.items()],
    )

    def maybe_repartition(aggregated: DataFrame) -> DataFrame:
        return aggregated.repartitionByRange("_key") if in_key_order else aggregated

    array_cols = list(entries)
    if order_by:
        records = _collect_in_first_seen_order(
            maybe_repartition(_deduplicate_entries(projected, array_cols)), array_cols
        )
    else:
        records = maybe_repartition(_collect_sorted_entries(projected, array_cols))
    if in_key_order:
        records = records.sortWithinPartitions("_key")
    return records.select("_base.*", *entries).toDF(*base_cols, *groups)


def _split_headers(
    schema: StructType, separator: str
) -> tuple[list[str], dict[str, dict[str, Column]]]:
    base_cols: list[str] = []
    groups: dict[str, dict[str, Column]] = {}
    for field in schema:
        prefix, has_separator, name = field.name.partition(separator)
        if not has_separator:
            base_cols.append(field.name)
            continue
        value = column(field.name)
        is_text = isinstance(field.dataType, StringType)
        groups.setdefault(prefix, {})[name] = null_if_empty(value) if is_text else value
    if collisions := groups.keys() & set(base_cols):
        raise ValueError(f"{sorted(collisions)} name both a column and a list")
    return base_cols, groups


def _build_entry_struct(fields: dict[str, Column]) -> Column:
    any_non_null = reduce(or_, [value.isNotNull() for value in fields.values()])
    return when(
        any_non_null, struct(*[value.alias(name) for name, value in fields.items()])
    )


def _collect_sorted_entries(df: DataFrame, array_cols: list[str]) -> DataFrame:
    return df.groupBy("_key").agg(
        F.min("_base").alias("_base"),
        *[sort_array(collect_set(name)).alias(name) for name in array_cols],
    )


def _first_base() -> Column:
    return F.min(struct("_order", "_base"))["_base"].alias("_base")


def _deduplicate_entries(df: DataFrame, array_cols: list[str]) -> DataFrame:
    """Keep the first row per distinct entry. Grouping sets would lose the input partitioning."""
    exploded = df.withColumn("_list", explode(lit(array_cols or [""])))
    entry_cols = [
        when(col("_list") == name, col(name)).alias(name) for name in array_cols
    ]
    grouped = exploded.select("_key", "_base", "_order", *entry_cols).groupBy(
        "_key", *array_cols
    )
    return grouped.agg(_first_base(), F.min("_order").alias("_order"))


def _collect_in_first_seen_order(
    entries: DataFrame, array_cols: list[str]
) -> DataFrame:
    def collect_ordered(name: str) -> Column:
        sortable_entry = when(col(name).isNotNull(), struct("_order", name))
        return sort_array(collect_list(sortable_entry))[name].alias(name)

    return entries.groupBy("_key").agg(_first_base(), *map(collect_ordered, array_cols))
