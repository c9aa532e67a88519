"""Ranks, running totals and look-ahead in ordered groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collate,
    desc,
    last,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from orgdata.functions.text import column
from orgdata.operators.grouping import count_per_key
from orgdata.operators.joins import lookup
from orgdata.storage.scratch import materialize


@dataclass(frozen=True)
class OrderedGroups:
    """Window calculations for groups that may be too large for one task.

    Rows are range-partitioned evenly by (keys, order), so a large group spans many partitions.
    Window functions run within each partition. Values carried across partitions are computed from
    one summary row per group and partition.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order_by: Sequence[Column]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> OrderedGroups:
        """Group by ``keys`` and order ascending by ``order_by``, nulls first."""
        order = [column(term) for term in order_by]
        partitioned = df.repartitionByRange(*keys, *order)
        # Range boundaries are sampled, so materialize to give every consumer the same partitions.
        return cls(
            materialize(partitioned.withColumn("_slice", spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_slice")

    def scan(
        self,
        *,
        total_before: Mapping[str, Column] | None = None,
        next_value: Mapping[str, Column] | None = None,
    ) -> OrderedGroups:
        """Add named running-total and look-ahead columns, computed within each group.

        ``total_before`` sums a value over strictly preceding rows. ``next_value`` takes the first
        non-null value in the following rows; it requires an ordering without ties.
        """
        totals = total_before or {}
        next_values = next_value or {}
        df = self.sliced.withColumn("_group", struct(*self.keys))
        # Safe to broadcast at any data size: at most two groups cross a partition's boundaries.
        carryover = broadcast(self._carried(df, totals, next_values))
        df = df.join(carryover, ["_group", "_slice"], "left")

        partition_window = Window.partitionBy(*self.keys, "_slice")
        cumulative = partition_window.orderBy(*self.order_by)
        ties = cumulative.rangeBetween(Window.currentRow, Window.currentRow)
        following = partition_window.orderBy(
            *[term.desc() for term in self.order_by]
        ).rowsBetween(Window.unboundedPreceding, -1)
        new_cols = {
            name: zeroifnull(name)
            + F.sum(value).over(cumulative)
            - F.sum(value).over(ties)
            for name, value in totals.items()
        } | {
            name: coalesce(last(value, ignorenulls=True).over(following), name)
            for name, value in next_values.items()
        }
        return replace(self, sliced=df.withColumns(new_cols).drop("_group"))

    def _carried(
        self,
        df: DataFrame,
        totals: Mapping[str, Column],
        next_values: Mapping[str, Column],
    ) -> DataFrame:
        """Compute each partition's carry-over values for groups that span multiple partitions."""
        sort_key = struct(*self.order_by)
        summaries = df.groupBy("_group", "_slice").agg(
            *[F.sum(value).alias(name) for name, value in totals.items()],
            *[
                min_by(value, when(value.isNotNull(), sort_key)).alias(name)
                for name, value in next_values.items()
            ],
        )
        window = Window.partitionBy("_group").rowsBetween(Window.unboundedPreceding, -1)
        preceding = window.orderBy("_slice")
        following = window.orderBy(desc("_slice"))
        carryover = {name: F.sum(name).over(preceding) for name in totals} | {
            name: last(name, ignorenulls=True).over(following) for name in next_values
        }
        return summaries.withColumns(carryover).dropna(
            how="all", subset=list(carryover)
        )


def rank_by_collation(
    df: DataFrame,
    keys: Sequence[str],
    text_cols: Sequence[str],
    collation: str,
    rank_col: str,
) -> DataFrame:
    """Add each row's rank within its group, ordered by ``text_cols`` under the given collation.

    Tied rows share a rank. Duplicate texts are counted first, so each is ranked only once.
    """
    value_counts = count_per_key(df, [*keys, *text_cols], "_rows")
    groups = OrderedGroups.of(
        value_counts, keys, [collate(col, collation) for col in text_cols]
    )
    ranks = groups.scan(total_before={rank_col: F.col("_rows")}).rows
    ranks = ranks.select(*keys, *text_cols, (F.col(rank_col) + 1).alias(rank_col))
    return lookup(df, ranks, [*keys, *text_cols], null_safe=True)


def top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with ``position`` prepended. Each task keeps only its top ``n``."""
    position = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")
