"""Balanced sharding using longest-processing-time (LPT) scheduling (Graham, 1969).

LPT assigns groups, largest first, to the least-loaded shard. A large corpus has too many groups to
pass through a heap individually, but equal-sized groups go round-robin to the least-loaded shards.
The scheduler therefore runs on a histogram of sizes, and each group's shard is derived from its
rank among groups of the same size. The result is identical to assigning groups one at a time.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from orgdata.llm.frames import empty_if_null, add_running_total, unwrap_row
from orgdata.operators.joins import inner_join, lookup
from orgdata.operators.ordering import OrderedGroups
from orgdata.storage.scratch import materialize, materialize_with_metrics

_SCHEDULE_SCHEMA = "size long, first_rank long, end_rank long, ring array<long>"
_SCHEDULE_ROWS_PER_BATCH = 1024

_MEMBER_KEYS = ["group", "member"]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    *,
    group: Column,
    size: Column,
    columns: Sequence[Column | str] = ("*",),
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    Rows with the same string ``group`` are co-located, and shard sizes are balanced subject to that
    constraint. A group larger than the average shard size gets a dedicated shard. Slots follow a
    deterministic pseudorandom order. Only the selected ``columns`` are shuffled and returned, so a
    shard manifest can be built without shuffling the text.

    A null group is treated as the empty string and a null size as 0. Size ties are broken by the
    group's SHA-256, and load ties by the lowest shard id. Duplicate rows and rows with null ids
    each get their own slot.
    """
    rows = docs.select(
        unhex(sha2(empty_if_null(group), 256)).alias("group"),
        xxhash64("doc_id").alias("member"),
        zeroifnull(size).cast("long").alias("size"),
        struct(*columns).alias("row"),
    )
    members, metrics = materialize_with_metrics(
        rows.groupBy(*_MEMBER_KEYS).agg(
            F.sum("size").alias("size"), F.count("*").alias("copies")
        ),
        repeated=count_if(col("copies") > 1),
    )
    group_shards = _schedule_groups(members, num_shards)
    member_shards = materialize(lookup(members.drop("size"), group_shards, "group"))
    slots = add_running_total(
        member_shards, ["shard"], _MEMBER_KEYS, col("copies"), "slot"
    )

    sharded = inner_join(rows, slots, _MEMBER_KEYS)
    if metrics["repeated"]:
        sharded = sharded.where("copies = 1").unionByName(
            _assign_duplicate_slots(sharded.where("copies > 1"))
        )
    return unwrap_row(sharded, size=col("size"), shard=col("shard"), slot=col("slot"))


def write_shards(
    sharded: DataFrame, output_dir: str, *, file_rows: int = 50_000
) -> None:
    """Write a new Parquet dataset with ``file_rows`` sorted slots per ``shard=S/part=P``."""
    parts = sharded.withColumn("part", expr(f"slot DIV {file_rows}"))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(output_dir)


def schedule_shards(
    histogram: Iterable[tuple[int, int]], num_shards: int
) -> Iterator[dict]:
    """Yield shard assignments from (size, group count) pairs sorted by descending size.

    Groups of a given ``size`` with ranks in ``[first_rank, end_rank)`` are assigned round-robin to
    the shards in ``ring``. A ring is used until its loads reach that of the next least-loaded shard.
    """
    heap = [(0, shard) for shard in range(num_shards)]
    for size, count in histogram:
        rank = 0
        while rank < count:
            num_to_assign, ring = count - rank, [heapq.heappop(heap)]
            next_round_key = (ring[0][0] + size, ring[0][1])
            while heap and len(ring) < num_to_assign and heap[0] < next_round_key:
                ring.append(heapq.heappop(heap))
            if heap and size > 0:
                next_load, next_shard = heap[0]
                gaps = (next_load - load - (shard > next_shard) for load, shard in ring)
                num_to_assign = min(num_to_assign, sum(gap // size + 1 for gap in gaps))
            full_rounds, remainder = divmod(num_to_assign, len(ring))
            for index, (load, shard) in enumerate(ring):
                heapq.heappush(
                    heap, (load + size * (full_rounds + (index < remainder)), shard)
                )
            shard_ids = [shard for _, shard in ring]
            yield {
                "size": size,
                "first_rank": rank,
                "end_rank": rank + num_to_assign,
                "ring": shard_ids,
            }
            rank += num_to_assign


def _assign_duplicate_slots(df: DataFrame) -> DataFrame:
    """Assign consecutive slots to any number of rows that share a starting ``slot``.

    A generated row id distributes them across tasks. It is materialized to stay stable on retries.
    """
    with_ids = materialize(
        df.withColumn("serial", monotonically_increasing_id()), bulky=True
    )
    numbered = add_running_total(with_ids, _MEMBER_KEYS, ["serial"], lit(1), "copy")
    return numbered.withColumn("slot", col("slot") + col("copy")).drop("serial", "copy")


def _schedule_groups(members: DataFrame, num_shards: int) -> DataFrame:
    def build_schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = (
            (row["size"], row["count"])
            for batch in batches
            for row in batch.to_pylist()
        )
        assignments = schedule_shards(histogram, num_shards)
        while batch_rows := list(islice(assignments, _SCHEDULE_ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows)

    groups = materialize(members.groupBy("group").agg(F.sum("size").alias("size")))
    # Sizes summing to n have at most about sqrt(2n) distinct values, so one task can stream them.
    sizes = (
        groups.groupBy("size").count().repartition(1).sortWithinPartitions(desc("size"))
    )
    schedule = materialize(sizes.mapInArrow(build_schedule, _SCHEDULE_SCHEMA))

    one = lit(1).cast("long")
    ranked = (
        OrderedGroups.of(groups, ["size"], ["group"])
        .scan(total_before={"rank": one})
        .rows
    )
    return (
        inner_join(ranked, schedule, "size")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "group", "int(ring[int(pmod(rank - first_rank, size(ring)))]) AS shard"
        )
    )
