"""Shuffle many small records in packets, keeping batching effective at any corpus size.

Shuffling one row per record would cost more than processing it, so an input block's records for
one group are packed into a single row (a packet). With millions of groups, packets would shrink to
one record each, so a block is limited to ``fan_out`` destinations. Beyond that, records are routed
through a multi-hop butterfly network. Each hop resolves the next digit of the group id and takes
the unresolved digits from the sender id, spreading the hop over as many addresses as groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from orgdata.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    sort_rows,
)
from orgdata.llm.frames import get_shuffle_partitions

FAN_OUT = 4096

Records = tuple[np.ndarray, pa.BinaryArray]
Mapper = Callable[[Iterator[pa.RecordBatch]], Iterator[Records]]
Rerouter = Callable[[Records, range], Records]
Reducer = Callable[[int, pa.BinaryArray], pa.Table]

_PACKET_SCHEMA = "address int, groups binary, sizes binary, records binary"


def deliver(
    rows: DataFrame,
    send: Mapper,
    receive: Reducer,
    schema: str,
    *,
    groups: int,
    divert: Rerouter = lambda records, _: records,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Map rows to records, shuffle them by group and reduce each group to rows of ``schema``.

    For each block of a task's rows, ``send`` yields group ids below ``groups`` and the matching
    records. ``receive`` is called with a group's id and all its records, in no particular order.
    Before each hop, ``divert`` may reroute records to other groups that are still reachable.
    """
    num_hops = next(n for n in count(1) if fan_out**n >= groups)
    radix = next(n for n in count(1) if n**num_hops >= groups)

    def route_records(
        records: Records, stride: int, sender_id: int, first_group: int = 0
    ) -> pa.RecordBatch:
        reachable_groups = range(first_group, min(first_group + radix * stride, groups))
        return _pack_records(*divert(records, reachable_groups), stride, sender_id)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in send(batches):
            yield route_records(
                records, radix ** (num_hops - 1), TaskContext.get().partitionId()
            )

    def forward_packets(stride: int, address: int, packets: pa.Table) -> pa.Table:
        return pa.table(
            route_records(
                _unpack_records(packets),
                stride,
                address,
                address - address % (radix * stride),
            )
        )

    def reduce_group(address: int, packets: pa.Table) -> pa.Table:
        return receive(address, _unpack_records(packets)[1])

    packets_df = rows.mapInArrow(map_partition, _PACKET_SCHEMA)
    for remaining_hops in reversed(range(num_hops - 1)):
        packets_df = for_each_number(
            packets_df,
            "address",
            partial(forward_packets, radix**remaining_hops),
            _PACKET_SCHEMA,
        )
    return for_each_number(packets_df, "address", reduce_group, schema)


def for_each_number(
    rows: DataFrame,
    key: str,
    function: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply a function to similarly sized groups, partitioned round-robin by id, not by hash."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        result = function(group[key][0].as_py(), group)
        # Workers are reused and would otherwise retain their peak memory in both Arrow and NumPy.
        pa.default_memory_pool().release_unused()
        return result

    partitioned_df = rows.repartitionById(get_shuffle_partitions(rows), key)
    return partitioned_df.groupBy(key).applyInArrow(apply_to_group, schema)


def _pack_records(
    groups: np.ndarray, records: pa.BinaryArray, stride: int, sender_id: int
) -> pa.RecordBatch:
    """Build one packet per range of ``stride`` groups, addressed within it by ``sender_id``."""
    order, counts = sort_rows(groups // stride)
    groups = groups[order].astype(np.int32)
    packet_offsets = lengths_to_offsets(counts)
    data, byte_offsets = flatten_bytes(records.take(order))
    return pa.record_batch(
        {
            "address": groups[packet_offsets[:-1]] // stride * stride
            + sender_id % stride,
            "groups": to_binary_array(groups.view(np.uint8), 4 * packet_offsets),
            "sizes": to_binary_array(
                np.diff(byte_offsets).astype(np.int32).view(np.uint8),
                4 * packet_offsets,
            ),
            "records": to_binary_array(data, byte_offsets[packet_offsets]),
        }
    )


def _unpack_records(packets: pa.Table) -> tuple[np.ndarray, pa.BinaryArray]:
    groups, sizes, data = (
        flatten_bytes(packets[name].combine_chunks())[0]
        for name in ("groups", "sizes", "records")
    )
    return groups.view(np.int32), to_binary_array(
        data, lengths_to_offsets(sizes.view(np.int32))
    )
