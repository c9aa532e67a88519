"""Hash-partitioned tables of numeric values keyed by n-gram, for bulk aggregation and joins.

A corpus has about as many n-grams as words, so one Spark row per n-gram would take several times
the size of the corpus. Instead, a task's keys for each partition are shuffled and stored as a
single compressed packet. Each task deduplicates the keys in its block, and keys are partitioned by
their full text, so frequent words or bigrams do not cause partition skew.

With very many partitions, packets would shrink back to a single key each. To avoid this, each block
sends to a bounded number of partition ranges, and intermediate reducers (relays) merge the packets
from many blocks for one range. A relay forwards each key once: it either sums the values, or sends
one deduplicated lookup request and distributes the responses to the original requesters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from orgdata.llm.batches import to_list_array, lengths_to_offsets, sort_rows
from orgdata.llm.parcels import FAN_OUT
from orgdata.storage.scratch import materialize

PACKET_SCHEMA = "partition long, keys binary, numbers binary"
REQUEST_SCHEMA = "partition long, keys binary, block long"

_RESPONSE_SCHEMA = "block long, partition long, numbers binary"
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle to ``partitions`` partitions with at most ``fan_out`` packets per sender."""

    partitions: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @cached_property
    def strides(self) -> list[int]:
        """The number of adjacent partitions that share a packet at each hop. The last stride is 1."""
        hops = next(hops for hops in count(1) if self.fan_out**hops >= self.partitions)
        base = next(base for base in count(1) if base**hops >= self.partitions)
        return [base**hops_left for hops_left in reversed(range(hops))]


@dataclass(frozen=True)
class Ngrams:
    """Dictionary-encoded n-grams of equal length.

    ``codes[i]`` holds the ``vocabulary`` index of the i-th token of every n-gram.
    """

    vocabulary: pa.BinaryArray
    codes: Sequence[np.ndarray]

    @classmethod
    def parse(cls, keys: pa.BinaryArray) -> Ngrams:
        tokens = pc.split_pattern(keys, " ").flatten().dictionary_encode()
        return cls(
            tokens.dictionary, tokens.indices.to_numpy().reshape(len(keys), -1).T
        )

    @cached_property
    def _token_hashes(self) -> np.ndarray:
        tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )

    def distinct(self, token_slice: slice, num_partitions: int) -> DistinctNgrams:
        """Slice each n-gram by ``token_slice``, then deduplicate and hash-partition the results."""
        columns, value_order = self.codes[token_slice], None
        if len(columns) == 1:
            counts = np.bincount(columns[0])
            codes, counts = [np.flatnonzero(counts)], counts[counts > 0]
        else:
            value_order, counts = sort_rows(*columns)
            first_indices = value_order[lengths_to_offsets(counts)[:-1]]
            codes = [column[first_indices] for column in columns]

        hashes = np.zeros(len(counts), np.uint64)
        for column in codes:
            hashes += self._token_hashes.take(column)
            hashes *= _HASH_BASE
        partition_ids = ((hashes >> 32) * num_partitions >> 32).astype(
            np.min_scalar_type(num_partitions)
        )
        partition_order = np.argsort(partition_ids, kind="stable")

        def get_inverse_indices() -> np.ndarray:
            if value_order is None:
                token_positions = np.empty(len(self.vocabulary), np.int64)
                token_positions[codes[0][partition_order]] = np.arange(
                    len(partition_order)
                )
                return token_positions.take(columns[0])
            value_positions = np.empty_like(partition_order)
            inverse_indices = np.empty_like(value_order)
            value_positions[partition_order] = np.arange(len(partition_order))
            inverse_indices[value_order] = np.repeat(value_positions, counts)
            return inverse_indices

        ngrams = Ngrams(self.vocabulary, [column[partition_order] for column in codes])
        return DistinctNgrams(
            ngrams,
            counts[partition_order],
            partition_ids[partition_order],
            get_inverse_indices,
        )


@dataclass(frozen=True)
class DistinctNgrams:
    """Distinct n-grams sorted by partition. ``places()`` maps each occurrence to its n-gram's index."""

    ngrams: Ngrams
    counts: np.ndarray
    partitions: np.ndarray
    places: Callable[[], np.ndarray]

    def parcels(self, *values: np.ndarray, stride: int, sender: int) -> pa.RecordBatch:
        """Pack the space-joined n-grams and their ``values`` into ``PACKET_SCHEMA`` rows.

        Builds one packet per range of ``stride`` partitions. Each range has ``stride`` relays, and
        ``sender`` selects one of them. ``sender`` must be stable across task retries.
        """
        tokens = map(self.ngrams.vocabulary.take, self.ngrams.codes)
        matrix = np.array(values, float).reshape(len(values), len(self.counts))
        range_ids = self.partitions // stride
        sizes = np.bincount(range_ids - range_ids[0])
        destinations = (
            np.flatnonzero(sizes) + int(range_ids[0])
        ) * stride + sender % stride
        keys = pc.binary_join_element_wise(*tokens, b" ")
        return _build_packets(destinations, sizes[sizes > 0], keys, matrix)

    def questions(self, block_id: int, stride: int) -> pa.RecordBatch:
        """Build ``REQUEST_SCHEMA`` lookups for these n-grams, with responses routed to ``block_id``."""
        packets = self.parcels(
            stride=stride, sender=xxhash.xxh3_64_intdigest(b"%d" % block_id)
        )
        block_ids = pa.repeat(block_id, len(packets))
        return packets.select(["partition", "keys"]).append_column("block", block_ids)


@dataclass(frozen=True)
class NgramTable:
    """A table stored as one packet per partition, with one value per key for each of ``columns``."""

    parcels: DataFrame
    route: ShuffleRoute
    columns: tuple[str, ...]

    @classmethod
    def of_sums(
        cls,
        packets: DataFrame,
        route: ShuffleRoute,
        columns: tuple[str, ...],
        finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> NgramTable:
        """Sum values by key, convert the sums to ``columns`` with ``finalize``, and materialize them.

        ``packets`` must be built for the route's first hop. Any extra columns are labels that
        identify separate tables, which can be selected with ``where``.
        """

        def aggregate_partial(
            stride: int, partition_id: int, keys: pa.Array, values: np.ndarray
        ) -> pa.RecordBatch:
            distinct = Ngrams.parse(keys).distinct(slice(None), route.partitions)
            sums = map(partial(np.bincount, distinct.places()), values)
            return distinct.parcels(*sums, stride=stride, sender=partition_id)

        def aggregate_final(
            partition_id: int, keys: pa.Array, values: np.ndarray
        ) -> pa.RecordBatch:
            distinct = keys.dictionary_encode()
            sums = np.array(
                [np.bincount(distinct.indices, column) for column in values]
            )
            partition_ids = np.array([partition_id])
            sizes = np.array([sums.shape[1]])
            return _build_packets(
                partition_ids, sizes, distinct.dictionary, finalize(sums)
            )

        for stride in route.strides[1:]:
            packets = _repack_packets(packets, partial(aggregate_partial, stride))
        return cls(
            materialize(_repack_packets(packets, aggregate_final), bulky=True),
            route,
            columns,
        )

    def where(self, condition: Column) -> NgramTable:
        return replace(
            self, parcels=self.parcels.where(condition).select(self.parcels.columns[:3])
        )

    def rows(self) -> DataFrame:
        """Unpack the table into one row per key, with ``ngram`` and the value columns."""
        names = ["ngram", *self.columns]

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for packet in iter_rows(batches):
                keys, values = unpack_packets(packet)
                yield pa.record_batch([keys.cast(pa.string()), *values], names)

        schema = ", ".join(
            ["ngram string", *[f"{name} double" for name in self.columns]]
        )
        return self.parcels.mapInArrow(unpack, schema)

    def answer(self, requests: DataFrame, num_blocks: int) -> DataFrame:
        """Join lookup ``requests`` from ``num_blocks`` blocks to the table.

        Requests are ``REQUEST_SCHEMA`` rows built for the route's first hop. Returns their packed
        ``numbers`` for ``read_responses``, with zero for missing keys. When many blocks query a
        small table, its partitions are replicated so that none gets more than a block's worth.
        """
        num_salts = num_blocks // (2 * self.route.partitions) + 1
        return self._answer_by_relays(requests, self.route.strides[1:], num_salts)

    def _answer_by_relays(
        self, requests: DataFrame, strides: list[int], num_salts: int
    ) -> DataFrame:
        """Resolve requests recursively. Each relay acts as a requesting block, using ``strides[0]``."""
        if not strides:
            return self._look_up(requests, num_salts)
        num_columns = len(self.columns)
        num_partitions = self.route.partitions

        def merge_requests(
            relay_requests: pa.Table,
        ) -> tuple[pa.Table, np.ndarray, DistinctNgrams]:
            # Responses carry no keys, so the request and response paths must use the same key order.
            relay_requests = relay_requests.sort_by("block")
            requested_keys = unpack_keys(relay_requests["keys"])
            distinct = Ngrams.parse(requested_keys.flatten()).distinct(
                slice(None), num_partitions
            )
            return relay_requests, requested_keys.value_lengths().to_numpy(), distinct

        def forward_requests(relay_requests: pa.Table) -> pa.Table:
            *_, distinct = merge_requests(relay_requests)
            return pa.table(
                distinct.questions(relay_requests["relay"][0].as_py(), strides[0])
            )

        def distribute_responses(
            relay_requests: pa.Table, responses: pa.Table
        ) -> pa.Table:
            relay_requests, sizes, distinct = merge_requests(relay_requests)
            packed = _pack_numbers(
                read_responses(responses, num_columns, distinct), sizes
            )
            return relay_requests.select(["block", "partition"]).append_column(
                "numbers", packed
            )

        relay_id = col("partition") * num_salts + _block_salt(num_salts)
        by_relay = materialize(
            requests.withColumn("relay", relay_id), bulky=True
        ).groupBy("relay")
        forwarded = by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA)
        responses = self._answer_by_relays(forwarded, strides[1:], num_salts).groupBy(
            "block"
        )
        return materialize(
            by_relay.cogroup(responses).applyInArrow(
                distribute_responses, _RESPONSE_SCHEMA
            ),
            bulky=True,
        )

    def _look_up(self, requests: DataFrame, num_salts: int) -> DataFrame:
        num_columns = len(self.columns)

        def look_up(partition_requests: pa.Table, packets: pa.Table) -> pa.Table:
            requested_keys = unpack_keys(partition_requests["keys"])
            results = np.zeros((num_columns, len(requested_keys.flatten())))
            if len(packets) and len(partition_requests):
                keys, values = unpack_packets(packets)
                indices = (
                    pc.index_in(requested_keys.flatten(), keys).fill_null(-1).to_numpy()
                )
                results = values.take(indices, axis=1) * (indices >= 0)
            packed = _pack_numbers(results, requested_keys.value_lengths().to_numpy())
            return partition_requests.select(["block", "partition"]).append_column(
                "numbers", packed
            )

        salted_requests = requests.withColumn("lane", _block_salt(num_salts))
        replicated = self.parcels.select(
            *[col(name).alias(name) for name in self.parcels.columns],
            explode(sequence(lit(0), lit(num_salts - 1))).alias("lane"),
        )
        cogrouped = salted_requests.groupBy("partition", "lane").cogroup(
            replicated.groupBy("partition", "lane")
        )
        return materialize(
            cogrouped.applyInArrow(look_up, _RESPONSE_SCHEMA), bulky=True
        )


def read_responses(
    responses: pa.Table, num_columns: int, requested: DistinctNgrams
) -> np.ndarray:
    """Decode one block's responses into ``num_columns`` values per requested n-gram occurrence."""
    blobs = responses.sort_by("partition")["numbers"].to_pylist()
    values = np.hstack(
        [unpack_array(blob, float).reshape(num_columns, -1) for blob in blobs]
    )
    return values.take(requested.places(), axis=1)


def unpack_packets(
    packets: pa.Table | pa.RecordBatch,
) -> tuple[pa.BinaryArray, np.ndarray]:
    keys = unpack_keys(packets["keys"])
    return keys.flatten(), _unpack_numbers(
        packets["numbers"], keys.value_lengths().to_pylist()
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index in range(len(batch)):
            yield batch.slice(index, 1)


def pack_keys(keys: pa.BinaryArray, sizes: Sequence[int]) -> pa.BinaryArray:
    """Compress consecutive chunks of keys into one blob each. Keys must not contain newlines."""
    chunks = pc.binary_join(to_list_array(keys, sizes), b"\n")
    return pa.array(
        [zstandard.compress(chunk.as_buffer()) for chunk in chunks], pa.binary()
    )


def unpack_keys(blobs: pa.Array) -> pa.ListArray:
    chunks = [zstandard.decompress(blob.as_buffer()) for blob in blobs]
    return pc.split_pattern(pa.array(chunks, pa.binary()), "\n")


def pack_array(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. The byte planes of small values are mostly zeros."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack_array(blob: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(blob), np.uint8)
    return planes.reshape(np.dtype(dtype).itemsize, -1).T.ravel().view(dtype)


def _repack_packets(
    packets: DataFrame, aggregate: Callable[..., pa.RecordBatch]
) -> DataFrame:
    """Rebuild packets with ``aggregate(partition_id, keys, values)``, grouped by partition and labels."""
    labels = packets.columns[3:]

    def repack(group: pa.Table) -> pa.Table:
        repacked = aggregate(group["partition"][0].as_py(), *unpack_packets(group))
        label_arrays = [pa.repeat(group[label][0], len(repacked)) for label in labels]
        return pa.table([*repacked.columns, *label_arrays], group.column_names)

    return packets.groupBy("partition", *labels).applyInArrow(repack, packets.schema)


def _block_salt(num_salts: int) -> Column:
    return pmod(F.hash("block"), lit(num_salts))


def _build_packets(
    partition_ids: np.ndarray,
    sizes: np.ndarray,
    keys: pa.BinaryArray,
    values: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        partition_ids.astype(np.int64),
        pack_keys(keys, sizes),
        _pack_numbers(values, sizes),
    ]
    return pa.record_batch(columns, ["partition", "keys", "numbers"])


def _pack_numbers(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    bounds = pairwise(lengths_to_offsets(sizes))
    return pa.array(
        [pack_array(values[:, start:end]) for start, end in bounds], pa.binary()
    )


def _unpack_numbers(blobs: pa.Array, sizes: Sequence[int]) -> np.ndarray:
    chunks = zip(blobs.to_pylist(), sizes, strict=True)
    return np.hstack(
        [unpack_array(blob, float).reshape(-1, size) for blob, size in chunks]
    )
