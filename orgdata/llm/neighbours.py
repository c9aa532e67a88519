"""Approximate maximum inner product search using a forest of random-projection trees.

The forest is fitted on a bounded sample, and every row is then indexed by its leaf in each tree.
Adjacent leaves are grouped into cells. Each query traverses the forest once and is routed only to
the cells of the leaves it probes, where the rows in those leaves are reranked by exact score. An
index row is therefore shuffled once per tree, regardless of the number of queries. Skewed cells are
salted with a ``lane`` column, and a task holds one salted cell in memory while streaming its queries.

Vectors are (``vec_id``, ``embedding``) rows; other columns are ignored. Null vectors, zero vectors
and those with a null id or a null or non-finite component are excluded. Only vectors of the same
dimension are compared. Matches are deduplicated by id, keeping the highest score.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    exists,
    expr,
    forall,
    isnull,
    pmod,
    row_number,
    xxhash64,
)

from orgdata.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    sort_rows,
)
from orgdata.llm.forest import RandomProjectionForest
from orgdata.llm.frames import bounded_sample, get_shuffle_partitions
from orgdata.operators.joins import inner_join
from orgdata.operators.sets import union_by_name
from orgdata.storage.scratch import materialize

_CALIBRATION_QUERIES = 128
_QUERIES_PER_BATCH = 64
_MATCHES_SCHEMA = "query_id long, vec_id long, score double"

_CELL_KEYS = ["length", "cell"]
_SALTED_CELL_KEYS = [*_CELL_KEYS, "lane"]


@dataclass(frozen=True)
class ForestIndex:
    """A vector index whose ``rows`` hold each vector, its dimension (``length``) and its ``leaves``.

    Each dimension has its own forest. Dimensions with too few sampled rows use a single leaf.
    """

    forests: dict[int, RandomProjectionForest]
    rows: DataFrame
    leaf_size: int
    sample_rows: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        target_recall: float = 0.97,
        lane_rows: int = 32_768,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The result has ``query_id``, ``rank``, ``vec_id`` and the exact ``score``. A query never
        matches its own id, and ties are broken by the smaller ``vec_id``. Queries with fewer than
        ``k`` matches are retried with more leaves until they have enough or have probed every leaf.
        """
        queries = _filter_valid_vectors(queries)
        results = []
        visits = self.leaves_needed(queries, k, target_recall)
        while True:
            top_k = materialize(
                _top_k_matches(self._visit(queries, visits, k, lane_rows), k)
            )
            retryable_dims = [
                dim for dim, n in visits.items() if n < self.forests[dim].leaf_count
            ]
            complete_ids = top_k.where(col("rank") == k).selectExpr(
                "query_id AS vec_id"
            )
            incomplete = queries.where(col("length").isin(retryable_dims)).join(
                complete_ids, "vec_id", "left_anti"
            )
            if incomplete.isEmpty():
                return union_by_name(*results, top_k)
            queries = materialize(
                queries.join(incomplete.select("vec_id"), "vec_id", "left_semi")
            )
            retry_ids = queries.selectExpr("vec_id AS query_id")
            results.append(top_k.join(retry_ids, "query_id", "left_anti"))
            visits = {dim: 4 * count for dim, count in visits.items()}

    def leaves_needed(
        self, queries: DataFrame, k: int, target_recall: float
    ) -> dict[int, int]:
        """Estimate, per dimension, the fewest leaves to probe to reach ``target_recall``.

        Recall is measured on a sample of the queries against an exact search of all rows.
        """
        sample_rank = row_number().over(
            Window.partitionBy("length").orderBy(xxhash64("vec_id"))
        )
        eligible_queries = _filter_valid_vectors(queries).where(
            col("length").isin(list(self.forests))
        )
        sampled = eligible_queries.withColumn("drawn", sample_rank).where(
            f"drawn <= {_CALIBRATION_QUERIES}"
        )
        queries_by_dim = dict(_group_by_dimension(sampled.toArrow()))

        def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dim, rows in (
                group for batch in batches for group in _group_by_dimension(batch)
            ):
                if dim in queries_by_dim:
                    candidates = [np.arange(len(rows))] * len(queries_by_dim[dim])
                    yield _match_queries(
                        queries_by_dim[dim],
                        candidates,
                        _extract_vectors_and_ids(rows),
                        k,
                    )

        ground_truth = _top_k_matches(
            self.rows.drop("leaves").mapInArrow(search_exact, _MATCHES_SCHEMA), k
        )
        # Safe to broadcast: at most k rows for each of a bounded number of calibration queries.
        by_match = self.rows.join(broadcast(ground_truth), "vec_id").groupBy(
            "length", "query_id", "vec_id"
        )
        neighbours_by_dim = dict(
            _group_by_dimension(by_match.agg(F.min("leaves").alias("leaves")).toArrow())
        )
        return {
            dim: _calibrate_probe_count(
                self.forests[dim],
                query_sample,
                neighbours_by_dim.get(dim),
                target_recall,
            )
            for dim, query_sample in queries_by_dim.items()
        }

    def _visit(
        self, queries: DataFrame, visits: dict[int, int], k: int, lane_rows: int
    ) -> DataFrame:
        """Return each query's top ``k`` matches from every salted cell holding a leaf it probes."""
        cell_leaves = max(lane_rows // (2 * self.leaf_size), 1)
        index_rows = self.rows.selectExpr(
            "vec_id", "embedding", "length", "explode(leaves) AS leaf"
        )
        index_rows = index_rows.withColumn("cell", expr(f"leaf DIV {cell_leaves}"))
        salt_counts = index_rows.groupBy(*_CELL_KEYS).agg(
            ceil(F.count("*") / lane_rows).alias("lanes")
        )
        salt_counts = materialize(salt_counts)
        num_partitions = get_shuffle_partitions(queries)

        probe = partial(
            _probe, forests=self.forests, visits=visits, cell_leaves=cell_leaves
        )
        routed_queries = queries.repartition(num_partitions, "vec_id").mapInArrow(
            probe, f"{_schema_ddl(queries)}, cell long, leaves array<long>"
        )
        row_salt = pmod(xxhash64("vec_id"), "lanes")
        all_salts = expr("explode(sequence(0, lanes - 1))")
        combined = union_by_name(
            inner_join(index_rows, salt_counts, _CELL_KEYS).withColumn(
                "lane", row_salt
            ),
            inner_join(routed_queries, salt_counts, _CELL_KEYS).withColumn(
                "lane", all_salts
            ),
        ).withColumn("asks", isnull("leaf").cast("int"))
        partitioned = combined.repartition(
            num_partitions, *_SALTED_CELL_KEYS
        ).sortWithinPartitions(*_SALTED_CELL_KEYS, "asks", "leaf")
        return partitioned.mapInArrow(partial(_rerank, k=k), _MATCHES_SCHEMA)


def build_index(
    vectors: DataFrame,
    *,
    trees: int = 8,
    leaf_size: int = 32,
    max_sample_rows: int = 32_768,
    seed: int = 0,
) -> ForestIndex:
    """Fit trees on a sample and index all rows. Leaves hold one to two times ``leaf_size`` rows."""
    valid_vectors = _filter_valid_vectors(vectors)
    sample = bounded_sample(
        valid_vectors, "vec_id", max_sample_rows, valid_vectors.count()
    ).toArrow()
    samples_by_dim = {
        dim: rows
        for dim, rows in _group_by_dimension(sample)
        if len(rows) >= 2 * leaf_size
    }
    row_counts = (
        valid_vectors.where(col("length").isin(list(samples_by_dim)))
        .groupBy("length")
        .count()
        .collect()
    )
    forests = {
        dim: RandomProjectionForest.fit(
            _to_matrix(samples_by_dim[dim]["embedding"]),
            trees,
            leaf_size,
            seed,
            num_rows,
        )
        for dim, num_rows in row_counts
    }

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, rows in (
            group for batch in batches for group in _group_by_dimension(batch)
        ):
            leaves = np.zeros((len(rows), 1), np.int64)
            if dim in forests:
                leaves = forests[dim].leaves(_to_matrix(rows["embedding"]))
            leaves_per_row = np.full(len(rows), leaves.shape[1])
            yield rows.append_column(
                "leaves", to_list_array(leaves.ravel(), leaves_per_row)
            )

    rows = materialize(
        valid_vectors.mapInArrow(
            assign_leaves, f"{_schema_ddl(valid_vectors)}, leaves array<long>"
        )
    )
    return ForestIndex(forests, rows, leaf_size, len(sample))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.where(col("vec_id").isNotNull() & is_finite & is_nonzero).selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding AS embedding",
        "size(embedding) AS length",
    )


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _find_nearest(
    vectors: np.ndarray,
    ids: np.ndarray,
    candidates: np.ndarray,
    query: np.ndarray,
    query_id: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and scores of the top ``k`` ``candidates``, deduplicated by id."""
    candidates = candidates[ids[candidates] != query_id]
    # Unlike matmul, einsum rounds identically for every row, so equal vectors tie exactly.
    scores = np.einsum("ij,j->i", vectors[candidates], query)
    if len(candidates) > k:
        top_k_mask = scores >= np.partition(scores, -k)[-k]
        if len(np.unique(ids[candidates[top_k_mask]])) >= k:
            candidates = candidates[top_k_mask]
            scores = scores[top_k_mask]
    order = np.lexsort((ids[candidates], -scores))
    top_k = order[np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]]
    return candidates[top_k], scores[top_k]


def _extract_vectors_and_ids(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return _to_matrix(rows["embedding"]), rows["vec_id"].to_numpy()


def _match_queries(
    queries: pa.Table | pa.RecordBatch,
    candidates: Iterable[np.ndarray],
    vectors_and_ids: tuple[np.ndarray, np.ndarray],
    k: int,
) -> pa.RecordBatch:
    matches = []
    for query, query_id, row_indices in zip(
        *_extract_vectors_and_ids(queries), candidates, strict=True
    ):
        top_k, scores = _find_nearest(*vectors_and_ids, row_indices, query, query_id, k)
        matches.append(
            (np.full(len(top_k), query_id), vectors_and_ids[1][top_k], scores)
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _iter_groups(
    rows: pa.Table | pa.RecordBatch, key_cols: Sequence[str]
) -> Iterator[tuple]:
    """Yield ``(key, rows)`` for each run of rows with equal keys. Keys must be non-negative."""
    keys = np.column_stack([rows[name].to_numpy() for name in key_cols])
    starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1))
    for start, end in pairwise([*starts, len(rows)]):
        yield keys[start].tolist(), rows[start:end]


def _group_by_dimension(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    return (
        (dim, group)
        for (dim,), group in _iter_groups(rows.sort_by("length"), ["length"])
    )


def _calibrate_probe_count(
    forest: RandomProjectionForest,
    query_sample: pa.Table,
    ground_truth: pa.Table | None,
    target_recall: float,
) -> int:
    """Increase the number of probed leaves until the sampled queries reach ``target_recall``."""
    queries, ids = _extract_vectors_and_ids(query_sample)
    missing = {query_id: [] for query_id in ids.tolist()}
    for neighbour in ground_truth.to_pylist() if ground_truth else ():
        missing.get(neighbour["query_id"], []).append(neighbour["leaves"])
    max_misses = max(1 - target_recall, 0) * sum(map(len, missing.values()))

    traversals = dict(zip(ids.tolist(), forest.walks(queries), strict=True))
    num_probes = 0
    while not num_probes or sum(map(len, missing.values())) > max_misses:
        step = num_probes // 10 + 1
        for query_id, traversal in traversals.items():
            missing[query_id] = list(
                filter(set(islice(traversal, step)).isdisjoint, missing[query_id])
            )
        num_probes += step
    return num_probes


def _probe(
    batches: Iterator[pa.RecordBatch],
    forests: dict[int, RandomProjectionForest],
    visits: dict[int, int],
    cell_leaves: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and probed ``cell``, with the ``leaves`` to search in that cell."""
    for dim, rows in (
        group for batch in batches for group in _group_by_dimension(batch)
    ):
        for start in range(0, len(rows), _QUERIES_PER_BATCH):
            queries = rows[start : start + _QUERIES_PER_BATCH]
            probed_leaves = [[0]] * len(queries)
            if dim in forests:
                traversals = forests[dim].walks(_to_matrix(queries["embedding"]))
                probed_leaves = [
                    list(islice(traversal, visits[dim])) for traversal in traversals
                ]
            query_indices = lengths_to_parent_indices(list(map(len, probed_leaves)))
            leaves = np.concatenate(probed_leaves)
            order, counts = sort_rows(query_indices, leaves // cell_leaves)
            first_indices = order[lengths_to_offsets(counts)[:-1]]
            cells = pa.array(leaves[first_indices] // cell_leaves)
            routed_queries = queries.take(query_indices[first_indices]).append_column(
                "cell", cells
            )
            yield routed_queries.append_column(
                "leaves", to_list_array(leaves[order], counts)
            )


def _rerank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Score candidates exactly and yield each query's top ``k`` matches per salted cell.

    Within each salted cell, index rows must come first, sorted by leaf, followed by the queries.
    """
    groups = (
        group
        for batch in batches
        for group in _iter_groups(batch, [*_SALTED_CELL_KEYS, "asks"])
    )
    loaded_cell = leaves = vectors_and_ids = None

    def get_candidates(probed_leaves: pa.ListScalar) -> np.ndarray:
        starts, ends = (
            np.searchsorted(leaves, probed_leaves.values, side)
            for side in ("left", "right")
        )
        return concat_ranges(starts, ends - starts)

    for (*salted_cell, is_query), chunks in groupby(groups, key=itemgetter(0)):
        if not is_query:
            rows = pa.concat_batches([chunk for _, chunk in chunks])
            loaded_cell, leaves, vectors_and_ids = (
                salted_cell,
                rows["leaf"].to_numpy(),
                _extract_vectors_and_ids(rows),
            )
        elif salted_cell == loaded_cell:
            yield from (
                _match_queries(
                    chunk, map(get_candidates, chunk["leaves"]), vectors_and_ids, k
                )
                for _, chunk in chunks
            )
