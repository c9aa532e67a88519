"""Tests for nearest-neighbour search: recall against brute force, exact scores and ranking."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from orgdata.llm import queries
from orgdata.llm.forest import RandomProjectionForest
from orgdata.llm.neighbours import build_index
from tests.llm import corpus
from tests.support import assert_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result_df, vectors, k):
    """Validate ranks and scores, and return the mean recall@k.

    Expects zero-based vector IDs, with every 20th vector (0, 20, 40, ...) used as a query.
    """
    rows_by_query, hits = defaultdict(list), []
    for row in sorted(corpus.records(result_df), key=lambda row: row["rank"]):
        rows_by_query[row["query_id"]].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    for query_id, rows in rows_by_query.items():
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1))
        assert [row["score"] for row in rows] == pytest.approx(
            sorted(scores[ids])[::-1], rel=1e-12
        )
        hits.append(len(set(ids) & set(np.argsort(-scores)[:k])))
    return np.mean(hits) / k


def test_query_meets_recall_target(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    rows = sorted(
        corpus.read_sample_table(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, data_dir), vectors, 20
        )
        >= 0.95
    )


def test_recall_with_unequal_norms_and_unsampled_rows(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.5, (6000, 1))
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    index = build_index(vectors_df, max_sample_rows=1500)
    assert index.sample_rows <= 1500 and index.rows.count() == 6000
    assert index.forests[24].leaf_count == 8 * 128
    result_df = index.search(vectors_df.where("vec_id % 20 = 0"), 10, lane_rows=2000)
    assert validate_and_compute_recall(result_df, vectors, 10) >= 0.9


def test_traversal_starts_at_query_leaves_and_visits_each_leaf_once():
    sample = np.random.default_rng(1).normal(size=(512, 8))
    forest = RandomProjectionForest.fit(sample, trees=5, leaf_size=16, seed=0)
    assert np.bincount(forest.leaves(sample).ravel()).tolist() == [16] * 5 * 32
    visited = list(next(forest.walks(sample[:1])))
    assert visited[:5] == forest.leaves(sample[:1])[0].tolist() and sorted(
        visited
    ) == list(range(5 * 32))


def test_ties_between_duplicate_vectors_break_by_lowest_id(spark):
    noise = np.random.default_rng(2).normal(size=(600, 6)) / 10
    rows = [(n, [0.3] * 6 if n % 3 == 0 else noise[n].tolist()) for n in range(600)]
    vectors_df = make_df(spark, SCHEMA, rows)
    result_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 3"), 4, lane_rows=64
    )
    assert_rows(result_df.select("rank", "vec_id"), [(1, 0), (2, 6), (3, 9), (4, 12)])


def test_handles_edge_case_rows(spark):
    unusable_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [9.0] * 3,
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0, 5.0]),
    ]
    rows = [*valid_rows, (None, [1.0, 1.0]), *enumerate(unusable_vectors, start=10)]
    vectors_df = corpus.with_conflicting_columns(make_df(spark, SCHEMA, rows))
    result_df = build_index(vectors_df).search(
        vectors_df.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert_rows(result_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_search_matches_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(3)
    dims = [4] * 300 + [7] * 150 + [2] * 3 + [9]
    vectors = [rng.normal(size=dim).tolist() for dim in dims]
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors))
    rows = corpus.records(build_index(vectors_df).search(vectors_df, 5))

    expected = {n: min(dims.count(dim) - 1, 5) for n, dim in enumerate(dims)}
    assert Counter(row["query_id"] for row in rows) == Counter(expected)
    for row in rows:
        expected_score = np.dot(vectors[row["query_id"]], vectors[row["vec_id"]])
        assert row["score"] == pytest.approx(expected_score)


def test_search_probes_more_leaves_when_too_few_candidates(spark):
    vectors_df = make_df(
        spark,
        SCHEMA,
        enumerate(np.random.default_rng(4).normal(size=(128, 3)).tolist()),
    )
    result_df = build_index(vectors_df, trees=1).search(
        vectors_df.where("vec_id < 2"), 50, target_recall=0
    )
    assert_rows(result_df.groupBy("query_id").count(), [(0, 50), (1, 50)])
