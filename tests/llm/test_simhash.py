"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from orgdata.llm import queries, simhash
from orgdata.llm.components import find_connected_components
from tests.llm import corpus
from tests.support import assert_rows, make_df, physical_plan


def reference_fingerprint(text):
    words = corpus.split_words(corpus.lower_ascii(text))
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_components(fingerprints, max_distance=4):
    ids = sorted(fingerprints)
    values = np.array([fingerprints[doc_id] for doc_id in ids], np.uint64)
    components = {}
    for root in ids:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                is_neighbour = (
                    np.bitwise_count(values ^ np.uint64(fingerprints[node]))
                    <= max_distance
                )
                stack += [ids[index] for index in np.flatnonzero(is_neighbour)]
    return components


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_query_matches_brute_force(spark, corpus_dir):
    docs = corpus.read_sample_table(corpus_dir, "documents")
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    groups = reference_components(fingerprints)
    assert (
        len(set(groups.values())) < len(set(fingerprints.values())) < len(fingerprints)
    )
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows(queries.simhash_groups(spark, corpus_dir), expected)


@pytest.mark.parametrize(("count", "distance"), [(2_000, 4), (10**7, 4), (2_000, 7)])
def test_finds_all_matches_in_hot_buckets_and_transitive_chains(spark, count, distance):
    rng = random.Random(count)

    def flip_bits(value, bits):
        return value ^ sum(1 << bit for bit in bits)

    centre = rng.getrandbits(64)
    values = {
        flip_bits(centre, rng.sample(range(40), rng.randint(2, 9))) for _ in range(1200)
    }
    for _ in range(200):
        value = rng.getrandbits(64)
        for _ in range(4):
            # Flip each bit in a different byte to minimise the number of matching bytes.
            byte_positions = rng.sample(range(8), distance + rng.randint(0, 1))
            values.add(
                value := flip_bits(
                    value, [8 * byte + rng.randrange(8) for byte in byte_positions]
                )
            )
    fingerprints = dict(enumerate(values))

    fingerprints_df = make_df(
        spark,
        "id long, fingerprint long",
        [(k, to_signed_int64(v)) for k, v in fingerprints.items()],
    )
    actual = dict(
        find_connected_components(
            simhash.link_fingerprints(fingerprints_df, count, distance)
        ).collect()
    )
    assert {
        doc_id: actual.get(doc_id, doc_id) for doc_id in fingerprints
    } == reference_components(fingerprints, distance)


def test_finds_isolated_pairs_sharing_buckets_with_large_cluster(spark):
    rng = random.Random(3)
    cluster = {sum(1 << bit for bit in rng.sample(range(24), 3)) for _ in range(3000)}
    # Outliers share the cluster's buckets, but each has only one neighbour, differing in four bytes.
    outliers = [rng.getrandbits(32) for _ in range(150)]
    values = [*cluster, *outliers, *(value ^ 0x01010101 for value in outliers)]
    rng.shuffle(values)
    fingerprints = dict(enumerate(values))

    fingerprints_df = make_df(
        spark, "id long, fingerprint long", list(fingerprints.items())
    )
    actual = dict(
        simhash.link_fingerprints(fingerprints_df, len(fingerprints), 4).collect()
    )
    assert {
        doc_id: actual.get(doc_id, doc_id) for doc_id in fingerprints
    } == reference_components(fingerprints)


def test_skips_comparisons_within_large_connected_component(spark):
    entries_df = spark.range(200_000).selectExpr(
        "id % 2 AS cell",
        "id AS fingerprint",
        "if(id < 20 AND id % 2 = 0, id, -1) AS id",
    )
    tiles_df, row_count = simhash._build_candidate_tiles(entries_df)
    assert_rows(tiles_df.where("id = -1").groupBy("cell").count(), [(0, 99_990)])
    assert tiles_df.count() == row_count < 110_000


def test_finds_components_across_partitions(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-500, 500), 400)
    chain = nodes[:40]
    star = nodes[40:300]
    pairs = nodes[300:]
    groups = [chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    edges = [*pairwise(chain), *[(star[0], leaf) for leaf in star[1:]], *groups[2:] * 2]

    edges_df = make_df(
        spark, "high long, low long", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [
        (node, min(group)) for group in groups for node in group if node > min(group)
    ]
    assert_rows(find_connected_components(edges_df, lane_edges=60), expected)


@pytest.mark.parametrize("count", [0, 10**7, 10**11])
@pytest.mark.parametrize("min_matches", range(1, 9))
def test_every_set_of_matching_bytes_covers_a_bucket_mask(count, min_matches):
    masks = [mask % 2**64 for mask in simhash._build_bucket_masks(count, min_matches)]
    for positions in combinations(range(8), min_matches):
        matching_bits = sum(255 << 8 * position for position in positions)
        assert any(mask & matching_bits == mask != matching_bits for mask in masks)


def test_handles_edge_case_rows(spark):
    texts = dict(
        enumerate(
            [*corpus.EDGE_CASE_TEXTS, "one TWO three", corpus.generate_text(1, 400_000)]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    groups = reference_components(fingerprints)
    docs = corpus.documents(spark, [*texts.items(), (3, texts[3]), (None, "no id")])
    docs = corpus.with_conflicting_columns(docs)

    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), groups[doc_id])
        for doc_id in [*texts, 3]
    ]
    assert_rows(simhash.find_near_duplicate_groups(docs), expected)
    assert groups[2] == 0 and groups[8] == 4

    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    rows = corpus.records(deduplicated_df)
    assert sorted(row["doc_id"] for row in rows) == sorted(set(groups.values()))
    corpus.assert_input_columns_preserved(rows[0])


def test_duplicate_id_does_not_link_or_drop_unrelated_texts(spark):
    original, near_duplicate = (
        corpus.generate_text("long", size, vocabulary=10**9) for size in (4000, 3980)
    )
    assert (
        0
        < (
            reference_fingerprint(original) ^ reference_fingerprint(near_duplicate)
        ).bit_count()
        <= 4
    )
    unrelated_a = corpus.generate_text(1, 200)
    unrelated_b = corpus.generate_text(2, 200)
    docs = corpus.documents(
        spark,
        [
            (1, original),
            (2, near_duplicate),
            (2, unrelated_a),
            (2, unrelated_b),
            (3, unrelated_a),
        ],
    )

    groups_df = simhash.find_near_duplicate_groups(docs).drop("fingerprint")
    assert_rows(groups_df, [(1, 1), (2, 1), (2, 2), (2, 2), (3, 2)])
    assert_rows(
        simhash.drop_near_duplicates(docs),
        [(1, original), (2, unrelated_a), (2, unrelated_b)],
    )


def test_deduplicates_rows_deterministically_before_shuffle(spark):
    docs = spark.range(0, 3000, 1, 3).selectExpr(
        "id % 2 AS doc_id",
        "concat('text ', id % 2) AS text",
        "map('n', 9999 - id) AS extra",
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert "row_number(), 1, Partial" in physical_plan(deduplicated_df)
    assert_rows(deduplicated_df.select("doc_id", "extra.n"), [(0, 7001), (1, 7000)])
