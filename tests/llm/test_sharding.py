"""Tests for sharding: group co-location, load balancing and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import cycle

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, length, octet_length, spark_partition_id

from orgdata.llm import queries
from orgdata.llm.sharding import assign_shards, schedule_shards, write_shards
from tests.llm import corpus


def validated_shard_loads(rows):
    slots = defaultdict(list)
    loads = Counter()
    shard_by_text = {}
    for row in rows:
        assert shard_by_text.setdefault(row["text"] or "", row["shard"]) == row["shard"]
        slots[row["shard"]].append(row["slot"])
        loads[row["shard"]] += row["size"]
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sorted(loads.values())


def assign_shards_by_text(docs, num_shards):
    return assign_shards(docs, num_shards, group=col("text"), size=octet_length("text"))


def run_shard_schedule(group_sizes, num_shards):
    """Return (group, shard) pairs in schedule order, given a mapping of group to size."""
    assignments = []
    for entry in schedule_shards(
        sorted(Counter(group_sizes.values()).items(), reverse=True), num_shards
    ):
        same_size_groups = sorted(
            group for group, size in group_sizes.items() if size == entry["size"]
        )
        assignments += zip(
            same_size_groups[entry["first_rank"] : entry["end_rank"]],
            cycle(entry["ring"]),
        )
    return assignments


def reference_shard_schedule(group_sizes, num_shards):
    loads, assignments = [0] * num_shards, []
    for group in sorted(group_sizes, key=lambda group: (-group_sizes[group], group)):
        least_loaded_shard = loads.index(min(loads))
        loads[least_loaded_shard] += group_sizes[group]
        assignments.append((group, least_loaded_shard))
    return assignments


def test_assigns_largest_group_first_to_least_loaded_shard():
    group_sizes = dict(zip("abcde", [3, 5, 3, 4, 3]))
    assert run_shard_schedule(group_sizes, 2) == list(zip("bdace", [0, 1, 1, 0, 1]))


def test_schedule_matches_sequential_greedy_assignment():
    rng = random.Random(0)
    for _ in range(500):
        choices = rng.sample([0, 1, 2, 3, 4, 6, 7, 20, 21, 100, 10**12], 5)
        group_sizes = dict(
            enumerate(rng.choices(choices, [1, 2, 5, 20, 50], k=rng.randrange(200)))
        )
        num_shards = rng.randint(1, 12)
        assert run_shard_schedule(group_sizes, num_shards) == reference_shard_schedule(
            group_sizes, num_shards
        )


def test_large_groups_among_many_small_groups_do_not_skew_shards(spark):
    # Each large group accounts for just under 1/512 of the total bytes.
    docs = spark.range(1_000_100).selectExpr("id AS doc_id")
    size = expr("if(doc_id < 100, 6000000, 3000)")
    sharded_df = assign_shards(docs, 8, group=expr("string(doc_id)"), size=size)
    loads = [load for _, load in sharded_df.groupBy("shard").sum("size").collect()]
    assert len(loads) == 8 and sum(loads) == 3_600_000_000
    assert max(loads) - min(loads) <= 3000


def test_query_balances_bytes_across_shards(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in corpus.read_sample_table(corpus_dir, "documents")
    }
    rows = corpus.records(queries.balanced_shards(spark, corpus_dir))
    assert sorted(
        (r["doc_id"], r["size"], r["text_crc32"], r["law"]) for r in rows
    ) == sorted(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    )
    loads = validated_shard_loads(
        [row | {"text": texts[row["doc_id"]]} for row in rows]
    )
    assert len(loads) == 8 and loads[-1] < 1.001 * loads[0]


def test_hot_group_leaves_remaining_shards_balanced(spark, many_partitions):
    texts = ["hot " * 50] * 2000 + ["warm " * 50] * 300 + ["mild " * 50] * 100
    texts += [corpus.generate_text(seed, 1 + seed % 90) for seed in range(3600)]
    docs = corpus.documents(spark, enumerate(texts))
    rows = corpus.records(assign_shards_by_text(docs, 8))
    *other_loads, hot_load = validated_shard_loads(rows)
    assert (
        hot_load == 2000 * 200
        and len(other_loads) == 7
        and other_loads[-1] < 1.005 * other_loads[0]
    )

    group_sizes, shard_by_group = Counter(), {}
    for row in rows:
        group = sha256(row["text"].encode()).digest()
        group_sizes[group] += row["size"]
        shard_by_group[group] = row["shard"]
    assert shard_by_group == dict(reference_shard_schedule(group_sizes, 8))


def test_slot_assignment_spreads_heavily_duplicated_rows_across_tasks(
    spark, many_partitions
):
    input_rows = [(None, "same")] * 3000 + [
        (seed, corpus.generate_text(seed, 9)) for seed in range(100)
    ]
    sharded_df = assign_shards_by_text(corpus.documents(spark, input_rows), 2)
    rows = corpus.records(sharded_df.withColumn("task", spark_partition_id()))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    validated_shard_loads(rows)
    assert max(Counter(row["task"] for row in rows).values()) < 2000


def test_manifest_matches_full_row_assignments(spark):
    docs = corpus.documents(spark, enumerate([*corpus.EDGE_CASE_TEXTS, "one", "one"]))
    manifest_columns = ["doc_id", length("text").alias("group")]
    manifest_df = assign_shards(
        docs, 3, group=col("text"), size=octet_length("text"), columns=manifest_columns
    )
    expected_df = assign_shards_by_text(docs, 3).select(
        *manifest_columns, "size", "shard", "slot"
    )
    assert manifest_df.columns == expected_df.columns
    assert sorted(manifest_df.collect()) == sorted(expected_df.collect())


def test_edge_case_rows_are_written_in_slot_order(spark, tmp_path):
    input_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (3, "one"),
        (3, "other"),
        (None, "a"),
        (None, "b"),
    ]
    sharded_df = assign_shards_by_text(
        corpus.with_conflicting_columns(corpus.documents(spark, input_rows)), 3
    )
    rows = corpus.records(sharded_df)
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    validated_shard_loads(rows)
    corpus.assert_input_columns_preserved(rows[0], replaced=["size", "slot"])

    write_shards(sharded_df, f"{tmp_path}/out", file_rows=4)
    for shard, count in Counter(row["shard"] for row in rows).items():
        files = sorted(tmp_path.glob(f"out/shard={shard}/part=*/*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(count))
