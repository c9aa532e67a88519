"""Test source mixing: per-source targets, the maximum number of passes, and the output texts."""

import math
import struct
from collections import Counter
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql.functions import col, lit, sequence, transform

from orgdata.llm import queries
from orgdata.llm.mixing import cyclic_weights, mix_sources, permute
from tests.llm import corpus
from tests.support import to_multiset, make_df, physical_plan

SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        words_per_weight = (sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: weight * words_per_weight
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_meets_targets(usage, docs):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(corpus.split_words(text))
    targets = reference_targets(sizes)
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in usage
    ) == Counter(
        (doc_id, len(corpus.split_words(text)), source) for doc_id, text, source in docs
    )
    for row in usage:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] <= 3 * row["size"]
        sampled_counts[row["source"]] += row["taken"]
    assert all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 + 1e-6 for source in sizes
    )


def test_query_meets_targets_regardless_of_partitioning(spark, corpus_dir, set_conf):
    sample_rows = corpus.read_sample_table(corpus_dir, "documents")
    usage = queries.source_mixture(spark, corpus_dir).toArrow()
    docs = [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample_rows]
    assert_meets_targets(usage.to_pylist(), docs)
    set_conf({"spark.sql.shuffle.partitions": "37"})
    assert to_multiset(queries.source_mixture(spark, corpus_dir)) == to_multiset(usage)


def test_permutations_are_key_dependent_bijections(spark):
    cases_df = make_df(
        spark, "size long, key int", [(n, k) for n in (1, 2, 7, 1000) for k in (0, 1)]
    )
    size, key = col("size"), col("key")
    permutation_col = transform(
        sequence(lit(0), size - 1), lambda index: permute(index, size, key)
    )
    permutations = {
        (n, k): positions
        for n, k, positions in cases_df.select("*", permutation_col).collect()
    }
    assert all(
        sorted(positions) == list(range(n))
        for (n, _), positions in permutations.items()
    )
    assert (
        sum(
            a == b
            for a, b in zip(permutations[1000, 0], permutations[1000, 1], strict=True)
        )
        < 10
    )
    assert 30 < sum(position < 500 for position in permutations[1000, 0][:100]) < 70


def test_blocks_and_documents_contain_sampled_words(spark):
    # Each word encodes its document ID and position.
    docs = [
        (
            doc_id,
            "\n".join(
                f"{doc_id}.{position}" for position in range(5 + doc_id * 7 % 90)
            ),
            source,
        )
        for doc_id, source in enumerate(["big"] * 150 + ["mid"] * 50 + ["tiny"] * 3)
    ]
    docs_df = make_df(spark, SCHEMA, docs).repartition(3)
    mix = mix_sources(
        docs_df, cyclic_weights(docs_df, [1, 2, 3]), block_words=8, shard_blocks=300
    )
    result_dfs = [mix.usage(), mix.blocks(), mix.documents()]
    usage, blocks, mixed_docs = map(corpus.records, result_dfs)
    assert not any(
        operator in physical_plan(df)
        for df in result_dfs
        for operator in ("Python", "InArrow")
    )
    assert_meets_targets(usage, docs)

    word_counts = Counter(word for block in blocks for word in block["text"].split())
    assert word_counts == Counter(
        word for doc in mixed_docs for word in doc["text"].split()
    )
    sampled_counts = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert sampled_counts == Counter({row["doc_id"]: row["taken"] for row in usage})
    source_repeats = {
        (docs[int(word.split(".")[0])][2], count) for word, count in word_counts.items()
    }
    assert source_repeats == {("big", 1), ("mid", 2), ("mid", 3), ("tiny", 3)}
    assert [doc["text"] for doc in mixed_docs if doc["doc_id"] == 202] == [
        docs[202][1]
    ] * 3

    assert all(
        f"\n{doc['text']}\n" in f"\n{docs[doc['doc_id']][1]}\n" for doc in mixed_docs
    )
    single_pass_words = [
        word.split(".") for word in word_counts if int(word.split(".")[0]) < 150
    ]
    num_spans = sum(
        f"{doc_id}.{int(position) - 1}" not in word_counts
        for doc_id, position in single_pass_words
    )
    assert sum(doc["source"] == "big" for doc in mixed_docs) == num_spans > 150

    # Only the last block of each pass (five full, two partial) may be short.
    assert sum(len(block["text"].split()) != 8 for block in blocks) <= 7
    assert sorted(b["shard"] * 300 + b["slot"] for b in blocks) == list(
        range(len(blocks))
    )
    big_source_counts = Counter(
        block["shard"] for block in blocks if block["source"] == "big"
    )
    assert all(
        65 < big_source_counts[shard] < 125 for shard in range(len(blocks) // 300)
    )


def test_handles_edge_case_rows(spark):
    sources = ["a", None, "", "é", "Z", "😀", "\uffff", "a"]
    docs = [(n, text, sources[n]) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)]
    docs += [
        (20, corpus.generate_text(1, 60_000), None),
        (None, corpus.generate_text(2, 300), "Z"),
    ]
    docs += [(21, corpus.generate_text(3, 200), "a")] * 2
    docs_df = corpus.with_conflicting_columns(make_df(spark, SCHEMA, docs))
    mix = mix_sources(docs_df, cyclic_weights(docs_df, [1, 2, 3]))
    usage = corpus.records(mix.usage())
    mixed_docs = corpus.records(mix.documents())

    assert_meets_targets(usage, docs)
    assert sum(len(corpus.split_words(doc["text"])) for doc in mixed_docs) == sum(
        r["taken"] for r in usage
    )
    assert all(
        any(doc["text"] in (text or "") for _, text, _ in docs) for doc in mixed_docs
    )
    assert sum(doc["doc_id"] == 21 for doc in mixed_docs) == 6
    assert list(mixed_docs[0]) == docs_df.columns
    corpus.assert_input_columns_preserved(mixed_docs[0])


def test_unweighted_sources_are_not_sampled_and_budget_is_capped_by_max_passes(spark):
    docs_df = make_df(
        spark, SCHEMA, [(n, "w " * 100, source) for n, source in enumerate("abc")]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 1.0), ("b", 0.0), ("x", 5.0)]
    )
    usage_df = mix_sources(docs_df, weights_df, budget=10, max_passes=2).usage()
    assert to_multiset(usage_df, "source", "taken") == Counter(
        [("a", 200), ("b", 0), ("c", 0)]
    )


def test_many_sources_smaller_than_one_block_meet_targets(spark, many_partitions):
    docs = [(n, "w " * (1 + n % 60), f"site{n}") for n in range(1000)]
    docs_df = make_df(spark, SCHEMA, docs)
    usage_df = mix_sources(docs_df, cyclic_weights(docs_df, [1, 2, 3])).usage()
    assert_meets_targets(corpus.records(usage_df), docs)


def test_fractional_weights_give_same_allocation_regardless_of_partitioning(
    spark, set_conf
):
    docs_df = make_df(
        spark, SCHEMA, [(n, "w " * (n % 40), f"site{n}") for n in range(500)]
    )
    weight_rows = [(f"site{n}", 1e-30 * (n % 17) / 7) for n in range(500)]
    weights_df = make_df(spark, "source string, weight double", weight_rows)
    single_partition_df = mix_sources(docs_df, weights_df).sources
    set_conf(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert to_multiset(mix_sources(docs_df, weights_df).sources) == to_multiset(
        single_partition_df
    )

    sources = sorted(
        corpus.records(single_partition_df), key=lambda source: source["source_number"]
    )
    assert [source["source_number"] for source in sources] == list(range(1, 501))
    assert sum(source["target"] for source in sources) == pytest.approx(
        sum(source["source_size"] for source in sources)
    )
    quota_offsets = accumulate((source["quota"] for source in sources[:-1]), initial=0)
    assert [source["first_ticket"] for source in sources] == list(quota_offsets)


def reference_xxhash64(type_codes, *values):
    """Return Spark's xxhash64 of int ('i') and long ('Q') values as an unsigned integer."""
    digest = 42
    for type_code, value in zip(type_codes, values, strict=True):
        digest = xxhash.xxh64_intdigest(struct.pack(f"<{type_code}", value), digest)
    return digest


def reference_permutation(size, key_type, key):
    positions = list(range(size))
    for round_number in range(1, math.ceil(math.log2(size)) + 9):
        pivot = reference_xxhash64(f"{key_type}i", key, round_number) >> 1
        for index, position in enumerate(positions):
            partner = (pivot - position) % size
            if (
                reference_xxhash64(
                    f"{key_type}iQ", key, round_number, max(position, partner)
                )
                >> 63
            ):
                positions[index] = partner
    return positions


def test_shard_contents_match_sequential_sampling(spark):
    words_by_source = {
        "a": [f"a{n}" for n in range(203)],
        "b": [f"b{n}" for n in range(97)],
    }
    docs_df = make_df(
        spark,
        SCHEMA,
        [(0, " ".join(words), source) for source, words in words_by_source.items()],
    )
    mix = mix_sources(
        docs_df, cyclic_weights(docs_df, [1, 2]), block_words=8, shard_blocks=10
    )

    blocks_by_source = {}
    for source_number, source, remaining in [(1, "b", 200), (2, "a", 100)]:
        words, blocks_by_source[source] = words_by_source[source], []
        for epoch in range(3):
            key = reference_xxhash64("iiQ", 0, source_number, epoch)
            for block in [
                *reference_permutation(len(words) // 8, "Q", key),
                len(words) // 8,
            ]:
                if sampled_words := words[8 * block :][: min(8, remaining)]:
                    blocks_by_source[source].append(" ".join(sampled_words))
                    remaining -= len(sampled_words)
    block_sources = [
        source for source, blocks in blocks_by_source.items() for _ in blocks
    ]
    slots = enumerate(reference_permutation(len(block_sources), "i", 0))
    expected = [
        (slot // 10, blocks_by_source[block_sources[index]].pop(0))
        for slot, index in slots
    ]
    assert to_multiset(mix.blocks(), "shard", "text") == Counter(expected)
