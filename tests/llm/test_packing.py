"""Tests for tokenisation and sequence packing: lossless round trips and low padding overhead."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orgdata.llm import queries
from orgdata.llm.packing import assemble_sequences, pack_documents, pack_chunks
from orgdata.llm.packing_plan import iter_full_patterns, plan_sequences, solve_nnls
from orgdata.llm.tokens import Encoder, load_encoder_config, resolve_tokenizer_path
from tests.llm import corpus


@cache
def load_encoders(name=queries.TOKENIZER):
    path = resolve_tokenizer_path(name)
    return Tokenizer.from_file(path), Encoder(**load_encoder_config(path))


def reference_token_ids(text, name=queries.TOKENIZER):
    return load_encoders(name)[0].encode(text or "", add_special_tokens=False).ids


def validated_sequence_lengths(chunks, window):
    """Return sequence lengths, asserting contiguous IDs and offsets and no window overflow."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return sequence_lengths


FRAGMENTS = [
    *" \n\t\x1c\x85\xa0\u1680\u2003\u3000aZ9.,'é日😀",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1))
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = load_encoders(name)[1].encode(pa.array(texts, pa.string()))
    expected = [reference_token_ids(text, name) for text in texts]
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == expected


def test_rank_based_merging_matches_reference_for_all_supported_characters():
    assert load_encoder_config(resolve_tokenizer_path(queries.TOKENIZER))["ranks"]
    texts = [
        "a{0}b {0}{0}1 {0}'s.{0}\n\n{0} ".format(chr(code_point))
        for code_point in range(0x500)
    ]
    ids, offsets = load_encoders()[1].encode(pa.array(texts))
    assert [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])] == list(
        map(reference_token_ids, texts)
    )


def test_full_patterns_enumerate_all_exact_fits_up_to_max_depth():
    lengths = [1, 2, 3, 5, 6, 7, 11, 12]
    combinations = (
        c for n in (1, 2, 3) for c in combinations_with_replacement(lengths[::-1], n)
    )
    assert sorted(iter_full_patterns(12, lengths, 3)) == sorted(
        c for c in combinations if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_solution_is_optimal(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (20, 60)) * 1.0
    target = rng.integers(0, 100, 20) * 1.0
    solution = solve_nnls(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-6
        and np.abs(neg_gradient * solution).max() < 1e-6
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
def test_plan_preserves_length_histogram(counts):
    planned_counts = [0] * (len(counts) + 1)
    for pattern, repeats in plan_sequences(np.array([0, *counts])):
        assert sum(pattern) <= len(counts)
        for length in pattern:
            planned_counts[length] += repeats
    assert planned_counts == [0, *counts]


def test_plan_finds_perfect_packing_where_greedy_fails():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert plan_sequences(histogram) == [((4, 3, 3), 100)]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=60),
    st.integers(1, 16),
)
def test_plan_preserves_histogram_for_any_length_class_count(counts, length_classes):
    planned_counts = np.zeros(len(counts) + 1, np.int64)
    for pattern, repeats in plan_sequences(np.array([0, *counts]), 3, length_classes):
        assert repeats > 0 and 0 < sum(pattern) <= len(counts)
        np.add.at(planned_counts, list(pattern), repeats)
    assert planned_counts.tolist() == [0, *counts]


@pytest.mark.parametrize(
    ("lengths", "filled"),
    [([20] * 1020, [2040] * 10), ([1017] * 20 + [7] * 20, [2048] * 10)],
    ids=["short pieces", "room beside solved pieces"],
)
def test_chunks_are_packed_by_exact_length(spark, lengths, filled):
    docs = corpus.documents(spark, enumerate(" a" * (length - 1) for length in lengths))
    chunks = corpus.records(
        pack_documents(docs, resolve_tokenizer_path(queries.TOKENIZER), end_id=1)
    )
    assert list(validated_sequence_lengths(chunks, 2048).values()) == filled


def test_query_packs_each_token_once_with_low_padding(spark, corpus_dir):
    chunks = corpus.records(queries.packed_sequences(spark, corpus_dir))
    chunks_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        chunks_by_doc[chunk["doc_id"]].append(chunk)
    for doc in corpus.read_sample_table(corpus_dir, "documents"):
        ids = np.array([*reference_token_ids(doc["text"]), 1], "<u4")
        position = 0
        for chunk in chunks_by_doc[doc["doc_id"]]:
            assert (chunk["start"], chunk["doc_tokens"]) == (position, len(ids))
            position += chunk["length"]
            assert chunk["ids_crc32"] == zlib.crc32(ids[chunk["start"] : position])
        assert position == len(ids)
    sequence_lengths = validated_sequence_lengths(chunks, 2048)
    assert sequence_lengths.total() > 0.97 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_text(1, 20_000),
        " a" * 99,
        " a" * 100,
        " a" * 63,
    ]
    input_rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, input_rows))
    path = resolve_tokenizer_path(queries.TOKENIZER)
    packed_df = pack_documents(docs, path, end_id=1, window=100, length_classes=16)
    chunks = corpus.records(packed_df)
    assembled_df = assemble_sequences(packed_df, pad_id=7, window=100)
    sequences = {
        s.sequence_id: np.frombuffer(s.token_ids, "<u4") for s in assembled_df.collect()
    }

    for sequence_id, length in validated_sequence_lengths(chunks, 100).items():
        padding = 0 if length.bit_count() == 1 else 100 - length
        assert sequences[sequence_id][length:].tolist() == [7] * padding
    actual = Counter(
        (chunk["doc_id"], chunk["start"] + i, token)
        for chunk in chunks
        for i, token in enumerate(sequences[chunk["sequence_id"]][chunk["offset"] :])
        if i < chunk["length"]
    )
    assert actual == Counter(
        (doc_id, *indexed_token)
        for doc_id, text in input_rows
        for indexed_token in enumerate([*reference_token_ids(text), 1])
    )


def test_plan_is_within_one_sequence_of_optimal():
    @cache
    def count_min_sequences(remaining, free_space):
        if not remaining:
            return 0
        return min(
            (size > free_space)
            + count_min_sequences(
                remaining[:i] + remaining[i + 1 :],
                (12 if size > free_space else free_space) - size,
            )
            for i, size in enumerate(remaining)
        )

    rng, excess = np.random.default_rng(6), []
    for _ in range(60):
        lengths = np.sort(rng.integers(1, 13, 10))
        plan = plan_sequences(np.bincount(lengths, minlength=13))
        excess.append(
            sum(repeats for _, repeats in plan)
            - count_min_sequences(tuple(lengths.tolist()), 0)
        )
    assert set(excess) <= {0, 1} and sum(excess) <= 6


def test_pack_chunks_needs_no_token_ids_and_preserves_input_columns(spark):
    extra_columns = [f"'mine' AS {name}" for name in ("piece", "row", "rank", "offset")]
    chunks_df = spark.range(1, 16).selectExpr(
        "id AS doc_id", "0 AS start", "id AS length", *extra_columns
    )
    rows = corpus.records(pack_chunks(chunks_df, window=15))
    assert set(validated_sequence_lengths(rows, 15).values()) == {15}
    assert [(row["piece"], row["row"], row["rank"]) for row in rows] == [
        ("mine",) * 3
    ] * 15


@pytest.mark.parametrize("length", ["0", "17", "bigint(NULL)"])
def test_pack_chunks_rejects_invalid_length(spark, length):
    chunks_df = spark.range(1).selectExpr(
        "id AS doc_id", "0 AS start", f"{length} AS length"
    )
    with pytest.raises(Exception, match="from 1 to 16 tokens"):
        pack_chunks(chunks_df, window=16)
