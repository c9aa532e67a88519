"""Tests for prefix-free parsing against a naive suffix sort, and deduplication against brute force."""

import random
import re
from functools import partial
from hashlib import sha256
from itertools import groupby, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orgdata.llm import queries, suffix_dedup
from orgdata.llm.batches import flatten_bytes
from orgdata.llm.parcels import deliver, for_each_number
from orgdata.llm.prefix_free import PrefixFreeParser
from orgdata.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows

FRAGMENTS = [
    b"\0",
    b"a",
    b"ab",
    b"\xff",
    b"a" * 30,
    b"the quick brown fox jumps over a lazy dog ",
]
REPETITIVE_DOCS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map(b"".join), max_size=6
)
DEPTHS = st.sampled_from([3, 4, 7, 12, 50])
COLUMNS = ["doc_id", "n_bytes", "n_removed", "removed_spans", "kept"]


def reference_removals(rows, length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_substring.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_substring[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        retained_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        )
        yield doc_id, len(data), len(data) - len(retained_bytes), spans, retained_bytes


@settings(deadline=None, database=None)
@given(REPETITIVE_DOCS, DEPTHS)
def test_parser_sorts_suffixes_lexicographically(texts, depth):
    result = PrefixFreeParser(depth).sort_suffixes(pa.array(texts, pa.binary()))

    sorted_suffixes = [
        texts[result.owners[i]][result.offsets[i] :] for i in result.order
    ]
    assert sorted_suffixes == sorted(
        t[i:] for t in texts for i in range(len(t) - depth + 1)
    )
    run_sizes = [
        len(list(run))
        for _, run in groupby(suffix[:depth] for suffix in sorted_suffixes)
    ]
    assert result.run_sizes.tolist() == run_sizes


@settings(deadline=None, database=None)
@given(REPETITIVE_DOCS, DEPTHS)
def test_phrase_suffixes_are_prefix_free_and_bounded_by_depth(texts, depth):
    parser, (data, boundaries) = PrefixFreeParser(depth), flatten_bytes(
        pa.array(texts, pa.binary())
    )
    phrases = parser.parse(data, boundaries)
    suffixes = {
        data[start + offset : start + stride + parser.trigger_bytes].tobytes()
        for start, stride, count in zip(
            phrases.starts, phrases.strides, phrases.suffixes
        )
        for offset in range(count)
    }
    assert all(len(suffix) <= depth for suffix in suffixes)
    assert not any(
        next_suffix.startswith(suffix)
        for suffix, next_suffix in pairwise(sorted(suffixes))
    )


@pytest.mark.parametrize(("length", "part_phrases"), [(50, 65_536), (50, 40), (9, 500)])
def test_removal_matches_brute_force(spark, length, part_phrases):
    rng = random.Random(length)
    source = generate_text(0, 900).replace("w1 ", "æø😀 ")

    def join_random_excerpts(seed):
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(5))]
        return generate_text(seed, 5).join(
            source[start : start + rng.randrange(20, 160)] for start in starts
        )

    rows = [
        (rng.randrange(-50, 150), join_random_excerpts(seed)) for seed in range(1, 90)
    ]
    rows += [(200 + n, "-=" * (20 + 7 * n)) for n in range(5)]
    docs = documents(spark, rows)
    result_df = remove_repeated_strings(docs, length=length, part_phrases=part_phrases)
    assert_rows(result_df.select(*COLUMNS), reference_removals(rows, length))


def test_removes_only_full_length_matches_with_a_single_earlier_document(spark):
    text = "".join(chr(ord("0") + n) for n in range(70))
    rows = [
        (1, text[:25]),
        (2, text[25:]),
        (3, text),
        (4, f"({text[:49]})"),
        (5, f" {text[:50]} "),
    ]
    result_df = remove_repeated_strings(documents(spark, rows, partitions=1))
    assert_rows(
        result_df.where("n_removed > 0").select(*COLUMNS),
        [(5, 52, 50, ((1, 51),), b"  ")],
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, long_text),
        (30, long_text),
        (30, long_text),
    ]
    rows += [
        (31, long_text[1000:]),
        (31, long_text[1000:]),
        (31, "own text " * 20),
        (None, None),
    ]
    result_df = remove_repeated_strings(
        with_conflicting_columns(documents(spark, rows))
    )
    assert_rows(result_df.select(*COLUMNS), reference_removals(rows, 50))
    assert_input_columns_preserved(result_df.first())
    assert remove_repeated_strings(documents(spark, [])).isEmpty()


def test_shared_boilerplate_does_not_skew_partitions(spark, monkeypatch):
    partition_sizes = []

    def record_partition_sizes(rows, key, function, schema):
        partition_sizes.extend(
            count for _, count in rows.groupBy(key).count().collect()
        )
        return for_each_number(rows, key, function, schema)

    monkeypatch.setattr(suffix_dedup, "for_each_number", record_partition_sizes)
    footer = "A made-up footer that every single page ends in."
    rows = [
        (n, f"{generate_text(n, 2)} {footer} {generate_text(-n, 2)}")
        for n in range(1500)
    ]
    result_df = remove_repeated_strings(documents(spark, rows), part_phrases=200)
    assert_rows(result_df.select(*COLUMNS), reference_removals(rows, 50))
    assert max(partition_sizes) < 600


def test_multi_stage_shuffle_preserves_all_occurrences(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_TEXT_BYTES_PER_SCREEN", 1000)
    monkeypatch.setattr(suffix_dedup, "deliver", partial(deliver, fan_out=3))
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {generate_text(n % 7, 20)} {generate_text(n % 30, 20)}",
        )
        for n in range(90)
    ]
    rows += [(100, "ab" * 2000), (101, "ab" * 30)]
    result_df = remove_repeated_strings(documents(spark, rows, partitions=8))
    assert_rows(result_df.select(*COLUMNS), reference_removals(rows, 50))


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_sample_table(data_dir, "documents")
    ]
    expected = [
        (*id_and_sizes, len(spans), sha256(retained_bytes).hexdigest())
        for *id_and_sizes, spans, retained_bytes in reference_removals(rows, 50)
    ]
    assert any(row[2] for row in expected)
    assert_rows(queries.repeated_strings(spark, data_dir), expected)
