"""Test phrase counts and collocations against brute-force reference implementations."""

import re
from collections import Counter

import duckdb
import numpy as np
import pytest

from orgdata.llm import collocations, phrase_tree, queries, queries_sql
from orgdata.llm.collocations import top_collocations, find_collocations
from orgdata.llm.phrase_tree import count_phrases
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_result, make_df

LANGUAGES = ["en", None, "und", "", "a b\n:æ"]
ROWS = [
    *[(lang, text) for lang in LANGUAGES for text in EDGE_CASE_TEXTS],
    *[
        (LANGUAGES[n % 3], generate_text(n, 150, 12).replace("w7 ", ", ").title())
        for n in range(40)
    ],
    *[("en", "New York City; new\tyork\x0bcity, new  york!")] * 12,
    ("en", "ha " * 9000),
]


def texts(spark, rows):
    return make_df(spark, "lang string, text string", rows).repartition(3)


def reference_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows, max_words, min_count, limit):
    counts = reference_counts(rows, max_words)
    candidates = [
        key for key, count in counts.items() if len(key[1]) > 1 and count >= min_count
    ]
    scored_by_lang = {}
    for lang, words in candidates:
        freq, phrase = counts[lang, words], " ".join(words)
        superphrase_counts = [
            counts[lang, other_words]
            for other_lang, other_words in candidates
            if other_lang == lang
            and other_words != words
            and f" {phrase} " in f" {' '.join(other_words)} "
        ]
        if all(100 * count < 50 * freq for count in superphrase_counts):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, _, *split_counts = min(
                (10**6 * freq * freq // (x * y), k, x, y) for k, x, y in splits
            )
            scored_by_lang.setdefault(lang, []).append(
                (phrase, freq, *split_counts, counts[lang, ()], score)
            )
    return [
        (lang, rank, *row)
        for lang, scored_rows in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored_rows, key=lambda r: (-r[5], -r[1], r[0].encode())), 1
        )
        if rank <= limit
    ]


@pytest.mark.parametrize(
    ("max_words", "min_count", "memory_budget"),
    [(3, 1, 2**28), (3, 4, 40_000), (5, 2, 200_000)],
)
def test_phrase_counts_match_brute_force(spark, max_words, min_count, memory_budget):
    docs_df = with_conflicting_columns(texts(spark, ROWS))
    counts_df = count_phrases(
        docs_df, max_words=max_words, min_count=min_count, memory_budget=memory_budget
    )
    expected = [
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(ROWS, max_words).items()
        if count >= min_count or not words
    ]
    assert_rows(counts_df, expected)


def test_range_partitions_stay_within_budget_under_phrase_skew(spark):
    docs_df = texts(spark, [row for row in ROWS if row[0] == "en"])
    target_size = 100
    range_bounds = phrase_tree._compute_range_bounds(docs_df, 3, target_size)
    (batch,) = docs_df.toArrow().combine_chunks().to_batches()
    keys = phrase_tree._Suffixes.of_texts(batch, 3).keys()

    distinct_bounds, partition_counts = np.unique(range_bounds, return_counts=True)
    suffix_counts = np.bincount(
        np.searchsorted(distinct_bounds, keys, side="right") - 1
    )
    assert (
        partition_counts.max() >= 80
        and (suffix_counts / partition_counts).max() < 2 * target_size
    )


@pytest.mark.parametrize(
    ("max_words", "min_count", "limit"), [(3, 10, 2000), (4, 3, 25)]
)
def test_collocations_match_brute_force(spark, max_words, min_count, limit):
    scored_df = find_collocations(
        texts(spark, ROWS), max_words=max_words, min_count=min_count
    )
    expected = reference_collocations(ROWS, max_words, min_count, limit)
    assert_rows(top_collocations(scored_df, limit), expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark, monkeypatch):
    freq = 10**13
    counts = {"": 9 * freq, "x": 3 * freq, "y": 4 * freq, "z": 3 * freq + 1}
    counts |= {"x y": 2 * freq + 1, "y z": 2 * freq + 1, "x y z": freq}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    counts_df = make_df(
        spark, "lang string, phrase string, n_words int, count long", rows
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_, **__: counts_df)

    actual_df = find_collocations(counts_df).where("phrase = 'x y z'")
    assert_rows(
        actual_df, [("en", "x y z", freq, 3 * freq, 2 * freq + 1, 9 * freq, 166_666)]
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert top_collocations(find_collocations(texts(spark, rows)), 5).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.PHRASE_COLLOCATIONS).to_arrow_table()
    actual_df = queries.phrase_collocations(spark, corpus_dir)
    assert {
        dtype for name, dtype in actual_df.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert expected.num_rows > 500
    assert_same_result(actual_df, expected)
