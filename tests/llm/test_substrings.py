"""Tests for repeated-passage removal against a brute-force sliding-window reference."""

import random

import duckdb
import pytest

from orgdata.llm import queries, queries_sql
from orgdata.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm import corpus
from tests.support import assert_same_result


def reference_removals(texts, window):
    seen_windows, removals = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = corpus.split_words(text)
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        starts = [
            start for start, passage in enumerate(windows) if passage in seen_windows
        ]
        removals[doc_id] = {
            start + offset for start in starts for offset in range(window)
        }
        seen_windows.update(windows)
    return removals


@pytest.mark.parametrize("period", range(1, 51))
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.REPEATED_PASSAGES).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_result(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("window", "period", "partitions"), [(50, 31, 7), (50, 31, 1), (9, 6, 3)]
)
def test_finds_repeated_passages_at_every_offset(spark, window, period, partitions):
    rng, texts = random.Random(window), []
    for offset in range(2 * period):
        for length in (window - 1, window, window + 17):
            passage = corpus.generate_text(rng.random(), length)
            for prefix_length in (rng.randrange(period), offset):
                context = corpus.generate_text(
                    rng.random(), prefix_length
                ), corpus.generate_text(rng.random(), offset % 3)
                texts.append(f"{context[0]} {passage}\n{context[1]}")
    # Add overlapping excerpts so the first document containing an anchor may lack the full window.
    source_words = corpus.generate_text(0, 5 * window).split()
    for _ in range(40):
        start = rng.randrange(4 * window)
        texts.append(
            " ".join(source_words[start : start + window + rng.randrange(-5, 6)])
        )
    texts += ["ha " * 500, "ha " * window, "ha ho " * 90, "ho ha " * 40]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))

    docs = corpus.documents(spark, texts.items(), partitions)
    rows = corpus.records(remove_repeated_passages(docs, window=window, period=period))
    removals = reference_removals(texts, window)
    assert len(rows) == len(texts)
    for row in rows:
        words, removed = (
            corpus.split_words(texts[row["doc_id"]]),
            removals[row["doc_id"]],
        )
        span_positions = {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["end"])
        }
        assert (span_positions, row["n_removed"], row["n_words"]) == (
            removed,
            len(removed),
            len(words),
        )
        assert corpus.split_words(row["text"]) == [
            w for i, w in enumerate(words) if i not in removed
        ]


def test_handles_edge_case_rows(spark):
    passage = corpus.generate_text(1, 50)
    long_text = corpus.generate_text(2, 200_000)
    unchanged_rows = [
        *enumerate(corpus.EDGE_CASE_TEXTS),
        (None, passage),
        (10, f"{passage} {passage}"),
        (10, f"{passage} {passage}"),
        (10, f"other text {passage}"),
        (11, long_text),
    ]
    rows_to_trim = [
        (12, f" Første\tlinje\n{passage}  sidste\n"),
        (13, long_text + " end"),
        (14, passage),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, unchanged_rows + rows_to_trim)
    )
    rows = corpus.records(remove_repeated_passages(docs))

    expected = [
        *unchanged_rows,
        (12, " Første\tlinje\nsidste\n"),
        (13, "end"),
        (14, ""),
    ]
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(repr, expected)
    )
    corpus.assert_input_columns_preserved(rows[0])
