"""Tests for the corpus pipeline stages and for every corpus query on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from orgdata.llm import queries
from orgdata.storage.scratch import materialize
from tests.llm import corpus
from tests.llm.test_packing import reference_token_ids, validated_sequence_lengths
from tests.support import assert_rows, make_df


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    def make_clean_text(seed, length=300):
        return corpus.generate_text(seed, length, vocabulary=10**9)

    # Include low-quality text, a null text, exact and near duplicates, and a shared passage.
    texts = {i: make_clean_text(i) for i in range(40)}
    texts |= {100 + i: make_clean_text(-i - 1).replace(" ", "### ") for i in range(20)}
    texts |= {
        200: None,
        201: texts[0],
        202: make_clean_text("long", 5000),
        203: make_clean_text("long", 4999),
    }
    texts[204] = f"{make_clean_text('new', 80)} {make_clean_text(1, 60)}"
    sources = {doc_id: "ab"[doc_id % 2] for doc_id in texts}
    input_rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": sources[doc_id]}
        | {"n_chars": -1 if doc_id == 1 else len(text or "")}
        for doc_id, text in texts.items()
    ]
    labelled_ids = [*range(0, 40, 2), *range(100, 120, 2)]
    labels = pa.table(
        {
            "doc_id": labelled_ids,
            "quality": [int(doc_id < 100) for doc_id in labelled_ids],
        }
    )
    pq.write_table(labels, tmp_path / "labels.parquet")

    table_with_duplicate = pa.Table.from_pylist(input_rows + input_rows[:1])
    docs = corpus.with_conflicting_columns(spark.createDataFrame(table_with_duplicate))
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(corpus.records(docs))
    filtered, deduplicated, trimmed, mixed, chunks = results

    assert {doc["doc_id"] for doc in filtered} == {*range(40), 201, 202, 203, 204}
    assert sorted(doc["doc_id"] for doc in deduplicated) == [*range(40), 202, 204]
    expected = {doc["doc_id"]: doc["text"] for doc in deduplicated} | {
        204: make_clean_text("new", 80) + " "
    }
    assert {doc["doc_id"]: doc["text"] for doc in trimmed} == expected
    assert all(
        d["n_chars"] == (-1 if d["doc_id"] == 1 else len(d["text"]))
        for d in trimmed + mixed
    )
    assert all(doc["text"] in expected[doc["doc_id"]] for doc in mixed)

    total_words = sum(len(text.split()) for text in expected.values())
    for source, share in (("a", 1 / 3), ("b", 2 / 3)):
        word_count = sum(
            len(doc["text"].split()) for doc in mixed if doc["source"] == source
        )
        assert abs(word_count - share * total_words) <= 0.5
    total_tokens = sum(len(reference_token_ids(doc["text"])) + 1 for doc in mixed)
    assert validated_sequence_lengths(chunks, 2048).total() == total_tokens


def test_downstream_stages_handle_edge_case_rows_without_adding_columns(
    spark, tmp_path
):
    rows = [
        (1, None, None),
        (2, "", None),
        *[(3, "a\nb ", None)] * 2,
        (None, "no id", None),
    ]
    docs = make_df(spark, "doc_id long, text string, source string", rows)
    with ThreadPoolExecutor(4) as pool:
        deduplicated, trimmed, mixed, chunks = pool.map(
            lambda stage: stage[1](spark, docs, str(tmp_path)).toArrow(),
            corpus_pipeline.STAGES[1:],
        )
    assert_rows(deduplicated, [rows[0], rows[2]])
    assert_rows(trimmed, rows)
    assert_rows(mixed, rows[2:])
    lengths = [(doc_id, len(reference_token_ids(text)) + 1) for doc_id, text, _ in rows]
    assert_rows(chunks.select(["doc_id", "length"]), lengths)


def test_empty_tables_produce_empty_results(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages", "conversations"):
        empty_table = pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    jobs = [
        corpus_pipeline.run,
        queries.simhash_groups,
        queries.nearest_neighbours,
        queries.balanced_shards,
        queries.language_model_scores,
        queries.repeated_passages,
        queries.packed_sequences,
        queries.url_verdicts,
        queries.source_mixture,
        queries.quality_verdicts,
        queries.phrase_collocations,
        queries.repeated_strings,
        queries.token_alignment,
        lambda *args: queries.chat_digests(queries.read_table(*args, "conversations")),
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
