"""Tests for document statistics against a Python reference and boosted trees on held-out rows."""

import re
from collections import Counter

import numpy as np

from orgdata.llm import queries
from orgdata.llm.boosting import fit_trees
from orgdata.llm.quality import score_quality, filter_by_quality, train_quality_model
from tests.llm import corpus
from tests.support import make_df


def reference_statistics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def test_query_statistics_match_reference(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in corpus.read_sample_table(corpus_dir, "documents")
    }
    rows = corpus.records(queries.quality_verdicts(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        assert reference_statistics(texts[row["doc_id"]]).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_model_meets_per_class_recall_on_held_out_documents(spark, data_root):
    docs, labels = (
        queries.read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    model = train_quality_model(
        docs, labels.where("doc_id % 2 = 0"), max_training_rows=1500
    )
    held_out_df = docs.join(labels.where("doc_id % 2 = 1"), "doc_id")
    rows = (
        score_quality(held_out_df, model)
        .select("quality", "kept", "base_failed")
        .collect()
    )
    for label, min_recall in ((1, 0.99), (0, 0.9)):
        class_rows = [
            row for row in rows if row.quality == label and not row.base_failed
        ]
        assert np.mean([row.kept == label for row in class_rows]) >= min_recall


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    labels = (np.sin(9 * features) @ [1, 1, 1] + features @ [3, -3, 0] > 0.5).astype(
        int
    )
    constrained, unconstrained = (
        fit_trees(features, labels, signs) for signs in ([1, -1, 0], [0, 0, 0])
    )
    assert np.mean((unconstrained.probability(features) > 0.5) == labels) > 0.95
    assert np.mean((constrained.probability(features) > 0.5) == labels) > 0.8

    def min_signed_delta(model, feature, sign):
        sweeps = np.repeat(features[:50], 100, axis=0)
        sweeps[:, feature] = np.tile(np.linspace(0, 1, 100), 50)
        return (sign * np.diff(model.probability(sweeps).reshape(50, 100))).min()

    for feature, sign in ((0, 1), (1, -1)):
        assert (
            min_signed_delta(constrained, feature, sign)
            >= -1e-12
            > min_signed_delta(unconstrained, feature, sign)
        )


def test_handles_edge_case_rows(spark):
    valid_text, prefix = (
        " ".join(f"word{i}" for i in range(count)) for count in (50, 30)
    )
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \nb\r\nb\na",
        "a b c " * 400_000,
        valid_text,
    ]
    texts += [prefix + " a b c" * 10, prefix + " a b c" * 10 + " a"]
    input_rows = [*enumerate(texts), (10, valid_text), (None, valid_text)]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, input_rows))
    labels = make_df(
        spark, "doc_id long, quality int", [(10, None), (None, 0), (0, 0), (99, 0)]
    )
    model = train_quality_model(docs, labels)

    rows = corpus.records(score_quality(docs, model))
    assert len(rows) == len(input_rows)
    for row in rows:
        assert reference_statistics(row["text"]).items() <= row.items()
        assert row["kept"] != row["base_failed"]
    corpus.assert_input_columns_preserved(rows[0])
    filtered_rows = corpus.records(filter_by_quality(docs, model))
    assert Counter(row["doc_id"] for row in filtered_rows) == {10: 2, None: 1, 11: 1}


def test_vectorised_scoring_matches_recursive_tree_traversal():
    features = np.random.default_rng(5).integers(0, 9, (300, 3)).astype(float)
    trees = fit_trees(
        features, features[:, 0] + features[:, 2] % 3 > features[:, 1], [1, -1, 0]
    )

    def leaf_value(row, node):
        if trees.left[node] == node:
            return trees.value[node]
        goes_left = row[trees.feature[node]] <= trees.threshold[node]
        return leaf_value(row, trees.left[node] if goes_left else trees.left[node] + 1)

    margins = [
        trees.bias + sum(leaf_value(row, root) for root in trees.roots)
        for row in features
    ]
    assert np.allclose(
        trees.probability(features), 1 / (1 + np.exp(-np.array(margins)))
    )
