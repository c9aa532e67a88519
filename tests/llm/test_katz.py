"""Test the Katz backoff model against a dict-based reference and check its normalisation."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from orgdata.llm import queries
from orgdata.llm.batches import EncodedWords
from orgdata.llm.katz import (
    END,
    START,
    KatzModel,
    good_turing_discounts,
    train_katz_model,
)
from orgdata.llm.ngram_tables import Ngrams, ShuffleRoute, unpack_packets
from tests.llm import corpus


def extract_ngrams(text, length):
    tokens = (
        [START] * (length - 1) + corpus.split_words(corpus.lower_ascii(text)) + [END]
    )
    return [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]


def reference_model(texts, order):
    """Train an in-memory Katz model and return a function computing P(word | context)."""
    counts_by_context = defaultdict(dict)
    discounts = {}
    for length in range(1, order + 1):
        counts = Counter(
            ngram for text in texts for ngram in extract_ngrams(text, length)
        )
        discounts[length] = good_turing_discounts(
            np.bincount([*counts.values()], minlength=8), 5
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def compute_distribution(context):
        counts = counts_by_context[context]
        factors = discounts[len(context) + 1]
        discounted_counts = {
            word: n * factors[min(n, len(factors) - 1)] for word, n in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        leftover_mass = 1 - sum(discounted_counts.values()) / total
        if context:
            backoff_weight = leftover_mass / (
                1 - sum(probability(context[1:], word) for word in discounted_counts)
            )
        else:
            backoff_weight = leftover_mass / (
                math.floor(leftover_mass * total / factors[1] + 1e-6) + 1
            )
        return {
            word: count / total for word, count in discounted_counts.items()
        }, backoff_weight

    def probability(context, word):
        seen_probs, backoff_weight = compute_distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            probability(context[1:], word) if context else 1
        )

    return probability


def reference_score(probability, text, order):
    return sum(
        math.log10(probability(ngram[:-1], ngram[-1]))
        for ngram in extract_ngrams(text, order)
    )


def test_discounted_mass_equals_singleton_count():
    counts_of_counts = np.array([0, 1000, 300, 150, 90, 60, 42, 500])
    factors = np.array(good_turing_discounts(counts_of_counts, 5))
    assert factors[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252)) and factors[6] == 1
    assert (1 - factors) @ (np.arange(7) * counts_of_counts[:7]) == pytest.approx(1000)
    assert good_turing_discounts(np.array([0, 3, 0, 9, 0, 0, 0, 1]), 5) == [0, 0.5, 1]


def test_query_matches_reference_model(spark, corpus_dir):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in corpus.read_sample_table(corpus_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    counts = Counter(token for text in train_texts for token in extract_ngrams(text, 1))
    total = counts.total()
    probability = reference_model(train_texts, 2)

    rows = corpus.records(queries.language_model_scores(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        token_counts = np.array(
            [counts[token] for token in extract_ngrams(texts[row["doc_id"]], 1)]
        )
        base_score = np.log10(
            (token_counts + 0.1) / (total + 0.1 * (len(counts) + 1))
        ).sum()
        score = reference_score(probability, texts[row["doc_id"]], 2)
        expected = [
            row["doc_id"] in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total,
            base_score,
            score,
        ]
        assert list(row.values())[1:] == pytest.approx(expected, rel=1e-9)
    held_out_rows = [row for row in rows if row["held_out"]]
    assert sum(row["score"] for row in held_out_rows) > sum(
        row["base_score"] for row in held_out_rows
    )


def test_saved_trigram_model_is_normalised_and_scores_edge_case_rows(spark, tmp_path):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *[corpus.generate_text(seed, 150, 400) for seed in range(60)],
    ]
    texts += ["always the same"] * 9
    train_rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, train_rows))
    train_katz_model(docs_df, order=3, block_bytes=20_000).save(f"{tmp_path}/model")
    model = KatzModel.load(spark, f"{tmp_path}/model")
    assert model.summary.partitions > 2

    eval_rows = [
        *train_rows,
        (900, "always the unheard w1"),
        (901, corpus.generate_text("long", 50_000)),
    ]
    probability = reference_model([text for _, text in train_rows], 3)
    rows = model.score(corpus.documents(spark, eval_rows), block_bytes=2_000).collect()
    expected = {
        doc_id: reference_score(probability, text, 3) for doc_id, text in eval_rows
    }
    assert len(rows) == len(eval_rows)
    assert [row.score for row in rows] == pytest.approx(
        [expected[row.doc_id] for row in rows]
    )

    model_tables = {
        name: {tuple(row[0].split(" ")): row[1:] for row in table.rows().collect()}
        for name, table in model.tables.items()
    }
    words = [word for (word,) in model_tables["counts1"]] + [
        "?"
    ] * model.summary.unseen_words
    for context in [
        (START, START),
        ("w1", "w2"),
        ("always", "the"),
        ("?", "w1"),
        ("?", "?"),
    ]:

        def lookup_entries(name, context=context):
            length = int(name[-1])
            is_count = name.startswith("counts")
            keys = [
                (*context, word)[-length : None if is_count else -1] for word in words
            ]
            return np.array(
                [
                    model_tables[name].get(key, (0,) if is_count else (0, 0))
                    for key in keys
                ]
            ).T

        assert model.summary.probability(lookup_entries, 3).sum() == pytest.approx(
            1, abs=1e-12
        )


@pytest.mark.parametrize("partitions", [1, 64, 65, 255, 256, 5_000, 12_000_000])
def test_packets_per_block_are_bounded_by_fan_out(partitions):
    words = EncodedWords.of(pa.array([corpus.generate_text(0, 20_000)]))
    bigrams = Ngrams(words.vocabulary, [words.codes[:-1], words.codes[1:]])
    strides = ShuffleRoute(partitions, fan_out=64).strides
    distinct = bigrams.distinct(slice(None), partitions)
    packets = distinct.parcels(distinct.counts, stride=strides[0], sender=7)
    assert unpack_packets(packets)[1].sum() == len(words.codes) - 1

    for stride in strides[1:]:
        assert len(packets) <= 64
        distinct = Ngrams.parse(unpack_packets(packets[-1:])[0]).distinct(
            slice(None), partitions
        )
        packets = distinct.parcels(distinct.counts, stride=stride, sender=7)
    assert len(packets) <= 64
    assert packets["partition"].to_pylist() == sorted(set(distinct.partitions))


@pytest.mark.parametrize("fan_out, hops", [(3, 2), (2, 3)])
def test_multi_hop_shuffle_preserves_counts_and_scores(
    spark, tmp_path, many_partitions, fan_out, hops
):
    texts = [
        None,
        "",
        "één 日本",
        *[corpus.generate_text(seed, 150, 400) for seed in range(40)],
    ]
    total_bytes = sum(len((text or "").encode()) + 1 for text in texts)
    docs_df = corpus.documents(spark, enumerate(texts))
    train_katz_model(docs_df, block_bytes=total_bytes // 6, fan_out=fan_out).save(
        f"{tmp_path}/model"
    )
    model = KatzModel.load(spark, f"{tmp_path}/model")
    assert len(model.summary.route.strides) == hops

    bigram_counts = Counter(
        " ".join(bigram) for text in texts for bigram in extract_ngrams(text, 2)
    )
    assert sorted(map(tuple, model.tables["counts2"].rows().collect())) == sorted(
        bigram_counts.items()
    )

    eval_texts = [*texts, "never heard w1"]
    probability = reference_model(texts, 2)
    rows = model.score(
        corpus.documents(spark, enumerate(eval_texts)), block_bytes=500
    ).collect()
    expected = [reference_score(probability, text, 2) for text in eval_texts]
    assert [row.score for row in sorted(rows)] == pytest.approx(expected, rel=1e-9)


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = train_katz_model(corpus.documents(spark, []))
    rows = model.score(
        corpus.documents(spark, [(1, "two words"), (2, None)], 2)
    ).collect()
    assert sorted(map(tuple, rows)) == [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)]
