"""Word segmentation of concatenated names using Viterbi search with a unigram model."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    contains,
    explode,
    left,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    struct,
    unhex,
    when,
)

from orgdata.operators.joins import inner_join, disable_broadcast
from orgdata.storage.scratch import materialize_with_metrics

# Maximum length of the word prefix used as the join key. Words themselves can be any length.
_KEY_LENGTH = 20

# Log-probability penalties for an out-of-vocabulary span: one to start it, and one per character.
_UNKNOWN_WORD = math.log(1e-9)
_UNKNOWN_LETTER = math.log(0.1)


def train_unigram_model(
    texts: DataFrame, extra_words: Iterable[str] = (), extra_probability: float = 1e-4
) -> DataFrame:
    """Estimate the ``log_probability`` of each ``word`` (a lowercased run of A-Z) in ``text``.

    The ``extra_words`` get at least ``extra_probability``, even if they never occur in the corpus.
    """
    tokens = texts.select(
        explode(regexp_extract_all("text", lit("[A-Za-z]+"), 0)).alias("run")
    )
    counts, metrics = materialize_with_metrics(
        tokens.groupBy(lower("run").alias("word")).count(), total=F.sum("count")
    )
    corpus_probs = counts.select(
        "word", (col("count") / (metrics["total"] or 1)).alias("share")
    )
    extra_table = pa.table({"word": pa.array(sorted(set(extra_words)), pa.string())})
    extra_probs = texts.sparkSession.createDataFrame(extra_table).withColumn(
        "share", lit(extra_probability)
    )
    probs_by_word = corpus_probs.unionByName(extra_probs).groupBy("word")
    return probs_by_word.agg(log(F.max("share")).alias("log_probability"))


def segment_names(names: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Split each distinct non-empty ``name`` losslessly into its most likely ``words``.

    The model can be any size: it is joined to each name's substrings, and only the matching words
    are passed to the Viterbi search.
    """
    # Identify names by digest to avoid copying a very long name onto every substring row.
    names = names.select("name").where("name != ''").distinct()
    names = names.withColumn("digest", unhex(md5("name")))
    char_windows = regexp_extract_all(
        "name", lit(f"(?s)(?=(.{{1,{_KEY_LENGTH}}}))."), 1
    )
    substrings = (
        names.select("digest", explode(char_windows).alias("stretch"))
        .withColumn("letters", explode(sequence(lit(1), F.length("stretch"))))
        .select("digest", left("stretch", "letters").alias("key"))
        .distinct()
    )
    keyed_vocab = unigrams.withColumn("key", left("word", lit(_KEY_LENGTH)))
    entry = when(contains("name", "word"), struct("word", "log_probability"))
    candidates = (
        names.join(
            inner_join(disable_broadcast(substrings), keyed_vocab, "key"),
            "digest",
            "left",
        )
        .groupBy("digest", "name")
        .agg(collect_set(entry).alias("known"))
    )

    @arrow_udf("array<string>")
    def segment_batch(names: pa.Array, candidates: pa.Array) -> pa.Array:
        models = (
            dict(entry.values() for entry in vocab or ())
            for vocab in candidates.to_pylist()
        )
        return pa.array(map(viterbi, names.to_pylist(), models), pa.list_(pa.string()))

    return candidates.select("name", segment_batch("name", "known").alias("words"))


def viterbi(name: str, log_probabilities: Mapping[str, float]) -> list[str]:
    """Return the most likely segmentation of a name, breaking ties by the longest final word."""
    best_scores, backpointers = [0.0], [0]
    lengths = sorted(set(map(len, log_probabilities)), reverse=True)
    oov_score, oov_start = -math.inf, 0
    for end in range(1, len(name) + 1):
        if best_scores[-1] + _UNKNOWN_WORD > oov_score:
            oov_score = best_scores[-1] + _UNKNOWN_WORD
            oov_start = end - 1
        oov_score += _UNKNOWN_LETTER
        candidates = [
            (
                best_scores[start] + log_probabilities.get(name[start:end], -math.inf),
                start,
            )
            for start in (end - length for length in lengths if 0 < length <= end)
        ]
        score, start = max([*candidates, (oov_score, oov_start)], key=lambda x: x[0])
        best_scores.append(score)
        backpointers.append(start)

    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]
