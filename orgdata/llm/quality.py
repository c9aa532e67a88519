"""Quality filtering: two hard rules, then gradient-boosted trees over document statistics.

Scoring takes a single pass over the documents and requires no shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from orgdata.llm.batches import (
    EncodedWords,
    interval_mask,
    lengths_to_parent_indices,
    concat_ranges,
    flatten_bytes,
    sort_rows,
    slice_texts,
)
from orgdata.llm.boosting import BoostedTrees, BoostingOptions, fit_trees
from orgdata.llm.frames import WORD_PATTERN, bounded_sample, unwrap_row, wrap_row

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# The ASCII characters that each character statistic counts.
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
    "n_stops": ".,;:",
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_short_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Model features as (numerator, denominator, monotonic constraint).
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_short_words", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_words", None, 1),
)

_REPEAT_WINDOW = 3
_SHORT_WORD_CHARS = 3
_STATISTICS_SCHEMA = (
    ", ".join(f"{name} long" for name in STATISTICS) + ", base_failed boolean"
)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 20_000,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Train a document quality classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_training_rows`` labelled documents are sampled. Those that fail the hard rules are
    then excluded, since they are rejected regardless of score. Null labels are ignored, and
    conflicting labels resolve to 0. With no training data, the model accepts every document.
    """
    valid_labels_df = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .where("label IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = bounded_sample(
        valid_labels_df, "doc_id", max_training_rows, valid_labels_df.count()
    )

    @arrow_udf(_STATISTICS_SCHEMA)
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return _as_struct(_compute_statistics(texts))

    training_data = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels_df), "doc_id")
        .select("doc_id", "label", statistics_udf("text").alias("measured"))
        .groupBy("doc_id", "label")
        .agg(F.min("measured").alias("measured"))
        .select("doc_id", "label", "measured.*")
        .where("NOT base_failed")
        .toArrow()
        .sort_by("doc_id")
    )
    features = _build_features(
        {name: training_data[name].to_numpy() for name in STATISTICS}
    )
    constraints = [constraint for _, _, constraint in FEATURES]
    return fit_trees(features, training_data["label"].to_numpy(), constraints, options)


def score_quality(
    docs: DataFrame, model: BoostedTrees, *, threshold: float = 0.5
) -> DataFrame:
    """Add the ``STATISTICS``, ``base_failed``, ``quality_score`` and ``kept`` columns.

    A document fails the hard rules if it has fewer than 50 words (including null and empty texts)
    or if over half of its words are in trigrams repeated within it. It is kept if it passes both
    rules and scores at least ``threshold``. Each row is scored on its own text, regardless of id.
    """
    scored_df = docs.select(
        wrap_row(), _evaluate_quality(model, threshold).alias("verdict")
    )
    field_names = scored_df.schema["verdict"].dataType.names
    return unwrap_row(scored_df, **{name: col("verdict")[name] for name in field_names})


def filter_by_quality(
    docs: DataFrame, model: BoostedTrees, *, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, without adding columns."""
    return docs.where(_evaluate_quality(model, threshold)["kept"])


def _evaluate_quality(model: BoostedTrees, threshold: float) -> Column:
    @arrow_udf(f"{_STATISTICS_SCHEMA}, quality_score double, kept boolean")
    def quality_udf(texts: pa.Array) -> pa.Array:
        stats = _compute_statistics(texts)
        score = model.probability(_build_features(stats))
        keep_mask = ~stats["base_failed"] & (score >= threshold)
        return _as_struct(stats | {"quality_score": score, "kept": keep_mask})

    return quality_udf("text")


def _as_struct(columns: dict[str, np.ndarray]) -> pa.StructArray:
    return pa.record_batch(columns).to_struct_array()


def _build_features(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numerator] / np.maximum(stats.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    block_stats = [
        _compute_word_statistics(texts[block_slice])
        | _compute_line_statistics(texts[block_slice])
        for block_slice in slice_texts(texts)
    ]
    stats = {
        name: np.concatenate([block[name] for block in block_stats]).astype(np.int64)
        for name in STATISTICS
    }
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    return stats | {"base_failed": (stats["n_words"] < MIN_WORDS) | is_repetitive}


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute word and character statistics for each text.

    Characters are counted once per distinct word, then summed over its occurrences.
    """
    words = EncodedWords.of(texts)
    text_indices = words.owners
    vocab_bytes, vocab_offsets = flatten_bytes(words.vocabulary)
    vocab_indices = lengths_to_parent_indices(np.diff(vocab_offsets))

    def count_per_word(byte_mask: np.ndarray) -> np.ndarray:
        return np.bincount(vocab_indices[byte_mask], minlength=len(words.vocabulary))[
            words.codes
        ]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    ngram_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    )
    order, ngram_counts = sort_rows(
        text_indices[ngram_starts],
        *[words.codes[ngram_starts + offset] for offset in range(_REPEAT_WINDOW)],
    )
    repeat_starts = ngram_starts[order[np.repeat(ngram_counts > 1, ngram_counts)]]
    code_point_counts = count_per_word(vocab_bytes & 0xC0 != 0x80)
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(code_point_counts),
        "n_distinct_words": _count_distinct_per_text(
            text_indices, words.codes, len(texts)
        ),
        "n_short_words": sum_per_text(code_point_counts <= _SHORT_WORD_CHARS),
        "n_repeat_words": sum_per_text(
            interval_mask(
                repeat_starts, repeat_starts + _REPEAT_WINDOW, len(text_indices)
            )
        ),
    } | {
        name: sum_per_text(
            count_per_word(np.isin(vocab_bytes, list(characters.encode())))
        )
        for name, characters in _CHARACTER_CLASSES.items()
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    has_word = pc.match_substring_regex(lines.flatten(), WORD_PATTERN)
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - _count_distinct_per_text(text_indices, codes, len(texts)),
    }


def _count_distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> np.ndarray:
    pairs = np.sort(text_indices << 32 | codes)
    return np.bincount(
        pairs[np.diff(pairs, prepend=-1) != 0] >> 32, minlength=num_texts
    )
