"""Collocation detection: finding phrases whose parts rarely occur separately.

Collocations are candidates for single tokens, and reveal recurring boilerplate and names in a
corpus. Phrase counts come from the suffix tree in ``phrase_tree``. All arithmetic is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from orgdata.llm.frames import get_shuffle_partitions
from orgdata.llm.phrase_tree import MEMORY_BUDGET, count_phrases
from orgdata.operators.joins import lookup
from orgdata.storage.scratch import materialize

FULL_SCORE = 1_000_000

_PHRASE = ["lang", "phrase"]
_HEATS_PER_MERGE = 8


def find_collocations(
    docs: DataFrame,
    *,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
    memory_budget: int = MEMORY_BUDGET,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times, per ``lang``.

    ``a`` is the count of the ``phrase`` and ``n`` is the language's total word count. For a split
    into left and right parts with counts ``l`` and ``r``, the ``score`` is
    floor(1,000,000 * a^2 / (l * r)). The lowest-scoring split is used, with ties going to the
    earliest. A phrase is dropped if a single longer candidate contains it and accounts for at least
    ``subsumption_percent`` percent of its count.

    Tokenization and edge cases follow ``count_phrases``: a null ``lang`` becomes ``und``, null and
    empty texts have no words, duplicate rows are all counted, and other columns are ignored.
    """
    counts = count_phrases(
        docs, max_words=max_words, min_count=min_count, memory_budget=memory_budget
    )
    candidates = counts.where("n_words >= 2").withColumnRenamed("count", "a")
    splits = _drop_subsumed_phrases(candidates, subsumption_percent).withColumn(
        "cut", explode(expr("sequence(1, n_words - 1)"))
    )
    for count_col, index_expr in {"l": "cut", "r": "cut - n_words"}.items():
        with_part = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        part_counts = counts.where(col("n_words") < max_words)
        part_counts = part_counts.selectExpr(
            "lang", "phrase AS part", f"count AS {count_col}"
        )
        splits = lookup(with_part, part_counts, ["lang", "part"])

    score = expr(f"a::decimal(19) * a * {FULL_SCORE} DIV (l::decimal(19) * r) AS score")
    min_scores = splits.groupBy(*_PHRASE, "a").agg(
        F.min(struct(score, "cut", "l", "r")).alias("cut")
    )
    totals = materialize(counts.where("n_words = 0").selectExpr("lang", "count AS n"))
    return lookup(min_scores, totals, "lang").select(
        *_PHRASE, "a", "cut.l", "cut.r", "n", "cut.score"
    )


def top_collocations(scored: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` phrases per ``lang``, with a 1-based ``rank``.

    Phrases are ordered by descending score, descending count, then byte order. The top phrases of
    each hash bucket are merged in stages, so no single task ranks an entire language.
    """
    sort_order = [desc("score"), desc("a"), "phrase"]
    bucket_counts = [1]
    while bucket_counts[0] < get_shuffle_partitions(scored):
        bucket_counts.insert(0, bucket_counts[0] * _HEATS_PER_MERGE)
    for num_buckets in bucket_counts:
        window = Window.partitionBy("lang", pmod(xxhash64("phrase"), lit(num_buckets)))
        scored = scored.withColumn(
            "rank", row_number().over(window.orderBy(*sort_order)).cast("long")
        )
        scored = scored.where(col("rank") <= limit)
    return scored.selectExpr("lang", "rank", "* EXCEPT (lang, rank)")


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``percent`` of their count.

    Extending a phrase never increases its count, so checking one-word extensions is sufficient.
    """
    affixes = [
        expr(f"substring_index(phrase, ' ', {sign}(n_words - 1))") for sign in "+-"
    ]
    subphrases = candidates.where("n_words > 2").withColumn(
        "phrase", explode(array(*affixes))
    )
    extension_counts = subphrases.groupBy(*_PHRASE).agg(F.max("a").alias("around"))
    not_subsumed = isnull("around") | (100 * col("around") < percent * col("a"))
    return (
        candidates.join(extension_counts, _PHRASE, "left")
        .where(not_subsumed)
        .drop("around")
    )
