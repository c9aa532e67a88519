"""Exact detection of near-duplicate texts (edit distance at most two) within a group.

Two edits affect at most two of a text's six segments, so near-duplicates match on all the others.
Texts are bucketed by signatures that each mask two segments, and compared only within a bucket.
Texts in a bucket differ only in the masked segments, so a bucket that is too large for pairwise
comparison is split recursively by applying the same step to those segments.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    length,
    levenshtein,
    struct,
    xxhash64,
)

from orgdata.operators.grouping import duplicate_key_counts
from orgdata.operators.joins import inner_join, disable_broadcast
from orgdata.operators.sets import union_by_name
from orgdata.storage.scratch import materialize_with_metrics

MAX_EDITS = 2

_NUM_SEGMENTS = 6
_TEXTS_PER_TASK = 4_000
_TEXT_COLUMNS = ("group", "text", "first_id")


def build_near_duplicate_edges(df: DataFrame, max_bucket_size: int = 200) -> DataFrame:
    """Build (``a``, ``b``) edges between ids with the same ``group`` and near-duplicate ``text``.

    Exact duplicates link to a single representative ``id``, which gives the same connectivity as
    all matching pairs with fewer edges. ``max_bucket_size`` affects performance only.
    """
    texts = df.groupBy("group", "text").agg(F.min("id").alias("first_id"))
    edges = [
        inner_join(df, texts, ["group", "text"]).selectExpr("id AS a", "first_id AS b")
    ]

    texts = inner_join(texts, duplicate_key_counts(texts, ["group"], "peers"), "group")
    pending, metrics = materialize_with_metrics(
        texts.select(
            *_TEXT_COLUMNS, xxhash64("group").alias("key"), col("text").alias("part")
        ),
        waiting=count("*"),
    )
    while metrics["waiting"]:
        num_partitions = metrics["waiting"] // _TEXTS_PER_TASK + 1
        signatures = _with_signatures(pending.repartition(num_partitions, "text"))
        # A part with one character per segment cannot be split any further.
        needs_split = (count_if("is_own") > max_bucket_size) & (
            F.max("origin") > _NUM_SEGMENTS
        )
        buckets = signatures.groupBy("key").agg(
            needs_split.alias("is_crowded"),
            expr("count(*) > 1 AND bool_or(is_own) AS is_shared"),
        )
        candidates = inner_join(
            disable_broadcast(signatures), buckets.where("is_shared"), "key"
        )
        candidates, metrics = materialize_with_metrics(
            candidates, waiting=count_if("is_crowded")
        )
        edges.append(_find_near_duplicate_pairs(candidates.where("NOT is_crowded")))
        pending = candidates.where("is_crowded").select(*_TEXT_COLUMNS, "key", "part")
    return union_by_name(*edges)


def _find_near_duplicate_pairs(candidates: DataFrame) -> DataFrame:
    pairs = inner_join(
        candidates.where("is_own").select("key", struct(*_TEXT_COLUMNS).alias("x")),
        candidates.select("key", struct(*_TEXT_COLUMNS).alias("y")),
        "key",
    )
    return (
        pairs.where("x.group = y.group AND x.text != y.text")
        .where(levenshtein("x.text", "y.text", MAX_EDITS) >= 0)
        .selectExpr("x.first_id AS a", "y.first_id AS b")
    )


def _with_signatures(texts: DataFrame) -> DataFrame:
    """Emit a row per signature ``key`` of each text's ``part`` and its possible pre-edit forms.

    The masked segments become the new ``part``.
    """
    original_length = length("part") - col("first_grew") - col("second_grew")
    masked = texts.select("*", inline(_build_edit_masks())).withColumn(
        "origin", original_length
    )
    boundaries = [
        "0",
        f"first * origin DIV {_NUM_SEGMENTS}",
        f"(first + 1) * origin DIV {_NUM_SEGMENTS} + first_grew",
        f"second * origin DIV {_NUM_SEGMENTS} + first_grew",
        f"(second + 1) * origin DIV {_NUM_SEGMENTS} + first_grew + second_grew",
        "length(part)",
    ]
    substrings = [
        expr(f"substring(part, int({start} + 1), int({end} - ({start})))")
        for start, end in zip(boundaries, boundaries[1:])
    ]
    return masked.select(
        *_TEXT_COLUMNS,
        "origin",
        xxhash64("key", "origin", "first", "second", *substrings[::2]).alias("key"),
        concat(*substrings[1::2]).alias("part"),
        expr("first_grew = 0 AND second_grew = 0 AS is_own"),
    )


def _build_edit_masks() -> Column:
    """Enumerate all segment pairs with the length changes that two edits can cause in them.

    By symmetry, one text of a near-duplicate pair can always be derived from the other so that
    neither the first edit nor both combined shorten it. For adjacent segments, only the net length
    change matters.
    """
    non_adjacent = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]
    adjacent = [(0, 0), (0, 1), (0, 2)]
    masks = [
        f"struct({i} first, {j} second, {a} first_grew, {b} second_grew)"
        for i, j in combinations(range(_NUM_SEGMENTS), 2)
        for a, b in (adjacent if j == i + 1 else non_adjacent)
    ]
    return expr(f"array({', '.join(masks)})")
