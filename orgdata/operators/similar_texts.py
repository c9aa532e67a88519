"""Exact nearest-neighbour text search by the Jaccard similarity of trigram sets.

Trigrams are ordered by document frequency in the corpus, rarest first. The first trigram that two
similar texts share occurs early in both (prefix filtering; Xiao et al., 2008), and its position
bounds their similarity. A long leading substring common to many texts is probed last, if at all.

- Each query probes its rarest trigram first. Others are probed only if they can improve the match.
- Corpus texts with the same suffix of ordered trigrams differ only in size for a query whose first
  overlap starts that suffix. The smallest scores highest, so only it is indexed at that trigram.
- Each text has a bitmap sketch in which every trigram flips one bit. The Hamming distance between
  two sketches is a lower bound on the number of differing trigrams. This prunes chance overlaps in
  the index join, so only pairs close to the best match are shuffled and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from orgdata.operators.grouping import count_per_key, last_row_per_key
from orgdata.operators.joins import inner_join, lookup
from orgdata.operators.sets import union_by_name
from orgdata.storage.scratch import materialize

_SKETCH_COLUMNS = [f"sketch{word}" for word in range(4)]


def find_most_similar_text(
    queries: DataFrame, corpus: DataFrame, threshold: float
) -> DataFrame:
    """Find the best match for distinct ``text`` queries among distinct (``id``, ``text``) rows.

    Returns the query ``text``, the matched ``id`` and their ``similarity``, for matches at or above
    ``threshold``.
    """
    queries = queries.withColumn("query", unhex(md5("text")))
    corpus_grams = _extract_trigrams(corpus, "id")
    frequencies = materialize(count_per_key(corpus_grams, ["gram"], "texts"))
    corpus = _sort_grams_by_frequency(
        corpus_grams, "id", frequencies
    ).withColumnRenamed("grams", "known_grams")
    query_grams = _sort_grams_by_frequency(
        _extract_trigrams(queries, "query"), "query", frequencies
    )
    index = materialize(_build_inverted_index(corpus, threshold), compact=True)

    def search_index(probes: DataFrame) -> DataFrame:
        max_overlap = least(col("own_size") - col("place"), "tail")
        upper_bound = max_overlap / (col("own_size") + col("size") - max_overlap)
        positional_filter = (upper_bound >= threshold) & (upper_bound > col("so_far"))
        sketch_filter = _similarity_upper_bound() >= greatest("so_far", lit(threshold))
        hits = inner_join(probes, index, "gram").where(
            positional_filter & sketch_filter
        )
        candidates = hits.select("query", "id").distinct()
        pairs = inner_join(candidates, corpus.select("id", "known_grams"), "id")
        pairs = inner_join(pairs, query_grams, "query")
        overlap = size(array_intersect("grams", "known_grams"))
        similarity = overlap / (size("grams") + size("known_grams") - overlap)
        return _select_best_matches(
            pairs.select("query", "id", similarity.alias("similarity"))
        )

    initial_probes = _build_probes(query_grams, lit(0.0), threshold).where(
        "place = unknown"
    )
    initial_matches = materialize(search_index(initial_probes))
    next_probes = _build_probes(
        query_grams.join(initial_matches, "query", "left"),
        zeroifnull("similarity"),
        threshold,
    )
    best = _select_best_matches(
        union_by_name(
            initial_matches, search_index(next_probes.where("place > unknown"))
        )
    )
    matches = best.where(col("similarity") >= threshold).join(queries, "query")
    return matches.select("text", "id", "similarity")


def _extract_trigrams(texts: DataFrame, key: str) -> DataFrame:
    """Explode each text into distinct trigrams, packing three code points into a long ``gram``."""
    trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...)).")))
    code_points = [
        f"shiftleft(bigint(ascii(substr(gram, {i + 1}))), {21 * i})" for i in range(3)
    ]
    exploded = texts.select(key, explode(trigrams).alias("gram"))
    return exploded.withColumn("gram", expr(" + ".join(code_points)))


def _sort_grams_by_frequency(
    grams: DataFrame, key: str, frequencies: DataFrame
) -> DataFrame:
    """Return each text's sketch and its ``grams``, sorted rarest first.

    ``unknown`` counts the leading trigrams that do not occur in the corpus.
    """
    sorted_grams = sort_array(collect_list(struct("texts", "gram")))["gram"].alias(
        "grams"
    )
    unknown_count = count_if(col("texts").isNull()).alias("unknown")
    bit = f"int(pmod(xxhash64(gram), {64 * len(_SKETCH_COLUMNS)}))"
    sketch = [
        expr(
            f"bit_xor(if({bit} DIV 64 = {word}, shiftleft(1L, {bit} % 64), 0)) AS {name}"
        )
        for word, name in enumerate(_SKETCH_COLUMNS)
    ]
    texts = (
        lookup(grams, frequencies, "gram")
        .groupBy(key)
        .agg(sorted_grams, unknown_count, *sketch)
    )
    return materialize(texts.withColumn("size", size("grams")))


def _similarity_upper_bound() -> Column:
    """Return the sketch-based upper bound on the similarity of a probe and an indexed text."""
    distance = expr(
        " + ".join(f"bit_count(own_{name} ^ {name})" for name in _SKETCH_COLUMNS)
    )
    total_size = col("own_size") + col("size")
    return (total_size - distance) / (total_size + distance)


def _explode_prefix_grams(grams_col: str, threshold: Column | float) -> Column:
    """Emit (``place``, ``gram``) rows for the prefix that a match at ``threshold`` must overlap."""
    prefix_length = floor(size(grams_col) * (1 - threshold) + 1e-9).cast("int") + 1
    return posexplode(F.slice(grams_col, 1, prefix_length)).alias("place", "gram")


def _build_inverted_index(corpus: DataFrame, threshold: float) -> DataFrame:
    suffix = F.slice("known_grams", col("place") + 1, col("size"))
    return (
        corpus.select("*", _explode_prefix_grams("known_grams", threshold))
        .groupBy("gram", size(suffix).alias("tail"), xxhash64(suffix))
        .agg(F.min(struct("size", "id", *_SKETCH_COLUMNS)).alias("smallest"))
        .select("gram", "tail", "smallest.*")
    )


def _build_probes(
    query_grams: DataFrame, best_similarity: Column, threshold: float
) -> DataFrame:
    prefix = _explode_prefix_grams("grams", greatest(best_similarity, lit(threshold)))
    query_cols = [col(name).alias(f"own_{name}") for name in ("size", *_SKETCH_COLUMNS)]
    return query_grams.select(
        "query", *query_cols, best_similarity.alias("so_far"), prefix
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    return last_row_per_key(matches, ["query"], ["similarity", "id"])
