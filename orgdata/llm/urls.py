"""URL filtering: explicit rules first, then naive Bayes over the words in hosts and paths.

The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with ASCII letters lowercased. The
path runs from there up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
Letter sequences are segmented into words, so ``cheappills`` becomes ``cheap`` and ``pills``.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    exists,
    explode,
    expr,
    flatten,
    inline,
    least,
    length,
    lit,
    log,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    startswith,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from orgdata.llm.frames import empty_if_null, unwrap_row, wrap_row
from orgdata.llm.segmentation import segment_names
from orgdata.operators.joins import inner_join, lookup
from orgdata.storage.scratch import materialize, materialize_with_metrics

# Words that mark a host as blocked, by topic: gambling, adult, drug sales, ads and spam, piracy.
BLOCKLIST_WORDS = """
    betting bets casino gambling jackpot lottery poker roulette slots
    adult erotic escort porn xxx
    cialis pills steroids viagra
    ads adserver clickbait phishing spam
    keygen torrent warez
""".split()

# Common URL words that carry no signal for classification.
NEUTRAL_WORDS = """
    best blog buy cheap com docs example forum free home html index mail net news online org page
    php search shop site store top web wiki www
""".split()

_URL_COLUMNS = ["host", "path"]
_FEATURE_COLUMNS = ["field", "word"]


@dataclass(frozen=True)
class UrlModel:
    """Multinomial naive Bayes as log odds of blocking: a prior, and a weight per field and word."""

    unigrams: DataFrame
    prior: float
    weights: DataFrame


def extract_visible_text(html: Column | str) -> Column:
    """Strip scripts, styles and tags from HTML. Approximate, but sufficient for word counts."""
    markup_pattern = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>"
    return regexp_replace(html, markup_pattern, " ")


def train_url_model(
    labelled_urls: DataFrame, unigrams: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Train on all (``url``, ``blocked``) rows, ignoring those with a null label."""
    examples = (
        labelled_urls.where("blocked IS NOT NULL")
        .groupBy(*_parse_url(), "blocked")
        .count()
    )
    return _fit_naive_bayes(
        examples.join(_tokenise_urls(examples, unigrams), _URL_COLUMNS),
        unigrams,
        smoothing,
    )


def bootstrap_url_model(
    pages: DataFrame,
    unigrams: DataFrame,
    blocklist: Collection[str] = BLOCKLIST_WORDS,
    smoothing: float = 1.0,
) -> UrlModel:
    """Train on weak labels: a ``url`` counts as blocked if its host contains a ``blocklist`` word.

    The model adds little to the blocklist: it only learns words that mostly co-occur with listed
    ones. Prefer ``train_url_model`` when labels are available, even if only derived from page text.
    """
    examples = pages.groupBy(*_parse_url()).count()
    is_blocked = exists(
        "tokens", lambda t: (t["field"] == "host") & t["word"].isin(*blocklist)
    )
    tokenised_df = examples.join(_tokenise_urls(examples, unigrams), _URL_COLUMNS)
    return _fit_naive_bayes(
        tokenised_df.withColumn("blocked", is_blocked), unigrams, smoothing
    )


def classify_urls(pages: DataFrame, rules: DataFrame, model: UrlModel) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``verdict``, ``log_odds`` and ``tokens``.

    A rule (``host``, ``path``, ``verdict``) matches URLs on its host or any subdomain by path
    prefix. The longest match wins, with ties broken by the longer host and then in favour of
    ``block``. If no rule matches, the verdict is ``block`` for positive log odds and ``allow``
    otherwise. A URL with no known words gets the prior. All rows are returned, including duplicates.
    """
    parsed_df = pages.select(*_parse_url(), wrap_row())
    tokenised_df = materialize(_tokenise_urls(parsed_df, model.unigrams))
    scores = (
        inner_join(
            tokenised_df.select(*_URL_COLUMNS, inline("tokens")),
            model.weights,
            _FEATURE_COLUMNS,
        )
        .groupBy(*_URL_COLUMNS)
        .agg(F.sum(col("weight").cast("decimal(18, 12)")).alias("evidence"))
    )
    rule_matches = _match_longest_rules(tokenised_df.select(*_URL_COLUMNS), rules)
    scored_df = tokenised_df.join(scores, _URL_COLUMNS, "left").join(
        rule_matches, _URL_COLUMNS, "left"
    )

    log_odds = model.prior + zeroifnull("evidence").cast("double")
    return unwrap_row(
        lookup(parsed_df, scored_df, _URL_COLUMNS),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict", when(log_odds > 0, "block").otherwise("allow")
        ),
        log_odds=log_odds,
        tokens=col("tokens"),
    )


def extract_url_host() -> Column:
    return _parse_url()[0]


def _parse_url() -> list[Column]:
    pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(empty_if_null("url"), pattern, group) for group in (1, 2)
    )
    return [_lower_ascii(host).alias("host"), path.alias("path")]


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _tokenise_urls(urls: DataFrame, unigrams: DataFrame) -> DataFrame:
    """Return each distinct host and path with its ``tokens``, as (``field``, ``word``) structs."""
    distinct_urls = urls.select(*_URL_COLUMNS).distinct()
    letter_sequences = regexp_extract_all(_lower_ascii("value"), lit("[a-z]+"), 0)
    names = distinct_urls.select(
        "*", explode(create_map(lit("host"), "host", lit("path"), "path"))
    ).select(
        *_URL_COLUMNS,
        col("key").alias("field"),
        posexplode_outer(letter_sequences).alias("at", "name"),
    )

    def build_token(word: Column) -> Column:
        return struct("field", word.alias("word"))

    name_tokens = struct("field", "at", transform("words", build_token).alias("tokens"))
    sorted_tokens = array_sort(
        collect_list(when(col("words").isNotNull(), name_tokens))
    )
    segmented_df = lookup(names, segment_names(names, unigrams), "name")
    return segmented_df.groupBy(*_URL_COLUMNS).agg(
        flatten(sorted_tokens["tokens"]).alias("tokens")
    )


def _fit_naive_bayes(
    examples: DataFrame, unigrams: DataFrame, smoothing: float
) -> UrlModel:
    """Fit a naive Bayes model to (``tokens``, ``blocked``, ``count``) rows.

    Smoothing is split between the classes in proportion to their token counts. Otherwise a rare
    word seen only in the majority class would count as evidence for the minority class.
    """
    class_conditions = {"block": col("blocked"), "allow": ~col("blocked")}

    def sum_by_class(prefix: str, value: Column) -> dict[str, Column]:
        return {
            prefix + label: zeroifnull(F.sum(when(condition, value)))
            for label, condition in class_conditions.items()
        }

    url_count = col("count")
    examples, totals = materialize_with_metrics(
        examples.select("tokens", "blocked", "count"),
        **sum_by_class("urls_", url_count),
        **sum_by_class("", url_count * size("tokens")),
    )
    smoothing_term = smoothing / max(totals["block"] + totals["allow"], 1)
    p_block, p_allow = (
        word_count / max(totals[label], 1) + smoothing_term
        for label, word_count in sum_by_class("", url_count).items()
    )
    by_feature = examples.select("blocked", "count", inline("tokens")).groupBy(
        *_FEATURE_COLUMNS
    )
    prior = math.log((totals["urls_block"] + 1) / (totals["urls_allow"] + 1))
    return UrlModel(
        unigrams,
        prior,
        materialize(by_feature.agg(log(p_block / p_allow).alias("weight"))),
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join on host suffixes to find each URL's longest matching ``rule``; omit unmatched URLs."""
    rules = rules.select(
        _lower_ascii("host").alias("suffix"),
        empty_if_null("path").alias("prefix"),
        "verdict",
    )
    max_depth = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    depths = sequence(lit(1), least(size(split("host", r"\.")), lit(max_depth)))
    suffixes = urls.withColumn("depth", explode(depths)).withColumn(
        "suffix", expr("substring_index(host, '.', -depth)")
    )
    rule_name = concat("suffix", "prefix").alias("name")
    return (
        inner_join(suffixes, rules, "suffix")
        .where(startswith("path", "prefix"))
        .groupBy(*_URL_COLUMNS)
        .agg(
            F.max(struct(length(rule_name), "depth", "verdict", rule_name)).alias(
                "rule"
            )
        )
    )
