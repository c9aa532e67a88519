"""Test URL rules, word segmentation and the URL classifier against reference implementations."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from orgdata.llm import queries, urls
from orgdata.llm.segmentation import segment_names, train_unigram_model, viterbi
from tests.llm import corpus
from tests.support import make_df

RULES_SCHEMA = "host string, path string, verdict string"


def reference_url_classification(url):
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    _, _, rest = (url or "").partition("://")
    host, slash, path = re.split("[?#]", rest)[0].partition("/")
    host, path = corpus.lower_ascii(host), slash + path
    matching_rules = [
        (rule["host"] + rule["path"], rule["verdict"])
        for rule in queries.URL_RULES
        if f".{host}".endswith("." + rule["host"]) and path.startswith(rule["path"])
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def assert_follows_rules(row, url):
    host, path, rule, verdict = reference_url_classification(url)
    verdict = verdict or ("block" if row["log_odds"] > 0 else "allow")
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
        host,
        path,
        rule,
        verdict,
    )


def reference_segmentation(name, model):
    """Return the most likely segmentation, using dynamic programming over the name's prefixes."""
    best = [(0, [])]
    for end in range(1, len(name) + 1):
        words = [name[start:end] for start in range(end)]
        scores = [
            model.get(word, math.log(1e-9) + len(word) * math.log(0.1))
            for word in words
        ]
        candidates = [
            (acc + s, [*split, w]) for (acc, split), s, w in zip(best, scores, words)
        ]
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def test_url_verdicts_match_reference_implementation(spark, corpus_dir):
    pages = {
        page["page_id"]: page for page in corpus.read_sample_table(corpus_dir, "pages")
    }
    rows = corpus.records(queries.url_verdicts(spark, corpus_dir))
    assert sorted(row["page_id"] for row in rows) == sorted(pages)

    markup = re.compile(
        r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.IGNORECASE | re.DOTALL
    )
    text = " ".join(markup.sub(" ", page["html"] or "") for page in pages.values())
    counts = Counter(map(str.lower, re.findall("[A-Za-z]+", text)))
    total = counts.total()
    counts |= Counter(dict.fromkeys(urls.NEUTRAL_WORDS, 1e-4 * total))
    model = {word: math.log(count / total) for word, count in counts.items()}

    def tokenize(row):
        names = [
            (f, name)
            for f in ("host", "path")
            for name in re.findall("[a-z]+", row[f].lower())
        ]
        return [
            (field, word)
            for field, name in names
            for word in reference_segmentation(name, model)
        ]

    train_rows = [row for row in rows if not row["held_out"]]
    pos_rows, neg_rows = (
        [row for row in train_rows if row["text_rejected"] == label]
        for label in (True, False)
    )
    assert pos_rows and neg_rows and len(train_rows) < len(rows)
    pos_counts, neg_counts = (
        Counter(t for row in group for t in tokenize(row))
        for group in (pos_rows, neg_rows)
    )
    smoothing = 1 / (pos_counts.total() + neg_counts.total())
    for row in rows:
        assert_follows_rules(row, pages[row["page_id"]]["url"])
        odds = (len(pos_rows) + 1) / (len(neg_rows) + 1)
        for t in tokenize(row):
            odds *= (pos_counts[t] / pos_counts.total() + smoothing) / (
                neg_counts[t] / neg_counts.total() + smoothing
            )
        assert row["log_odds"] == pytest.approx(math.log(odds))


def test_segmentation_handles_words_of_any_length(spark):
    long_word = "antidisestablishmentarianism"
    text = f"{long_word} {long_word}s {long_word[:22]}x anti dis establishment arianism {'ab' * 40} org"
    model = {word: math.log(1 / 9) for word in text.split()}
    names = [long_word, f"org{long_word}sorg", f"{long_word[:25]}org", "ab" * 81, "q"]
    unigrams = train_unigram_model(make_df(spark, "text string", [(text,)]))

    actual = dict(
        segment_names(make_df(spark, "name string", zip(names)), unigrams).collect()
    )
    assert actual[long_word] == [long_word] and sorted(actual.pop("ab" * 81)) == [
        "ab",
        "ab" * 40,
        "ab" * 40,
    ]
    assert (
        actual == {name: reference_segmentation(name, model) for name in actual}
        and len(actual) == 4
    )


def test_viterbi_finds_most_likely_segmentation():
    def generate_splits(name):
        for end in range(1, len(name) + 1):
            for rest in generate_splits(name[end:]) if name[end:] else [[]]:
                yield [name[:end], *rest]

    rng = random.Random(0)
    model = {
        word: -rng.uniform(2, 20)
        for word in ("a", "b", "ab", "ba", "aba", "bba", "cab")
    }

    def log_likelihood(words):
        return sum(model.get(word, math.log(1e-9 * 0.1 ** len(word))) for word in words)

    for _ in range(200):
        name = "".join(rng.choices("aabbc", k=rng.randint(1, 9)))
        words = viterbi(name, model)
        assert "".join(words) == name
        assert log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, generate_splits(name)))
        )


def test_model_classifies_unseen_compound_hostnames(spark):
    # Synthetic hostnames, each concatenating two words from the same topic.
    topics = {
        True: "lucky spin bonus jackpot wager payout".split(),
        False: "essex garden library museum school bakery".split(),
    }
    examples = [
        (f"https://{first}{second}.test/{second}", blocked, (i + j) % 3 == 0)
        for blocked, words in topics.items()
        for i, first in enumerate(words)
        for j, second in enumerate(words)
    ]
    examples_df = make_df(
        spark, "url string, blocked boolean, held_out boolean", examples
    )
    text = " ".join([*topics[True], *topics[False], "Sex es pay out test"])
    unigrams = train_unigram_model(make_df(spark, "text string", [(text,), (None,)]))
    model = urls.train_url_model(examples_df.where("NOT held_out"), unigrams)

    rows = urls.classify_urls(
        examples_df, make_df(spark, RULES_SCHEMA, []), model
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in rows)
    (essex_row,) = [row for row in rows if row.host == "essexmuseum.test"]
    assert [token.word for token in essex_row.tokens] == [
        "essex",
        "museum",
        "test",
        "museum",
    ]

    token_counts = {
        label: Counter(
            t for r in rows if r.blocked == label and not r.held_out for t in r.tokens
        )
        for label in topics
    }
    odds = math.prod(
        (token_counts[True][t] + 0.5) / (token_counts[False][t] + 0.5)
        for t in essex_row.tokens
    )
    assert essex_row.log_odds == pytest.approx(math.log(odds))


def test_classify_urls_handles_edge_cases(spark):
    # Synthetic URLs.
    edge_cases = """
        :// example.net/en/ http://NET/ http://a.net http://a.net?x=/ http://anet/ http://a.net:80/
        HTTP://Sub.Example.NET/en/x?y#z http://example.net/EN/ http://badexample.net/en/
        ftp://ÆØ.org/fr/ http://example.com/de http://example.com#/de/ a?b://org/fr/?u=http://net/
        http://bestcasinoonline.test/ http://bestcasinoonline.test/ http://..net/ http://1.2.3.4/5
    """.split()
    input_urls = [
        None,
        "",
        *edge_cases,
        "http://a.net/line\nbreak",
        f"http://{'xq' * 3000}.org/{'a/' * 3000}",
    ]
    pages_df = corpus.with_conflicting_columns(
        make_df(spark, "url string", [(url,) for url in input_urls])
    )
    pages_df = pages_df.withColumns({"host": lit(1), "count": lit(2)})
    seed_words = urls.BLOCKLIST_WORDS + urls.NEUTRAL_WORDS
    unigrams = train_unigram_model(make_df(spark, "text string", []), seed_words)
    rules_df = make_df(
        spark, RULES_SCHEMA, [tuple(rule.values()) for rule in queries.URL_RULES]
    )

    rows = corpus.records(
        urls.classify_urls(
            pages_df, rules_df, urls.bootstrap_url_model(pages_df, unigrams)
        )
    )
    assert Counter(row["url"] for row in rows) == Counter(input_urls)
    for row in rows:
        assert_follows_rules(row, row["url"])
        assert (row["log_odds"] > 0) == ("casino" in row["host"])
    corpus.assert_input_columns_preserved(rows[0], replaced=["verdict"])
