"""Test approximate queries against exact results computed by brute force."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product
from random import Random

import pytest

from orgdata.queries.changes import approx_feed_delay_quantiles
from orgdata.queries.organisation import approx_subtree_headcount
from orgdata.queries.organisation_sql import UNIT_ANCESTORS
from orgdata.queries.quality import unknown_path_suggestions
from tests.support import to_multiset, run_duckdb, write_tables


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_dir


def test_subtree_headcounts(spark, data_dir):
    exact_sql = f"""
        SELECT ancestor_id, count(engagement_id), count(DISTINCT person_id)
        FROM ({UNIT_ANCESTORS}) LEFT JOIN engagements USING (unit_id) GROUP BY ancestor_id
    """
    expected = {
        unit: (jobs, persons)
        for unit, jobs, persons in to_multiset(run_duckdb(data_dir, exact_sql))
    }
    estimates = approx_subtree_headcount(spark, data_dir).collect()

    assert len(estimates) == len(expected)
    for unit, jobs, persons in estimates:
        assert jobs == expected[unit][0]
        assert persons == pytest.approx(expected[unit][1], rel=0.03)


def test_delay_quantiles(spark, data_dir):
    exact_sql = """
        SELECT changed_at::DATE,
            list_sort(list((epoch_us(received_at) - epoch_us(changed_at)) / 1000000))
        FROM (SELECT DISTINCT * FROM engagement_changes) GROUP BY ALL
    """
    delays_by_day = dict(list(to_multiset(run_duckdb(data_dir, exact_sql))))
    rows = approx_feed_delay_quantiles(spark, data_dir).collect()

    assert len(rows) == len(delays_by_day)
    for row in rows:
        delays = delays_by_day[row.change_day]
        assert (row.changes, row.max_delay) == (len(delays), delays[-1])
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.002) * len(delays)
            assert bisect_right(delays, estimate) >= (quantile - 0.002) * len(delays)


def trigrams(text):
    return {text[i : i + 3] for i in range(len(text) - 2)}


def jaccard(a, b):
    return len(a & b) / len(a | b) if a or b else 0


def test_path_suggestions(spark, data_dir):
    assert_good_suggestions(spark, data_dir)


def test_path_suggestions_among_thousands_of_siblings(spark, tmp_path):
    rng = Random(2)
    # The unit names and their misspellings are synthetic.
    syllables = "al bry dræ el fju glim hvæl isk jolm knul lor myr".split()
    unit_types = ["Skole", "Klinik"]
    names = [
        f"{''.join(parts)} {unit_type}"
        for *parts, unit_type in product(*[syllables] * 3, unit_types)
    ]
    misspelt = [name[:3] + "x" + name[4:] for name in rng.sample(names, 100)]
    prefix = "Demo Kommune\\Distrikt 1 Brylhøj\\Fælles vikarkorps\\"
    records = {
        "units": [{"unit_id": name, "path": prefix + name} for name in names],
        "accounts": [
            {"account_id": name, "org_path": prefix + name} for name in set(misspelt)
        ],
    }
    assert_good_suggestions(spark, write_tables(tmp_path, records))


def test_path_suggestions_with_long_common_prefix(spark, tmp_path):
    rng = Random(3)

    def random_string(length):
        return "".join(rng.choices("abcdefghijæøå𠮷", k=length))

    prefix = random_string(133)
    names = [random_string(rng.randrange(4, 14)) for _ in range(500)]
    misspelt = {name[:2] + "x" + name[3:] for name in names[:100]} | {
        "zzz",
        "z" * 60,
        "",
    }
    records = {
        "units": [
            {"unit_id": str(i), "path": prefix + name} for i, name in enumerate(names)
        ],
        "accounts": [
            {"account_id": name, "org_path": prefix + name} for name in misspelt
        ],
    }
    assert_good_suggestions(spark, write_tables(tmp_path, records))


def assert_good_suggestions(spark, data_dir):
    def load_normalized_paths(sql):
        rows = to_multiset(run_duckdb(data_dir, sql))
        return {
            key: path.lower().rstrip(" ")
            for key, path in rows
            if path and path.strip(" ")
        }

    unit_paths = load_normalized_paths("SELECT unit_id, path FROM units")
    unit_trigrams = {unit: trigrams(path) for unit, path in unit_paths.items()}
    account_counts = Counter(
        load_normalized_paths("SELECT account_id, org_path FROM accounts").values()
    )
    rows = unknown_path_suggestions(spark, data_dir).collect()
    unmatched_counts = {
        path: count
        for path, count in account_counts.items()
        if path not in unit_paths.values()
    }
    assert {row.org_path: row.account_count for row in rows} == unmatched_counts

    for row in rows:
        path_trigrams = trigrams(row.org_path)
        max_similarity = max(
            jaccard(path_trigrams, candidate) for candidate in unit_trigrams.values()
        )
        assert row.similarity == (max_similarity if max_similarity >= 0.8 else None)
        assert (
            row.unit_id is None
            or jaccard(path_trigrams, unit_trigrams[row.unit_id]) == max_similarity
        )
