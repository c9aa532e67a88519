"""Compare near-duplicate text matching with brute-force pairwise edit distance."""

from itertools import combinations
from random import Random

import pytest

from orgdata.operators.near_texts import build_near_duplicate_edges
from tests.support import make_df


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, right in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left != right)
            )
    return row[-1]


def add_typos(rng, text):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(["", "ø", "𠮷", "a"])
            + text[pos + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("crowded_above", [1000, 3])
def test_links_exactly_the_pairs_within_edit_distance_two(spark, crowded_above):
    rng = Random(11)
    # These names are synthetic.
    base_names = {
        "large": ["bo ørn", "anna-lise holms", "𠮷岚", "kristoffer abildgaard"] * 70,
        "small": ["å" * 40 + "se"] * 8,
    }
    texts = sorted(
        {
            (group, add_typos(rng, name))
            for group in base_names
            for name in base_names[group]
        }
    )
    rows = [(row_id, group, text) for row_id, (group, text) in enumerate(texts)]
    expected = {
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if a[1] == b[1] and edit_distance(a[2], b[2]) <= 2
    }

    edges_df = build_near_duplicate_edges(
        make_df(spark, "id int, group string, text string", rows), crowded_above
    )
    assert {
        (min(edge), max(edge)) for edge in edges_df.collect() if edge.a != edge.b
    } == expected


def test_matches_texts_with_two_edits_at_any_position(spark):
    def generate_edits(text, letter):
        splits = [(text[:pos], text[pos:]) for pos in range(len(text) + 1)]
        edits = [("", 0), ("", 1), (letter, 0), (letter, 1)]
        return {
            head + inserted + tail[num_deleted:]
            for head, tail in splits
            for inserted, num_deleted in edits
        }

    pairs = [
        (text, edit2)
        for text in ("abc", "abcdefg", "abcdefghijklmn")
        for edit2 in {
            edit2
            for edit1 in generate_edits(text, "ø")
            for edit2 in generate_edits(edit1, "å")
        }
        - {text}
    ]
    rows = [
        (2 * n + side, str(n), pair[side])
        for n, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    padding = [
        (-1, str(n), "z" * 4 * size) for n in range(len(pairs)) for size in range(1, 17)
    ]

    edges_df = build_near_duplicate_edges(
        make_df(spark, "id int, group string, text string", rows + padding)
    )
    assert edges_df.where("a != b").selectExpr("least(a, b)").distinct().count() == len(
        pairs
    )


def test_exact_duplicates_produce_one_edge_per_row(spark):
    duplicates_df = spark.range(2000).selectExpr(
        "id", "'switchboard' AS group", "'bo holm' AS text"
    )
    assert build_near_duplicate_edges(duplicates_df).count() == 2000
