"""Test token alignment against the tokenizer libraries and a byte-by-byte reference."""

from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orgdata.llm import queries
from orgdata.llm.alignment import align_tokens, count_links, score_links
from orgdata.llm.merge_path import find_diagonal_intersections, find_overlaps
from orgdata.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_rows, make_df

TOKEN_END_OFFSETS = st.sets(st.integers(1, 59)).map(
    lambda ends: np.array([*sorted(ends), 60])
)
LINKS_SCHEMA = "name string, links array<struct<a_id: int, b_id: int, count: int>>"


def tokenizer_paths():
    return resolve_tokenizer_path(queries.TOKENIZER), resolve_tokenizer_path(
        queries.OTHER_TOKENIZER
    )


@cache
def load_reference_tokenizers():
    tokenizer_a = Tokenizer.from_file(tokenizer_paths()[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(model_file=tokenizer_paths()[1])


def reference_overlaps(a_ends, b_ends):
    """Return (A index, B index, byte count, group) tuples by mapping each byte to its tokens."""
    a_ends = set(a_ends)
    b_ends = set(b_ends)
    indices_by_byte = []
    indices = (0, 0, 0)
    for end in range(1, max(a_ends, default=0) + 1):
        indices_by_byte.append(indices)
        is_a_end, is_b_end = end in a_ends, end in b_ends
        indices = (
            indices[0] + is_a_end,
            indices[1] + is_b_end,
            indices[2] + (is_a_end and is_b_end),
        )
    return [
        (a, b, len(list(run)), group) for (a, b, group), run in groupby(indices_by_byte)
    ]


def reference_alignment(text):
    """Return the token IDs from tokenizers A and B, their overlaps, and the IDs in each group."""
    if not text or "\N{LOWER ONE EIGHTH BLOCK}" in text:
        return [], [], [], []
    tokenizer_a, tokenizer_b = load_reference_tokenizers()
    encoded = tokenizer_a.encode(" " + text, add_special_tokens=False)
    b_ids = tokenizer_b.encode(text)
    a_ids = encoded.ids
    pieces = [
        tokenizer_b.id_to_piece(b_id).replace("\N{LOWER ONE EIGHTH BLOCK}", " ")
        for b_id in b_ids
    ]
    b_sizes = [
        1 if tokenizer_b.is_byte(b_id) else len(piece.encode())
        for b_id, piece in zip(b_ids, pieces)
    ]
    overlaps = reference_overlaps(
        accumulate(map(len, encoded.tokens)), accumulate(b_sizes)
    )
    runs = [list(run) for _, run in groupby(overlaps, key=lambda overlap: overlap[3])]
    groups = [
        (a_ids[r[0][0] : r[-1][0] + 1], b_ids[r[0][1] : r[-1][1] + 1]) for r in runs
    ]
    return a_ids, b_ids, overlaps, groups


def written(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def links_of(groups):
    return Counter((a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups)


@settings(deadline=None, database=None)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS, st.sampled_from([1, 2, 3, 7, 64, 200]))
def test_overlaps_match_reference_for_any_segment_length(a_ends, b_ends, piece_steps):
    actual = find_overlaps(a_ends, b_ends, piece_steps)
    assert list(
        zip(actual.a, actual.b, actual.sizes, actual.groups)
    ) == reference_overlaps(a_ends, b_ends)
    assert (actual.closes == (a_ends[actual.a] == b_ends[actual.b])).all()


@settings(deadline=None, database=None)
@given(TOKEN_END_OFFSETS, TOKEN_END_OFFSETS)
def test_diagonal_intersections_match_sequential_merge(a_ends, b_ends):
    merged = sorted([(end, "a") for end in a_ends] + [(end, "b") for end in b_ends])
    a_consumed = accumulate((side == "a" for _, side in merged), initial=0)
    assert find_diagonal_intersections(
        a_ends, b_ends, np.arange(len(merged) + 1)
    ).tolist() == list(a_consumed)


def test_edge_case_alignment_matches_reference_tokenizers(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a\N{LOWER ONE EIGHTH BLOCK}b",
        "<0x41> <unk>",
        generate_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "another")]
    expected = []
    for doc_id, text in rows:
        a_ids, b_ids, overlaps, groups = reference_alignment(text)
        links = sorted((*pair, count) for pair, count in links_of(groups).items())
        array_values = map(tuple, (a_ids, b_ids, overlaps))
        sizes = len(a_ids), len(b_ids), len(groups)
        expected.append((doc_id, *sizes, *array_values, written(groups), tuple(links)))
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_rows(align_tokens(docs_df, *tokenizer_paths(), piece_steps=5), expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_input_without_tokens(spark, rows):
    scored_df = score_links(
        align_tokens(documents(spark, rows), *tokenizer_paths(), outputs=["links"])
    )
    assert_rows(scored_df, [(1, 0, 0, 0, 0, 0, 0)] * len(rows))


def test_tied_links_are_all_marked_best(spark):
    rows = [
        ("x", [(1, 7, 2), (2, 7, 1)]),
        ("x", [(2, 7, 1), (3, 7, 1), (3, 8, 1)]),
        (None, []),
    ]
    aligned_df = make_df(spark, LINKS_SCHEMA, rows)
    expected_counts = [
        (1, 7, 2, True),
        (2, 7, 2, True),
        (3, 7, 1, False),
        (3, 8, 1, True),
    ]
    assert_rows(count_links(aligned_df), expected_counts)
    assert_rows(
        score_links(aligned_df), [("x", 3, 3, 6), ("x", 3, 2, 4), (None, 0, 0, 0)]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        align_tokens(
            documents(spark, []),
            resolve_tokenizer_path("word_bpe_49k.json"),
            tokenizer_paths()[1],
        )


def test_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    alignments = {
        d["doc_id"]: reference_alignment(d["text"])
        for d in read_sample_table(data_dir, "documents")
    }
    link_counts = Counter()
    max_count_by_b_id = Counter()
    expected = []
    for *_, groups in alignments.values():
        link_counts.update(links_of(groups))
    for (_, b_id), count in link_counts.items():
        max_count_by_b_id[b_id] = max(max_count_by_b_id[b_id], count)
    for doc_id, (a_ids, b_ids, _, groups) in alignments.items():
        links = list(links_of(groups).elements())
        num_best_links = sum(
            link_counts[link] == max_count_by_b_id[link[1]] for link in links
        )
        digest = sha256(written(groups).encode()).hexdigest() if groups else ""
        sizes = len(a_ids), len(b_ids), len(groups), len(links)
        expected.append(
            (
                doc_id,
                *sizes,
                num_best_links,
                sum(link_counts[link] for link in links),
                digest,
            )
        )
    assert_rows(queries.token_alignment(spark, data_dir), expected)
