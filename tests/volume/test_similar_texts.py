"""Test that the text similarity search shuffles individual texts rather than text pairs."""

from random import Random

from orgdata.operators.similar_texts import find_most_similar_text
from tests.support import to_multiset, make_df


def test_incidental_trigram_overlap_does_not_shuffle_text_pairs(spark, shuffled_kb):
    rng = Random(5)
    texts = ["".join(rng.choices("abcdefgh", k=80)) for _ in range(1800)]
    reference_df = make_df(spark, "id int, text string", enumerate(texts[:1000]))
    misspelt = [
        (text[:40] + "a" + text[40:], text_id)
        for text_id, text in enumerate(texts[:20])
    ]
    query_df = make_df(
        spark, "text string", zip(texts[1000:] + [text for text, _ in misspelt])
    )

    matches_df, kb = shuffled_kb(
        lambda: find_most_similar_text(query_df, reference_df, 0.8)
    )
    assert to_multiset(matches_df, "text", "id") == dict.fromkeys(misspelt, 1)
    assert kb < 12_000
