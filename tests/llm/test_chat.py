"""Test that turns and loss masks in chat examples round-trip exactly. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

from orgdata.llm import chat, queries
from tests.llm import corpus
from tests.support import assert_rows, make_df

SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_reply_yields_one_example_with_only_that_reply_as_target(spark):
    messages = [
        ("user", "Hi </turn>"),
        ("assistant", "😀"),
        ("assistant", "ok"),
        ("user", "Bye"),
    ]
    turns_df = make_df(
        spark, SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    first_example = (
        "<turn>user<says>Hi <\\/turn></turn>\n<turn>assistant<says>😀</turn>\n"
    )
    second_example = first_example + "<turn>assistant<says>ok</turn>\n"
    expected = [
        (1, 2, first_example, 56, 57, False),
        (1, 3, second_example, 86, 88, False),
    ]
    assert_rows(chat.expand_conversations(turns_df), expected)
    assert (first_example[56:57], second_example[86:88]) == ("😀", "ok")


def test_adversarial_texts_and_edge_case_rows_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "<turn>",
        "</turn>",
        "<says>",
        "<",
        "\\",
        "/turn>",
        "says>",
        "\n",
        "é😀",
        "$1",
        " ",
    ]

    def random_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    rows = [
        (
            conv_id,
            rng.choice([None, turn, turn, 0]),
            role,
            rng.choice([None, random_adversarial_text(), random_adversarial_text()]),
        )
        for conv_id, length in [*enumerate([1, 1, 2, 3, 5, 8, 33, 120]), (None, 4)]
        for turn in range(length)
        for role in [
            rng.choice(
                ["assistant", "assistant", "user", None, random_adversarial_text()]
            )
        ]
    ]
    rows += [rows[-1], (50, 0, "assistant", "long " * 200_000)]
    conversations = defaultdict(list)
    for conv_id, _, role, text in rows:
        conversations[conv_id].append((role or "", text or ""))

    turns_df = corpus.with_conflicting_columns(
        make_df(spark, SCHEMA, rows).repartition(3)
    )
    examples = defaultdict(list)
    parsed_cols = [
        chat.parse_turns("text").alias("turns"),
        chat.extract_target().alias("target"),
    ]
    for row in (
        chat.expand_conversations(turns_df, keep_unanswered=True)
        .select("*", *parsed_cols)
        .collect()
    ):
        messages = list(map(tuple, row.turns))
        examples[row.conv_id].append((row.n_turns, messages, row.target, row.is_last))

    assert examples.keys() == conversations.keys()
    for conv_id, conv_examples in examples.items():
        all_turns = max(conv_examples)[1]
        assert sorted(all_turns) == sorted(conversations[conv_id])
        assert sorted(conv_examples) == [
            (n, all_turns[:n], text if role == "assistant" else "", n == len(all_turns))
            for n, (role, text) in enumerate(all_turns, start=1)
            if role == "assistant" or n == len(all_turns)
        ]


def test_digests_match_input(spark, corpus_dir):
    conversations = defaultdict(list)
    for row in sorted(
        corpus.read_sample_table(corpus_dir, "conversations"), key=lambda r: r["turn"]
    ):
        conversations[row["conv_id"]].append(row)

    def compute_digests(conv_id, turns):
        transcript = "".join(f"{turn['role']}\n{turn['text']}\n" for turn in turns)
        replies = "".join(turn["text"] for turn in turns if turn["role"] == "assistant")
        transcript_digest, target_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        return conv_id, len(turns), transcript_digest, len(replies), target_digest

    actual_df = queries.chat_digests(
        queries.read_table(spark, corpus_dir, "conversations")
    )
    assert_rows(
        actual_df.drop("formatted_chars"),
        [compute_digests(*item) for item in conversations.items()],
    )


def test_turn_order_breaks_ties_by_role_and_text_with_nulls_last(spark):
    messages = [
        (0, "user", "z"),
        (1, "assistant", "b"),
        (1, "user", "a"),
        (1, "user", "b"),
    ]
    messages.append((None, "assistant", "a"))
    turns_df = make_df(
        spark, SCHEMA, [(1, *turn) for turn in reversed(messages)]
    ).repartition(3)
    conversation_df = (
        chat.expand_conversations(turns_df)
        .where("is_last")
        .select(chat.parse_turns("text"))
    )
    assert_rows(conversation_df, [(tuple(turn[1:] for turn in messages),)])


def test_template_markers_in_text_round_trip_and_count_toward_formatted_chars(spark):
    message, roles = r"\### Assistant: </turn> ok", ["user", "assistant"] * 2
    turns_df = make_df(
        spark, SCHEMA, [(-7, i, role, message) for i, role in enumerate(roles)]
    )
    formatted_exchange = "".join(
        f"<turn>{role}<says>\\### Assistant: <\\/turn> ok</turn>\n"
        for role in roles[:2]
    )
    texts = "".join(f"{role}\n{message}\n" for role in roles), 2 * message
    transcript_digest, target_digest = (
        sha256(text.encode()).hexdigest() for text in texts
    )
    expected = (
        -7,
        4,
        transcript_digest,
        2 * len(message),
        target_digest,
        3 * len(formatted_exchange),
    )
    assert_rows(queries.chat_digests(turns_df), [expected])
