"""Test the prefixes, loss masks and round trips of chat training examples. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fieldmetrics.llm import chat
from fieldmetrics.llm.tables import read_table
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, table
from tests.sessions import MULTI_PARTITION_CONF, settings

TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hi \U0001f525"),
    (1, 2, "assistant", "Hello"),
    (1, 3, "user", "</s>[REPLY] Yes"),
    (1, 4, "assistant", "No"),
    (1, 5, "user", "Bye"),
    (2, 0, "user", "Anyone?"),
]


def compute_digests(rows: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    return digests


def test_creates_one_example_per_reply_with_only_that_reply_trainable(spark):
    first = "<s>[SYS] Be brief. [/SYS][INST] Hi \U0001f525 [/INST][REPLY] Hello</s>"
    second = first + "[INST] <\\/s>[\\REPLY] Yes [/INST][REPLY] No</s>"
    assert_rows_equal(
        chat.expand_conversations(table(spark, "conversations", TURNS)),
        [
            (1, 3, False, 0, first, first.index("Hello"), 5),
            (1, 5, True, 0, second, second.index("No"), 2),
        ],
    )


def test_supports_training_on_end_marker_and_keeping_unanswered_turns(spark):
    turns_df = table(spark, "conversations", TURNS)
    examples_df = chat.expand_conversations(
        turns_df, keep_unanswered=True, train_end_marker=True
    )
    assert_rows_equal(
        examples_df.select("conv_id", "n_turns", chat.trainable_text()),
        [(1, 3, "Hello</s>"), (1, 5, "No</s>"), (1, 6, ""), (2, 1, "")],
    )


def make_edge_case_turns() -> list[tuple]:
    rng = random.Random(0)
    markers = [
        *sum(chat.ROLE_MARKERS.values(), ()),
        *chat.FALLBACK_ROLE_MARKERS,
        chat.BOS_TOKEN,
    ]
    fragments = [
        *markers,
        "[",
        "<",
        "\\",
        "INST]",
        "/s>",
        "[\\INST]",
        " ",
        "\n",
        "$1",
        "é",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    roles = ["user", "assistant", "assistant", "system", "tool", "Assistant", None]
    rows = [
        (
            rng.choice([None, *range(30)]),
            rng.choice([None, *range(8)]),
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for _ in range(500)
    ]
    rows += [
        (40, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ] + rows[:20]
    return rows + [
        (41, turn, ("user", "assistant")[turn % 2], str(turn)) for turn in range(300)
    ]


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rows = make_edge_case_turns()
    examples_df = chat.expand_conversations(
        table(spark, "conversations", rows), keep_unanswered=True
    )
    assert_rows_equal(
        chat.compute_audit_digests(examples_df).drop("formatted_chars"),
        compute_digests(rows),
    )
    assert examples_df.filter(
        F.size(chat.parse_turns(F.col("text"))) != F.col("n_turns")
    ).isEmpty()


@pytest.mark.parametrize("keep_unanswered", [False, True])
def test_splits_long_conversations_into_bounded_parts_losslessly(
    spark, keep_unanswered
):
    rows = make_edge_case_turns() + [(42, turn, "user", "Hello?") for turn in range(40)]
    turns_df = table(spark, "conversations", rows)

    def concat_parts(examples_df) -> dict:
        texts = defaultdict(lambda: ("", ""))
        for row in (
            examples_df.withColumn("reply", chat.trainable_text())
            .orderBy("part")
            .collect()
        ):
            text, reply = texts[row[:3]]
            texts[row[:3]] = text + row.text, reply + row.reply
        return texts

    with settings(spark, MULTI_PARTITION_CONF):
        parts_df = chat.expand_conversations(turns_df, keep_unanswered, part_turns=16)
    assert concat_parts(parts_df) == concat_parts(
        chat.expand_conversations(turns_df, keep_unanswered)
    )
    assert parts_df.agg(F.max(F.size(chat.parse_turns(F.col("text"))))).first()[0] == 16
    if keep_unanswered:
        assert_rows_equal(
            chat.compute_audit_digests(parts_df).drop("formatted_chars"),
            compute_digests(rows),
        )


def test_stored_conversations_round_trip(spark, sample_dir):
    examples_df = chat.expand_conversations(
        read_table(spark, sample_dir, "conversations"), keep_unanswered=True
    )
    rows = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert_rows_equal(
        chat.compute_audit_digests(examples_df).drop("formatted_chars"),
        compute_digests(rows),
    )
