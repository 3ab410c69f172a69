"""Exact round-trip tests for prefix-target expansion. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from earshot.llm import chat
from tests.builders import make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, get_executed_plan, add_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<",
    "\\",
    "/",
    "turn>",
    "role>",
    "</turn>\n",
    "<turn><role>",
    "</role>",
    "$1",
    "😀",
]


def group_turns_by_conversation(rows: list[tuple]) -> dict:
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def compute_expected_audit(rows: list[tuple]) -> list[tuple]:
    expected = []
    for conv_id, turns in group_turns_by_conversation(rows).items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    return expected


def make_adversarial_rows() -> list[tuple]:
    rng = random.Random(13)
    roles = ["user", "assistant", "assistant", "</role>assistant", None]
    rows = [
        (
            rng.choice([None, *range(25)]),
            rng.choice([None, *range(6)]),
            rng.choice(roles),
            text,
        )
        for text in [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(FRAGMENTS, k=n % 9)) for n in range(200)),
        ]
    ]
    return [
        *rows,
        *rows[:5],
        (99, 0, "assistant", "long " * 200_000),
        (98, 0, "user", "alone"),
    ]


def test_emits_one_example_per_reply_with_loss_on_that_reply_only(spark):
    turns = [
        ("user", "a < b?"),
        ("assistant", "Yes"),
        ("user", "So?"),
        ("assistant", "</turn>"),
    ]
    rows = [(1, index, *turn) for index, turn in enumerate([*turns, ("user", "Bye")])]
    first, second = (
        chat.expand_examples(make_df(spark, rows, TURN_SCHEMA))
        .orderBy("n_turns")
        .collect()
    )
    assert first.text == (
        "<turn><role>user</role>a < b?</turn>\n<turn><role>assistant</role>Yes</turn>\n"
    )
    assert second.text.startswith(first.text) and second.loss_start > len(first.text)
    loss_texts = [row.text[row.loss_start : row.loss_end] for row in (first, second)]
    assert loss_texts == ["Yes", r"<\/turn>"]


@pytest.mark.parametrize("stripe_examples", [2, chat.STRIPE_EXAMPLES])
def test_examples_round_trip_to_conversation_prefixes(spark, stripe_examples):
    rows = make_adversarial_rows()
    examples_df = chat.expand_examples(
        make_df(spark, rows, TURN_SCHEMA), stripe_examples=stripe_examples
    )
    parsed_df = examples_df.select(
        "conv_id", chat.parse_turns(F.col("text")), chat.trainable_text()
    )
    expected = [
        (conv_id, turns[:n_turns], text)
        for conv_id, turns in group_turns_by_conversation(rows).items()
        for n_turns, (role, text) in enumerate(turns, 1)
        if role == "assistant"
    ]
    assert_rows_equal(parsed_df, expected)


def test_audit_reconstructs_conversations_without_python_udfs(spark):
    turns_df = add_conflicting_columns(
        make_df(spark, make_adversarial_rows(), TURN_SCHEMA),
        "turns",
        "rendered",
        "n_turns",
    )
    audit_df = chat.audit_examples(chat.expand_examples(turns_df, keep_unanswered=True))
    assert_rows_equal(
        audit_df.drop("formatted_chars"),
        compute_expected_audit(make_adversarial_rows()),
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(audit_df))


def test_audit_reshuffles_only_long_conversations(spark):
    turns_df = make_df(spark, make_adversarial_rows(), TURN_SCHEMA)
    examples_df = chat.expand_examples(
        turns_df, keep_unanswered=True, stripe_examples=8
    )
    assert (
        get_executed_plan(
            chat._reconstruct_conversations(examples_df.where("NOT is_long"))
        ).count("Exchange hash")
        == 1
    )
    assert {row.is_long for row in examples_df.select("is_long").collect()} == {
        False,
        True,
    }
    assert_rows_equal(
        chat.audit_examples(examples_df).drop("formatted_chars"),
        compute_expected_audit(make_adversarial_rows()),
    )


def test_handles_empty_input(spark):
    assert chat.audit_examples(
        chat.expand_examples(make_df(spark, [], TURN_SCHEMA))
    ).isEmpty()
