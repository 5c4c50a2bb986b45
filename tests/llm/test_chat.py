"""Tests for chat template formatting and parsing. All conversations are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from meterlake.llm.chat import format_conversations, parse_messages, extract_loss_text
from tests.comparison import get_physical_plan
from tests.llm import corpora

CHAT_SCHEMA = "conv_id long, turn long, role string, text string"
INJECTION_FRAGMENTS = [
    "### ",
    "#",
    "assistant",
    ": ",
    "</turn>",
    "</part>",
    "</",
    "turn>",
    "\n",
    "&",
    "&amp;",
    "end;",
    "\\",
    "😀",
]


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [
        (1, 3, "assistant", "Yes."),
        (1, 1, "user", "Hi"),
        (1, 2, "user", "### A & B?"),
        (1, 4, "assistant", "Bye"),
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, CHAT_SCHEMA))
    (row,) = formatted_df.collect()
    assert (
        row.formatted
        == "### user: Hi</part>\n&start; A &amp; B?</turn>\n### assistant: Yes.</part>\nBye</turn>\n"
    )
    assert [segment.text for segment in row.segments if segment.loss] == ["Yes.", "Bye"]
    assert "EvalPython" not in get_physical_plan(formatted_df)


def test_messages_round_trip_with_adversarial_content(spark):
    rng = random.Random(6)

    def generate_injection():
        return "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(6)))

    def generate_role():
        return rng.choice(
            ["user", "assistant", "assistant", None, generate_injection()]
        )

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(6)]),
            generate_role(),
            generate_injection(),
        )
        for _ in range(600)
    ]
    rows += rows[:50] + [(7, 9, "assistant", text) for text in corpora.EDGE_CASE_TEXTS]
    conflicting_columns = {
        name: F.lit(0) for name in ("messages", "starts", "segments", "formatted")
    }
    formatted_df = format_conversations(
        spark.createDataFrame(rows, CHAT_SCHEMA).withColumns(conflicting_columns)
    )
    actual = formatted_df.select(
        "conv_id",
        parse_messages(F.col("formatted")),
        extract_loss_text(F.col("segments")),
    ).collect()

    assert len(actual) == len({row[0] for row in rows})
    for conv_id, messages, loss_text in actual:
        conv_rows = (row[1:] for row in rows if row[0] == conv_id)
        expected = sorted(
            (-1 if turn is None else turn, role or "", text or "")
            for turn, role, text in conv_rows
        )
        assert messages == [(role, text) for _, role, text in expected]
        assert loss_text == "".join(
            text for _, role, text in expected if role == "assistant"
        )


def test_splits_long_conversation_into_samples(spark):
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    messages_df = spark.range(5000).selectExpr(
        "1 AS conv_id", "id AS turn", role_expr, "id AS text"
    )
    samples = (
        format_conversations(messages_df, turns_per_sample=100)
        .orderBy("sample")
        .collect()
    )
    assert len(samples) == 50
    assert (
        "".join(sample.formatted for sample in samples)
        == format_conversations(messages_df).first().formatted
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(spark.createDataFrame([], CHAT_SCHEMA)).collect() == []
