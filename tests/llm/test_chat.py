"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from chargesift.llm.chat import (
    STANDARD_TEMPLATE,
    ChatTemplate,
    format_conversations,
    extract_loss_span_texts,
    parse_turns,
)
from chargesift.llm.corpus import TABLE_SCHEMAS
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text
from tests.support import get_executed_plan, make_df, records

TURNS = TABLE_SCHEMAS["conversations"]


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    turns = [
        (1, 2, "assistant", "Or </turn>."),
        (1, 0, "user", "Hi 😀 <b>"),
        (1, 1, "assistant", "Yes."),
    ]
    formatted = format_conversations(
        make_df(spark, turns, TURNS).withColumn("part", lit("mine"))
    )
    [row] = records(formatted)
    assert (
        row["text"]
        == "<turn>user<text>Hi 😀 <b></turn>\n<turn>assistant<text>Yes.<more>Or <\\/turn>.</turn>\n"
    )
    assert [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]] == [
        "Yes.",
        "Or <\\/turn>.",
    ]
    assert (
        "Python" not in get_executed_plan(formatted)
        and get_executed_plan(formatted).count("Exchange") == 1
    )


@pytest.mark.usefixtures("either_group_size")
@pytest.mark.parametrize(
    "template",
    [STANDARD_TEMPLATE, ChatTemplate("<|start|>", "<|sep|>", "<|+|>", "<|end|>")],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    markers = [template.begin, template.body, template.more, template.end]
    fragments = [
        *markers,
        *(marker[1:] for marker in markers),
        "<",
        "<\\",
        "\\",
        "\n",
        "$1",
        "é",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(300)
    ]
    roles = ["user", "assistant", "assistant", None, f"x{template.body}\n"]
    turns = [
        (
            rng.choice([1, 2, None]),
            rng.choice([None, *range(-3, 40)]),
            rng.choice(roles),
            text,
        )
        for text in [*adversarial_texts, *EDGE_CASE_TEXTS, generate_text(100_000, 1)]
    ]
    turns += turns[:20]
    parts = records(
        format_conversations(make_df(spark, turns, TURNS), template, part_turns=16)
        .orderBy(asc_nulls_last("part"))
        .select(
            "conv_id",
            parse_turns(col("text"), template).alias("turns"),
            extract_loss_span_texts(col("text"), col("loss_spans"), template).alias(
                "masked"
            ),
        )
    )
    for conv_id in (1, 2, None):
        conv_turns = [
            (turn is None, turn or 0, role or "", text or "")
            for key, turn, role, text in turns
            if key == conv_id
        ]
        expected, rows = [turn[2:] for turn in sorted(conv_turns)], [
            row for row in parts if row["conv_id"] == conv_id
        ]
        assert {len(row["turns"]) for row in rows[:-1]} == {16}
        assert [
            (turn["role"], turn["text"]) for row in rows for turn in row["turns"]
        ] == expected
        assert [text for row in rows for text in row["masked"]] == [
            text for role, text in expected if role == "assistant"
        ]


def test_empty_input(spark):
    assert format_conversations(make_df(spark, [], TURNS)).collect() == []


def test_rejects_markers_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="angle brackets"):
        ChatTemplate(begin="### ")
