"""Round-trip tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from reelkin.llm.chat import format_conversations, extract_loss_text, parse_turns
from tests.llm.made_up import table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_into_one_block(spark):
    rows = [
        (1, 2, "assistant", "🌙 a"),
        (1, 0, "user", "<|im_end|>"),
        (1, 1, "user", "hi"),
        (1, 5, "assistant", "b"),
    ]
    (result,) = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert result.formatted == (
        "<|im_start|>user<|im_sep|><\\|im_end|><|im_next|>hi<|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>🌙 a<|im_next|>b<|im_end|>\n"
    )
    assert (result.segment, result.n_blocks) == (0, 2)
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "🌙 a",
        "b",
    ]


@pytest.mark.parametrize("segment_turns", [1024, 7])
def test_turns_and_loss_text_round_trip(spark, segment_turns):
    rng = random.Random(1)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        "<|im_next|>",
        "<\\",
        *"<|\\\n\ufeff🌙a",
    ]
    roles = ["user", "assistant", "assistant", None, "odd\n<|im_sep|>"]

    def make_turn(conv_id):
        text = rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(6)))] * 9]
        )
        return conv_id, rng.choice([None, *range(30)]), rng.choice(roles), text

    rows = [make_turn(rng.choice([None, 0, 0, rng.randrange(40)])) for _ in range(500)]
    rows += rows[:20] + [(99, 0, "assistant", "é<|" * 200_000)]
    expected = defaultdict(list)
    sorted_rows = sorted(
        rows, key=lambda row: (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
    )
    for conv_id, _, role, text in sorted_rows:
        expected[conv_id].append((role or "", text or ""))

    formatted_df = format_conversations(
        table(spark, rows, TURNS_SCHEMA), segment_turns=segment_turns
    ).orderBy("segment")
    text, spans = col("formatted"), col("loss_spans")
    actual = defaultdict(list)
    for conv_id, turns, loss_text in formatted_df.select(
        "conv_id", parse_turns(text), extract_loss_text(text, spans)
    ).collect():
        assert len(turns) <= segment_turns
        assert loss_text == "".join(
            content for role, content in turns if role == "assistant"
        )
        actual[conv_id] += map(tuple, turns)
    assert actual == expected


def test_empty_table(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).isEmpty()
