"""Tests for chat formatting round trips and turn order validation. All conversations are synthetic."""

from __future__ import annotations

import random

import pytest

from staymart.llm import jobs
from staymart.llm.chat import START, Role, Template, format_conversations
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.brute_force import checksum

CHAT_SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING"


def test_loss_mask_includes_only_assistant_text(spark):
    turns_df = make_df(
        spark,
        CHAT_SCHEMA,
        [(1, 2, "assistant", "a</s>"), (1, 0, "system", None), (1, 1, "user", "b\\")],
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == "<s>[SYS][/SYS][INST]b\\\\[/INST][REPLY]a<\\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == ["a<\\/s>"]
    (row,) = format_conversations(turns_df, Template(train_on_closing=True)).collect()
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a<\\/s>",
        "</s>",
    ]


def test_arbitrary_turns_round_trip_exactly(spark):
    rng = random.Random(8)
    fragments = [
        *Template().markers,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "\r",
        " ",
        "😀",
        "$1",
        "a",
    ]
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "judge",
        "[TEXT]\\",
        START,
        "",
        None,
    ]
    texts = [
        None,
        "x" * 500_000,
        *("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(1500)),
    ]
    conv_ids = [None, *range(30), *[99] * 15]
    turn_numbers = [None, *range(-300, 700, 7)]
    rows = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    rows += rows[:20]

    expected = []
    for conv_id in set(conv_ids):
        conv_turns = (row[1:] for row in rows if row[0] == conv_id)
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in conv_turns
        )
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        expected.append(
            (
                conv_id,
                len(conv_turns),
                checksum(transcript),
                len(assistant_text),
                checksum(assistant_text),
            )
        )
    turns_df = make_df(spark, CHAT_SCHEMA, rows).selectExpr(
        "*", "1 AS part", "'x' AS segments"
    )
    assert_same_rows(
        jobs.chat_round_trip(turns_df).drop("formatted_chars", "order_errors"), expected
    )


@pytest.mark.parametrize("turns_per_part", [1, 3, 256])
def test_turn_order_is_validated_across_parts(spark, turns_per_part):
    expected = {
        "suaua": (0, None),
        "uatta": (0, None),
        "au": (1, 0),
        "uauua": (1, 3),
        "uasu": (1, 2),
        "uxa": (2, 1),
    }
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "stranger",
    }
    rows = [
        (sequence, turn, role_names[code], "hi")
        for sequence in expected
        for turn, code in enumerate(sequence)
    ]
    turns_df = make_df(spark, CHAT_SCHEMA.replace("BIGINT", "STRING"), rows)
    parts = format_conversations(turns_df, turns_per_part=turns_per_part).collect()
    for sequence, (num_errors, first_error) in expected.items():
        conv_parts = [part for part in parts if part.conv_id == sequence]
        assert sum(part.order_errors for part in conv_parts) == num_errors
        assert (
            min(
                (part.first_error for part in conv_parts if part.order_errors),
                default=None,
            )
            == first_error
        )
        assert sum(part.text.startswith("<s>") for part in conv_parts) == 1


def test_empty_input_returns_no_conversations(spark):
    assert jobs.chat_round_trip(make_df(spark, CHAT_SCHEMA, [])).isEmpty()


@pytest.mark.parametrize("opening", ["[ROLE]", "<s>x", "]x", "##", "a\\b", "x"])
def test_rejects_markers_vulnerable_to_injection(opening):
    with pytest.raises(ValueError):
        Template(roles=(Role("user", opening, "[/U]", (START,)),))
