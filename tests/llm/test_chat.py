"""Tests for chat formatting. All conversations are synthetic."""

import random

import pytest

from salescast.llm.chat import ChatTemplate, audit_formatted, format_conversations
from tests.llm import corpus, plain
from tests.support.compare import assert_same_rows, get_executed_plan

SCHEMA = "conv_id long, turn long, role string, text string"
TEXT_FRAGMENTS = [
    "<|",
    "|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "\\",
    "\n",
    "<",
    "|",
    ">",
    "s",
    "é",
    "😀",
    "<|assistant|>\n",
]


def build_expected_audit(conv_id, turns):
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        plain.sha256(full_text),
        len(assistant_text),
        plain.sha256(assistant_text),
    )


def test_formats_text_and_loss_spans(spark):
    rows = [
        (1, 1, "assistant", "Olé </s>"),
        (1, 0, "user", "😀\\"),
        (2, 0, "user", None),
    ]
    first, second = sorted(
        format_conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    )
    assert first.text == "<|user|>\n😀\\\\</s>\n<|assistant|>\nOlé <\\/s></s>\n"
    assert [first.text[start:end] for start, end in first.loss_spans] == ["Olé <\\/s>"]
    assert tuple(second) == (2, 0, "<|user|>\n</s>\n", [], True)


def test_control_strings_cannot_inject_turns(spark):
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 8)))

    conversations = {
        id: [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(4)
        ]
        for id in range(300)
    }
    conversations[300] = [
        ("assistant", text or "")
        for text in [*corpus.EDGE_CASE_TEXTS, corpus.generate_text(0, 500_000)]
    ]
    rows = [
        (id, index, *turn)
        for id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA)
    )
    for row in formatted_df.collect():
        assert ChatTemplate().parse(row.text) == conversations[row.conv_id]
        assert (
            row.text.count("</s>") == len(conversations[row.conv_id])
            and "[INST]" not in row.text
        )
    assert_same_rows(
        audit_formatted(formatted_df).drop("formatted_chars"),
        [build_expected_audit(*conv) for conv in conversations.items()],
    )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    turns = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (1, None, None),
        (0, "user", "a"),
    ]
    values = [(conv_id, *turn, "clash") for conv_id in (1, None) for turn in turns]
    turns_df = spark.createDataFrame(values, f"{SCHEMA}, part string")
    expected = [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    for turns_per_part in (2, 256):
        result_df = audit_formatted(
            format_conversations(turns_df, turns_per_part=turns_per_part)
        )
        assert_same_rows(
            result_df.drop("formatted_chars"),
            [build_expected_audit(1, expected), build_expected_audit(None, expected)],
        )


def test_long_conversation_is_split_into_bounded_parts(spark, as_if_large):
    turns = [
        ("assistant" if index % 2 else "user", f"turn {index}")
        for index in range(2_000)
    ]
    turns_df = spark.createDataFrame(
        [(5, 7 * index, *turn) for index, turn in enumerate(turns)], SCHEMA
    )
    formatted_df = format_conversations(turns_df)
    parts = sorted(formatted_df.collect())
    assert [part.text.count("</s>") for part in parts] == [256] * 7 + [208]
    assert_same_rows(
        audit_formatted(formatted_df),
        [(*build_expected_audit(5, turns), sum(len(part.text) for part in parts))],
    )


def test_short_and_long_conversations_are_each_formatted_once(spark, settings):
    conversations = {
        size: [("assistant", f"turn {index}") for index in range(size)]
        for size in range(1, 8)
    }
    rows = [
        (id, index, *turn)
        for id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), turns_per_part=3
    )
    assert_same_rows(
        formatted_df.filter("is_whole").select("conv_id"), [(1,), (2,), (3,)]
    )
    assert_same_rows(
        audit_formatted(formatted_df).drop("formatted_chars"),
        [build_expected_audit(*conv) for conv in conversations.items()],
    )
    with settings({"spark.sql.adaptive.enabled": "false"}):
        # The short and long conversation branches are each formatted once and parsed once.
        assert get_executed_plan(audit_formatted(formatted_df)).count("MapInArrow") == 4


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_formatted(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


def test_rejects_template_that_allows_delimiter_injection():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(after_text="\n")
