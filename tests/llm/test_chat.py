"""Tests for chat formatting. All conversations and attachments are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from netweir.llm.chat import (
    PART_SCHEMA,
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_to_parts,
)
from tests.llm.samples import LONG_TEXT, EDGE_CASE_TEXTS, get_executed_plan


def make_text_turns(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumn("parts", text_to_parts(F.col("text")))


def make_typed_turns(spark, rows):
    return spark.createDataFrame(
        rows, f"conv_id long, turn long, role string, parts array<{PART_SCHEMA}>"
    )


def collect_parsed_segments(segments_df, template=ChatTemplate()):
    formatted = F.col("formatted")
    spans = F.col("loss_spans")
    parsed_columns = {
        "turns": parse_turns(formatted, template),
        "loss": extract_loss_text(formatted, spans, template),
    }
    return (
        segments_df.withColumns(parsed_columns).orderBy("conv_id", "segment").collect()
    )


def test_attachments_produce_ordered_placeholders_references_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "Is 😀 in "},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
        {"type": "text", "text": "<|image|>?"},
    ]
    assistant_parts = [
        {"text": "See "},
        {"type": "document", "uri": "cats.pdf", "pages": 3},
        {"type": "text", "text": "."},
    ]
    (row,) = collect_parsed_segments(
        format_conversations(
            make_typed_turns(
                spark,
                [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
            )
        )
    )
    assert row.formatted == (
        r"<|role|>user<|content|>Is 😀 in <|image|><|audio|><\|image|>?</s>"
        "<|role|>assistant<|content|>See <|document|>.</s>"
    )
    expected = [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 768),
    ]
    assert row.attachments == [
        (row.formatted.index(f"<|{kind}|>"), kind, *rest) for kind, *rest in expected
    ]
    assert (row.n_turns, row.attachment_tokens, row.loss) == (2, 809, "See .")


def test_handles_missing_and_invalid_parts(spark):
    parts = [
        None,
        {},
        {"type": "image", "width": -1},
        {"type": "audio", "seconds": float("nan")},
    ]
    parts += [{"type": "document"}, {"type": "smell", "uri": "rose"}]
    rows = [(1, 0, "assistant", None), (1, 1, "assistant", []), (1, 2, None, parts)]
    (row,) = collect_parsed_segments(
        format_conversations(make_typed_turns(spark, rows))
    )
    assert row.turns == [
        ("assistant", ""),
        ("assistant", ""),
        ("", "<|image|><|audio|><|document|><|attachment|>"),
    ]
    assert ([attachment.tokens for attachment in row.attachments], row.loss_spans) == (
        [256, 750, 256, 1],
        [],
    )


def test_control_string_split_across_parts_is_escaped(spark):
    parts = [{"text": "a<"}, {"text": None}, {"text": "/s>b"}]
    (row,) = collect_parsed_segments(
        format_conversations(make_typed_turns(spark, [(1, 0, "assistant", parts)]))
    )
    assert (row.formatted.count("</s>"), row.loss) == (1, "a</s>b")


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[WHO]", "[SAYS]", "$end", reserved=("</s>",))],
)
def test_arbitrary_text_and_roles_round_trip_without_marker_injection(spark, template):
    rng = random.Random(6)
    fragments = [
        *template.controls,
        *(control[1:] for control in template.controls),
        *"<[$\\\\\n é😀\ufeff\ufffe",
    ]

    def generate_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "<" + "\\" * 50_000 + "/s>",
        *(generate_adversarial_text() for _ in range(600)),
    ]
    rows = [
        (i % 7, i, rng.choice(["user", "assistant", generate_adversarial_text()]), text)
        for i, text in enumerate(texts)
    ]
    segments = collect_parsed_segments(
        format_conversations(make_text_turns(spark, rows[::-1]), template), template
    )
    assert len(segments) == 7
    for row in segments:
        expected_turns = [
            (role, text or "")
            for conv_id, _, role, text in rows
            if conv_id == row.conv_id
        ]
        assert row.turns == expected_turns
        assert row.loss == "".join(
            text for role, text in expected_turns if role == "assistant"
        )
        counts = [row.formatted.count(control) for control in template.controls]
        assert counts[:3] == [len(expected_turns)] * 3 and not any(counts[3:])


def test_long_conversation_is_split_into_segments_losslessly(spark):
    turns_df = make_text_turns(
        spark, [(1, turn, "assistant", f"t{turn}") for turn in range(25)]
    )
    (unsplit,), segments = collect_parsed_segments(
        format_conversations(turns_df)
    ), collect_parsed_segments(format_conversations(turns_df, segment_turns=10))
    assert [(row.segment, row.n_turns) for row in segments] == [
        (0, 10),
        (1, 10),
        (2, 5),
    ]
    assert "".join(row.formatted for row in segments) == unsplit.formatted
    assert "".join(row.loss for row in segments) == unsplit.loss


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, None, "system", "z"),
    ]
    turns_df = make_text_turns(spark, rows).withColumns(
        dict.fromkeys(["segment", "offset", "formatted"], F.lit("x"))
    )
    actual = [
        (row.conv_id, row.segment, row.turns)
        for row in collect_parsed_segments(format_conversations(turns_df))
    ]
    assert actual == [
        (None, None, [("system", "z")]),
        (None, 0, [("user", "a"), ("user", "a"), ("user", "b")]),
    ]
    assert format_conversations(turns_df.limit(0)).collect() == []


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        format_conversations(make_text_turns(spark, [(1, 0, "user", "hello")]))
    )
    assert plan.count("Exchange") == 1 and not re.search(
        "EvalPython|Arrow|Pandas", plan
    )


@pytest.mark.parametrize("turn_end", ["", "#", "##", "<\\e>", "<|role|>", "<|image|>x"])
def test_rejects_ambiguous_markers(turn_end):
    with pytest.raises(ValueError, match="confused"):
        ChatTemplate(turn_end=turn_end)
