"""Tests for chat formatting. All chat turns are synthetic."""

import random

from pyspark.sql.functions import col

from ledgerwatch.llm.chat import format_chats, extract_loss_text, parse_turns
from ledgerwatch.llm.chat_parts import PARTS_TYPE, ChatTemplate
from tests.llm.corpus import EDGE_CASE_TEXTS, has_python_operator
from tests.support import get_physical_plan

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_segments(segments_df):
    loss_text = extract_loss_text(col("formatted"), col("loss_spans"))
    rows = segments_df.withColumns(
        {"turns": parse_turns("formatted"), "loss": loss_text}
    ).collect()
    return sorted(rows, key=lambda row: (row.conv_id or 0, row.segment))


def test_multimodal_parts_yield_ordered_placeholders_attachments_and_token_counts(
    spark,
):
    user_parts = [
        {"type": "text", "text": "Sée <"},
        {"type": None, "text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 2.0},
    ]
    assistant_parts = [
        {"text": "Here"},
        {"type": "document", "uri": "c.pdf"},
        {"text": "!"},
    ]
    rows = [
        (1, 2, "assistant", assistant_parts),
        (1, 1, "user", user_parts),
        (1, 3, "user", None),
    ]
    turns_df = spark.createDataFrame(
        rows, f"conv_id int, turn int, role string, content {PARTS_TYPE}"
    )
    (row,) = collect_segments(format_chats(turns_df, col("content")))

    assert row.formatted == (
        "<|start|>user<|message|>Sée &#60;|image|><|image|><|audio|><|end|>"
        "<|start|>assistant<|message|>Here<|document|>!<|end|><|start|>user<|message|><|end|>"
    )
    assert [tuple(attachment) for attachment in row.attachments] == [
        (row.formatted.index("<|image|>"), "image", "a.png", 85 + 4 * 170),
        (row.formatted.index("<|audio|>"), "audio", "b.wav", 50),
        (row.formatted.index("<|document|>"), "document", "c.pdf", 256),
    ]
    assert row.n_tokens == 3 * 4 + (2 + 2 + 1 + 1) + 765 + 50 + 256
    assert row.loss == "Here!"


def test_long_conversation_with_control_tokens_round_trips_through_segments(tiny_tasks):
    rng = random.Random(11)
    fragments = [*ChatTemplate().controls(), "&#60;", "&#38;", "$1", *"&#<[|\\𝄞\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]
    messages = [
        (rng.choice(["user", "assistant", "<|end|>"]), text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    turns_df = tiny_tasks.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(messages)][::-1], SCHEMA
    )
    segments = collect_segments(format_chats(turns_df, segment_chars=2000))

    assert len(segments) > 5
    assert [tuple(t) for row in segments for t in row.turns] == [
        (r, t or "") for r, t in messages
    ]
    assert "".join(row.loss for row in segments) == "".join(
        text or "" for role, text in messages if role == "assistant"
    )
    formatted = "".join(row.formatted for row in segments)
    assert formatted.count("<|") == 3 * len(messages)
    assert "</s>" not in formatted and "[INST]" not in formatted


def test_orders_nulls_ties_and_duplicate_rows_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, 5, None, None),
    ]
    turns_df = spark.createDataFrame(
        [*rows, rows[1], (None, 0, "user", "lost")], SCHEMA
    )
    formatted_df = format_chats(turns_df.selectExpr("*", "0 AS pieces", "0 AS segment"))

    assert [
        (row.conv_id, [turn.text for turn in row.turns])
        for row in collect_segments(formatted_df)
    ] == [
        (None, ["lost"]),
        (1, ["", "a", "b", "b", "last"]),
    ]
    assert not has_python_operator(get_physical_plan(formatted_df))
    assert format_chats(turns_df.limit(0)).collect() == []
