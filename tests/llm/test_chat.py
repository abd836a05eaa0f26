"""Formatting conversations and reading them back. All turns are made up for the tests."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from hazeline.llm import chat
from hazeline.llm.chat_template import (
    PlaceholderExpansion,
    TranscriptBuilder,
    extract_loss_text,
    parse_turns,
)
from tests.compare import collect_sorted_rows

INJECTION_FRAGMENTS = [
    "</s>",
    "<s>",
    "[INST]",
    "[/IN",
    "ST]",
    "[/ROLE]",
    "[IMAGE]",
    "&#91;",
    "&",
    "#38;",
    "[",
]
TEXT = st.lists(st.sampled_from([*INJECTION_FRAGMENTS, "é", "\n"]), max_size=8).map(
    "".join
)
ROLE = st.one_of(st.sampled_from(["system", "user", "assistant"]), TEXT)


@pytest.fixture
def turns(spark):
    def create_turns(*rows):
        schema = "conv_id long, turn long, role string, text string"
        df = spark.createDataFrame(list(rows), schema)
        return df.withColumns({"parts": chat.text_parts(), "section": lit("clash")})

    return create_turns


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(ROLE, st.lists(TEXT, max_size=3))))
def test_text_and_roles_cannot_inject_template_markers(conversation):
    builder = TranscriptBuilder(PlaceholderExpansion())
    for role, texts in conversation:
        builder.add_turn(role, [{"type": "text", "text": text} for text in texts])
    formatted = "".join(builder.pieces)
    expected_turns = [(r, "".join(t)) for r, t in conversation]
    assert list(parse_turns(formatted)) == expected_turns
    assert "[IMAGE]" not in formatted
    spans = [{"start": start, "stop": stop} for start, stop in builder.loss_spans]
    assert extract_loss_text(formatted, spans) == "".join(
        t for r, t in expected_turns if r == "assistant"
    )


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    user_parts = [
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "text", "text": "😀?"},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        None,
        {"type": "video"},
    ]
    assistant_parts = [
        {"text": "See "},
        {"type": "document", "uri": "c.pdf", "pages": 2},
        {"text": "."},
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    schema = f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
    (row,) = chat.format_conversations(spark.createDataFrame(rows, schema)).collect()
    assert row.text == (
        "<s>[INST][IMAGE]😀?[AUDIO][FILE][/INST][REPLY]See [DOCUMENT].</s>[ROLE]tool[/ROLE][/TURN]"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["See ", "."]
    assert list(map(tuple, row.attachments)) == [
        ("image", "a.png", 9, 3),
        ("audio", "b.wav", 18, 38),
        ("video", None, 25, 1),
        ("document", "c.pdf", 49, 1024),
    ]
    assert row.attachment_tokens == 1066


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(turns):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
    ]
    formatted_df = chat.format_conversations(
        turns(*rows, rows[1], (None, 0, None, None))
    )
    (audit_row,) = chat.audit(formatted_df).collect()
    assert audit_row.n_turns == 5
    assert (
        audit_row.turns_sha256
        == sha256(b"\n\nuser\na\nuser\nb\nuser\nb\nuser\nlast\n").hexdigest()
    )
    assert chat.audit(chat.format_conversations(turns())).isEmpty()


def test_large_conversation_segments_concatenate_to_full_transcript(turns):
    rows = [
        (7, turn, ("user", "assistant")[turn % 2], f"</s>{turn}")
        for turn in range(5, 400)
    ]
    turns_df = turns(*rows, (7, 400, "assistant", "x" * 300_000))
    unsegmented_df = chat.format_conversations(turns_df)
    segmented_df = chat.format_conversations(
        turns_df, section_turns=50, segment_chars=300
    )
    segments = collect_sorted_rows(segmented_df, "section", "segment", "text")
    assert len(segments) > 20
    assert [("".join(text for *_, text in segments),)] == collect_sorted_rows(
        unsegmented_df, "text"
    )
    (audit_row,) = chat.audit(segmented_df).collect()
    expected_loss_text = (
        "".join(text for *_, role, text in rows if role == "assistant") + "x" * 300_000
    )
    assert (audit_row.n_turns, audit_row.loss_chars) == (396, len(expected_loss_text))
    assert audit_row.loss_sha256 == sha256(expected_loss_text.encode()).hexdigest()
