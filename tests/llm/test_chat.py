"""Round-trip tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from platemart.llm.chat import format_conversations, round_trip_digests, text_parts
from platemart.llm.chat_parts import PART_COLUMNS, Text
from platemart.llm.chat_template import (
    CONTROL_STRINGS,
    ChatStyle,
    ConversationFlattener,
    escape,
    parse_turns,
    unescape,
)
from tests.llm.support import EDGE_CASE_TEXTS, table_rows, with_extra_columns
from tests.support import row_multiset, make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TYPED_TURNS_SCHEMA = (
    f"conv_id bigint, turn bigint, role string, parts array<struct<{PART_COLUMNS}>>"
)


def reference_digests(rows: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        digests.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return digests


def test_escaping_prevents_control_string_injection_across_parts():
    rng = random.Random(0)
    fragments = [
        *CONTROL_STRINGS,
        *(control[1:] for control in CONTROL_STRINGS),
        *"[[<<\\\\\\\n x",
    ]
    for _ in range(2000):
        role, text = (
            "".join(rng.choices(fragments, k=rng.randrange(length)))
            for length in (3, 12)
        )
        assert unescape(escape(text)) == text and not any(
            control in escape(text) for control in CONTROL_STRINGS
        )
        flattener = ConversationFlattener(ChatStyle())
        split_index = rng.randint(0, len(text))
        for speaker in (role, "assistant"):
            flattener.add_turn(
                speaker, [Text(text[:split_index]), Text(text[split_index:])]
            )
        assert list(parse_turns(flattener.formatted)) == [
            (role, text),
            ("assistant", text),
        ]


def test_plain_text_is_not_escaped_and_text_outside_turns_is_rejected():
    assert escape(r"a[0] < b \n <b>") == r"a[0] < b \n <b>"
    with pytest.raises(ValueError):
        list(parse_turns("[INST]hi[/INST] stray"))


def test_attachments_become_ordered_placeholders_excluded_from_loss(spark):
    question = [
        {"kind": "text", "text": "Compare "},
        {"kind": "image", "uri": "a.png", "width": 57, "height": 28},
        None,
        {"kind": "audio", "uri": "b.wav", "seconds": 1.5},
        {"kind": "document", "uri": "c.pdf", "pages": 2},
        {"kind": "spreadsheet", "uri": "d.ods"},
        {"text": " <|image|>"},
    ]
    answer = [
        {"kind": "text", "text": "Sé"},
        {"kind": "audio", "seconds": float("nan")},
        {"text": "e"},
    ]
    turns_df = make_df(
        spark,
        TYPED_TURNS_SCHEMA,
        [(1, 1, "assistant", answer), (1, 0, "user", question), (1, 2, "tool", None)],
    )
    (row,) = format_conversations(turns_df, ChatStyle(loss_on_closers=True)).collect()
    assert row.formatted == (
        r"[INST]Compare <|image|><|audio|><|document|><|document|> <\|image|>[/INST]"
        "<s>Sé<|audio|>e</s>[ROLE]tool[SAYS][/ROLE]"
    )
    expected_attachments = [
        ("a.png", 3),
        ("b.wav", 38),
        ("c.pdf", 512),
        ("d.ods", 256),
        (None, 25),
    ]
    assert [
        (part.uri, part.n_tokens) for part in row.attachments
    ] == expected_attachments and row.attachment_tokens == 834
    assert all(
        row.formatted.startswith(f"<|{part.kind}|>", part.start)
        for part in row.attachments
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_spans] == [
        "Sé",
        "e",
        "</s>",
    ]


def test_edge_case_long_tied_and_duplicate_turns_round_trip(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[1:])
    ]
    rows += [
        (2, 0, "assistant", "b"),
        (2, 0, "assistant", "a"),
        (2, 0, "assistant", "a"),
        (2, None, None, "last"),
    ]
    rows += [
        (None, 0, "assistant", "</s>[INST] ok [/INST]" * 50_000),
        (None, -50, "narrator", "first"),
    ]
    rows += [(3, turn, "assistant", str(turn)) for turn in range(3000)]
    turns_df = make_df(spark, TURNS_SCHEMA, random.Random(1).sample(rows, len(rows)))
    digests_df = round_trip_digests(
        with_extra_columns(turns_df, "parts", "segment", "long_id"), segment_turns=20
    )
    assert row_multiset(digests_df.drop("formatted_chars")) == row_multiset(
        reference_digests(rows)
    )
    assert round_trip_digests(turns_df.limit(0)).isEmpty()


def test_segments_fill_to_size_limit_regardless_of_turn_numbers(spark, no_broadcast):
    turns_by_conv = {
        1: [7] * 45,
        None: [None] * 45,
        2: range(0, 45_000_000, 1_000_000),
        3: range(0, 20_000, 1000),
    }
    rows = [
        (conv_id, turn, "user", str(n % 3))
        for conv_id, turns in turns_by_conv.items()
        for n, turn in enumerate(turns)
    ]
    turns_df = (
        make_df(spark, TURNS_SCHEMA, rows)
        .repartition(5)
        .withColumn("parts", text_parts("text"))
    )
    segments = format_conversations(
        with_extra_columns(turns_df, "key", "rank", "first"), segment_turns=20
    ).collect()
    full_text_by_conv = {
        row.conv_id: row.formatted for row in format_conversations(turns_df).collect()
    }
    for conv_id in turns_by_conv:
        conv_segments = sorted(
            (row for row in segments if row.conv_id == conv_id),
            key=lambda row: row.segment,
        )
        assert [(row.segment, row.n_turns) for row in conv_segments] == list(
            enumerate([20] if conv_id == 3 else [20, 20, 5])
        )
        assert (
            "".join(row.formatted for row in conv_segments)
            == full_text_by_conv[conv_id]
        )


def test_sample_conversations_round_trip(spark, sample_data):
    rows = [
        tuple(row.values())
        for row in table_rows(sample_data / "sf0.01", "conversations")
    ]
    assert row_multiset(
        round_trip_digests(make_df(spark, TURNS_SCHEMA, rows)).drop("formatted_chars")
    ) == row_multiset(reference_digests(rows))
