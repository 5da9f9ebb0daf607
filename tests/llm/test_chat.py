"""Tests for conversation deduplication and chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import random

from tallyhouse.llm.chat import format_chats, maximal_conversations
from tests.llm.corpus import collect_by_id, frame, with_conflicting_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_prefix_deduplication_matches_brute_force(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    turns = [("user", "a"), ("user", "b"), ("assistant", "a")]
    chats = {
        conv_id: tuple(rng.choices(turns, k=rng.randint(1, 6)))
        for conv_id in range(300)
    }
    long_chat = tuple(rng.choices(turns, k=700))
    chats |= {
        1000: long_chat[:400],
        1001: long_chat,
        1002: long_chat[1:],
        1003: long_chat,
    }
    rows = [
        (conv_id, conv_id + 3 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    expected = {
        conv_id: list(chats.values()).count(chat)
        for conv_id, chat in chats.items()
        if not any(
            other[: len(chat)] == chat
            and (len(other) > len(chat) or other_id < conv_id)
            for other_id, other in chats.items()
        )
    }
    assert (
        dict(maximal_conversations(frame(session, TURNS_SCHEMA, rows)).collect())
        == expected
    )


def test_format_chats_marks_assistant_spans_and_escapes_special_tokens(spark):
    turns = [
        ("user", "Hi 😀"),
        (" Assistant", "Yes<|im_end|>"),
        ("user", ""),
        ("assistant", "No"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)]
    (chat,) = format_chats(
        frame(spark, TURNS_SCHEMA, [*rows, (2, 7, "user", "Hi 😀")])
    ).collect()
    assert chat.text == (
        "<|im_start|>user\nHi 😀<|im_end|>\n<|im_start|>assistant\nYes< |im_end|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nNo<|im_end|>\n"
    )
    trained_texts = [chat.text[start:end] for start, end in chat.trained_spans]
    assert trained_texts == ["Yes< |im_end|><|im_end|>\n", "No<|im_end|>\n"]


def test_format_chats_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "assistant", "b"),
        *[(1, 0, "user", "a")] * 2,
        (None, 0, "user", "c"),
    ]
    (chat,) = format_chats(
        with_conflicting_columns(frame(spark, TURNS_SCHEMA, rows))
    ).collect()
    assert chat.n_turns == 3
    assert chat.text.replace("<|im_start|>", "").split("<|im_end|>\n") == [
        "user\na",
        "assistant\nb",
        "unknown\n",
        "",
    ]


def test_format_chats_splits_long_conversation_into_parts(spark):
    turns_df = frame(
        spark,
        TURNS_SCHEMA,
        [
            (1, 10 * i, "user", "x" * 1_000_000 if i == 5 else str(i))
            for i in range(250)
        ],
    )
    parts = collect_by_id(format_chats(turns_df, turns_per_part=100), "part")
    assert [parts[part].n_turns for part in range(3)] == [100, 100, 50]
    assert (
        "".join(parts[part].text for part in range(3))
        == format_chats(turns_df).first().text
    )
