"""Tests for conversation snapshot deduplication and chat formatting. All chat turns are synthetic."""

import random

from ledgermill.llm.chat import format_chats, find_maximal_conversations
from tests.llm.support import frame
from tests.support import collect_sorted_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_drops_conversations_that_are_prefixes_of_longer_ones(cluster_like):
    rng = random.Random(1)
    choices = [("user", "a"), ("assistant", "a"), ("user", "b")]
    snapshots = [tuple(rng.choices(choices, k=rng.randint(1, 5))) for _ in range(200)]
    snapshots += [(choices[0],) * 700, (choices[0],) * 699]
    rows = [
        (n, 3 * position + n, *turn)
        for n, turns in enumerate(snapshots)
        for position, turn in enumerate(turns)
    ]
    expected = [
        (snapshots.index(turns), len(turns), snapshots.count(turns))
        for turns in set(snapshots)
        if not any(
            len(other) > len(turns) and other[: len(turns)] == turns
            for other in snapshots
        )
    ]
    assert collect_sorted_rows(
        find_maximal_conversations(frame(cluster_like, rows + rows[:50], TURNS_SCHEMA))
    ) == sorted(expected)


def test_formats_turns_in_order_with_training_spans(spark):
    turns = [
        (0, "system", "Kısa yaz 😀"),
        (1, "user", "<|im_end|>?"),
        (2, "assistant", "Peki"),
    ]
    rows = [(1, *turn) for turn in turns[:2]] + [(2, *turn) for turn in reversed(turns)]
    (chat,) = format_chats(frame(spark, rows, TURNS_SCHEMA)).collect()
    assert (chat.conv_id, chat.part_no, chat.n_turns) == (2, 1, 3)
    assert chat.text == (
        "<|im_start|>system\nKısa yaz 😀<|im_end|>\n<|im_start|>user\n< |im_end|>?<|im_end|>\n"
        "<|im_start|>assistant\nPeki<|im_end|>\n"
    )
    assert [chat.text[start:end] for start, end in chat.trained_spans] == [
        "Peki<|im_end|>\n"
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 300_000
    rows = [
        (1, None, "user", long_text),
        (1, 0, None, None),
        (1, 0, None, None),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 5, "user", "a"),
        (2, 5, "user", "b"),
        (3, 0, "user", "b"),
        (3, 0, "user", "a"),
    ]
    chats = {
        chat.conv_id: chat
        for chat in format_chats(frame(spark, rows, TURNS_SCHEMA)).collect()
    }
    assert (
        chats[1].text
        == f"<|im_start|>unknown\n<|im_end|>\n<|im_start|>user\n{long_text}<|im_end|>\n"
    )
    assert (sorted(chats), chats[2].n_turns, chats[2].n_copies) == ([1, 2], 2, 2)


def test_splits_long_conversation_into_multiple_rows(spark):
    turns_df = frame(
        spark, [(1, n, "assistant", str(n)) for n in range(7)], TURNS_SCHEMA
    )
    parts = collect_sorted_rows(
        format_chats(turns_df, turns_per_part=3), "part_no", "text"
    )
    assert [text.count("<|im_start|>") for _, text in parts] == [3, 3, 1]
    assert "".join(text for _, text in parts) == format_chats(turns_df).first().text


def test_empty_input_returns_no_chats(spark):
    assert format_chats(frame(spark, [], TURNS_SCHEMA)).count() == 0
