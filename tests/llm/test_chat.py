"""Tests for chat formatting. All chat turns are synthetic."""

import random
from collections import Counter
from hashlib import md5

import pytest

from roadflow.llm.chat import ChatTemplate, format_chats
from tests.llm.samples import to_sorted_tuples

TURNS = "conv_id bigint, turn bigint, role string, text string"
SIMPLE_TEMPLATE = ChatTemplate("<", ">", "|", "a")


@pytest.mark.parametrize("turns_per_part", [None, 3])
def test_removes_duplicate_and_prefix_conversations_regardless_of_chunking(
    corpus, turns_per_part
):
    rng = random.Random(0)
    chats = {
        n: tuple((rng.choice("ua"), rng.choice("xy")) for _ in range(rng.randint(1, 5)))
        for n in range(150)
    }
    chats[150] = tuple(("u", str(n)) for n in range(40))
    chats[151] = chats[150][:37]
    rows = [
        (n, (n % 3 + 1) * index - n, *turn)
        for n, chat in chats.items()
        for index, turn in enumerate(chat)
    ]
    chat_counts = Counter(chats.values())
    expected = {
        min(n for n in chats if chats[n] == chat): (
            "".join(f"<{role}>{text}|" for role, text in chat),
            count,
        )
        for chat, count in chat_counts.items()
        if not any(
            len(other) > len(chat) and other[: len(chat)] == chat
            for other in chat_counts
        )
    }
    actual = {}
    for row in (
        format_chats(corpus(rows, TURNS), SIMPLE_TEMPLATE, turns_per_part)
        .orderBy("part")
        .collect()
    ):
        assert row.n_turns <= turns_per_part if turns_per_part else row.part == 0
        actual[row.conv_id] = (actual.get(row.conv_id, ("",))[0] + row.text, row.copies)
    assert actual == expected


def test_formats_edge_case_turns_and_marks_training_spans(corpus):
    long_text = "é" * 100_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, None, None),
        (1, 1, "a", "😀|<a>quoted"),
        (1, 1, "a", "😀|<a>quoted"),
        (2, 0, "u", long_text),
        (3, 0, "ua", "b"),
        (4, 0, "u", "ab"),
        (5, 0, "u", "x"),
        (5, 0, "u", "y"),
        (None, 0, "u", "nobody's"),
    ]
    actual = {
        row.conv_id: row
        for row in format_chats(corpus(rows, TURNS), SIMPLE_TEMPLATE).collect()
    }
    assert actual.keys() == {1, 2, 3, 4, 5}
    assert actual[1].text == "<unknown>|<a>😀|<a>quoted|<a>last|"
    assert [actual[1].text[span.start : span.end] for span in actual[1].trained] == [
        "😀|<a>quoted|",
        "last|",
    ]
    assert (actual[2].text, actual[2].trained, actual[5].n_turns) == (
        f"<u>{long_text}|",
        [],
        2,
    )


def test_long_conversation_produces_single_row(corpus):
    (row,) = format_chats(
        corpus([(1, turn, "u", str(turn)) for turn in range(2500)], TURNS),
        SIMPLE_TEMPLATE,
    ).collect()
    assert (row.n_turns, row.text) == (
        2500,
        "".join(f"<u>{turn}|" for turn in range(2500)),
    )


def test_breaks_turn_number_ties_by_hash(corpus):
    rows = [
        (conv_id, 0, "u", text)
        for conv_id, texts in enumerate(["vwxyz", "zxywv"])
        for text in texts
    ]
    sorted_texts = sorted(
        "vwxyz", key=lambda text: md5((md5(b"u").hexdigest() + text).encode()).digest()
    )
    result_df = format_chats(corpus(rows, TURNS), SIMPLE_TEMPLATE)
    assert to_sorted_tuples(result_df, "conv_id", "copies", "text") == [
        (0, 2, "".join(f"<u>{text}|" for text in sorted_texts))
    ]


def test_empty_input_returns_no_rows(corpus):
    assert to_sorted_tuples(format_chats(corpus([], TURNS))) == []
