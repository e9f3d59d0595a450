"""Tests for conversation formatting and parsing. All turns are synthetic."""

import hashlib
import random

import pytest

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal
from tierwise.llm.chat import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tierwise.llm.queries import chat_digests

SCHEMA = "conv_id long, turn long, role string, text string"


def test_sorts_turns_and_merges_consecutive_same_role_turns(spark):
    rows = [
        (1, 2, "assistant", "Yes</s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "There?"),
    ]
    (example,) = format_conversations(documents(spark, rows, SCHEMA)).collect()
    assert example.formatted == (
        "<|im_start|>user<|im_sep|>Hi<|im_next|>There?<|im_end|>"
        "<|im_start|>assistant<|im_sep|>Yes<\\/s><|im_end|>"
    )
    assert "".join(segment.text for segment in example.segments) == example.formatted
    assert [segment.text for segment in example.segments if segment.loss] == [
        "Yes<\\/s>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<s>", "[INST]", "[+]", "</s>")]
)
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.markers,
        *template.reserved,
        "\\",
        "<",
        "<|im_",
        "end|>",
        "$1",
        "\n",
        "🙂",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = {
        conv_id: [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in enumerate([*range(1, 40), 20_000])
    }
    conversations[-1] = [("assistant", text) for text in EDGE_CASE_TEXTS[1:]]
    rows = [
        (key, i, *turn)
        for key, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    examples = format_conversations(documents(spark, rows, SCHEMA), template).select(
        "conv_id",
        parse_turns("formatted", template),
        extract_loss_text("segments", template),
        "formatted",
    )
    forbidden_tokens = set(template.reserved) - set(template.markers)
    for conv_id, turns, loss_text, formatted in examples.collect():
        assert loss_text == "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )
        assert turns == conversations.pop(conv_id)
        assert not any(token in formatted for token in forbidden_tokens)
    assert not conversations


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 5, None, None),
    ]
    rows += [(None, 0, "user", "same")] * 2
    examples = format_conversations(documents(spark, rows, SCHEMA))
    assert dict(examples.select("conv_id", parse_turns("formatted")).collect()) == {
        1: [("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("user", "same")] * 2,
    }
    assert format_conversations(documents(spark, [], SCHEMA)).collect() == []


def test_splits_long_conversation_into_parts(spark):
    turns = documents(spark, [(1, i, "assistant", str(i)) for i in range(7)], SCHEMA)
    parts = format_conversations(turns, turns_per_part=3).select(
        "part", extract_loss_text("segments")
    )
    assert_rows_equal(parts, [(0, "012"), (1, "345"), (2, "6")])


@pytest.mark.parametrize("turns_per_part", [3, 512])
def test_digests_cover_all_conversation_parts_in_order(spark, turns_per_part):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    turn_ids_by_conv = {
        1: [0, 1, 2],
        2: range(3000),
        3: [-4, 0, 7, 7, None],
        4: [None],
        None: range(600),
    }
    rows, expected = [], []
    for conv_id, turn_ids in turn_ids_by_conv.items():
        turns = [
            (i, "user" if i and i % 3 == 0 else "assistant", f"é</s>{i}")
            for i in turn_ids
        ]
        rows += [(conv_id, *turn) for turn in turns]
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256_hex(transcript),
                len(loss_text),
                sha256_hex(loss_text),
            )
        )
    digests = chat_digests(documents(spark, rows, SCHEMA), turns_per_part)
    assert_rows_equal(digests.drop("formatted_chars"), expected)
    assert chat_digests(documents(spark, [], SCHEMA), turns_per_part).collect() == []


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(block_end="<<end>")
