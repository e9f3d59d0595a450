"""Tests for passage-level (exact substring) deduplication."""

import hashlib
import random

import pytest

from tests.llm import brute_force
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
)
from tests.support import assert_rows_equal, run_sql
from tierwise.llm import queries, queries_sql
from tierwise.llm.substrings import AnchorScheme, remove_repeated_passages


def kept_words(text, removed_positions):
    return [
        word
        for pos, word in enumerate(brute_force.split_words(text))
        if pos not in removed_positions
    ]


def assert_matches_brute_force(spark, texts, scheme):
    texts = dict(enumerate(texts, -5))
    removed_by_doc = brute_force.removed_word_positions(texts, scheme.window)
    rows = remove_repeated_passages(documents(spark, texts.items()), scheme).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts) and any(
        removed_by_doc.values()
    )
    for row in rows:
        text = texts[row.doc_id]
        removed_positions = removed_by_doc[row.doc_id]
        assert [pos for span in row.removed_spans for pos in range(*span)] == sorted(
            removed_positions
        )
        assert (row.n_words, row.n_removed) == (
            len(brute_force.split_words(text)),
            len(removed_positions),
        )
        assert brute_force.split_words(row.text) == kept_words(text, removed_positions)
        assert removed_positions or row.text == text
        assert row.anchors == row.firsts == "extra"


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 40_000,
        generate_text(0, 45) * 2,
        generate_text(1, 19),
        generate_text(1, 19),
    ]
    for left_offset in range(13):
        for right_offset in range(13):
            passage = generate_text(f"{left_offset} {right_offset}", 20)
            for side, offset in enumerate((left_offset, right_offset)):
                seed = f"{left_offset} {right_offset} {side}"
                texts.append(
                    f"{generate_text(seed, offset)}\n{passage}\t{generate_text(seed + '+', right_offset % 3)}"
                )
    assert_matches_brute_force(spark, texts, AnchorScheme())


@pytest.mark.parametrize("scheme", [AnchorScheme(), AnchorScheme(14, 7, (0, 1, 3))])
def test_handles_partial_matches_with_two_word_vocabulary(spark, scheme):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices("ab", (3, 1), k=rng.randrange(90))) for _ in range(150)
    ]
    assert_matches_brute_force(spark, texts, scheme)


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    text = generate_text(0, 30)
    rows = [
        (1, text),
        (1, text),
        (1, "short"),
        (None, text),
        (2, f"Own\nstart. {text} End."),
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows)).select("doc_id", "text"),
        [*rows[:4], (2, "Own\nstart. End.")],
    )
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        AnchorScheme(cover=(0, 1, 2, 3))


def test_sample_data_matches_brute_force_and_sql(spark, medium_dir):
    texts = load_sample_texts(medium_dir)
    expected = []
    for doc_id, removed_positions in brute_force.removed_word_positions(texts).items():
        remaining_words = kept_words(texts[doc_id], removed_positions)
        digest = hashlib.sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                len(remaining_words) + len(removed_positions),
                len(removed_positions),
                digest,
            )
        )
    assert_rows_equal(queries.repeated_passages(spark, medium_dir), expected)
    assert_rows_equal(
        run_sql(queries_sql.WORDS_LOST_TO_REPEATS, medium_dir)[1], expected
    )
