"""Tests for cross-parsing and the language identification model built on it."""

import random
import zlib

import pyarrow as pa

from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal, read_table_rows
from tierwise.llm import queries
from tierwise.llm.arrays import flatten_texts
from tierwise.llm.language import fit_languages, identify_languages
from tierwise.llm.suffix_automaton import (
    LANE_BYTES,
    CrossParser,
    automaton_edges,
    split_into_lanes,
)

SCHEMA = "doc_id long, text string, lang string"
ENGLISH = "the weather is fine and the children are playing in the garden "
RUSSIAN = "погода хорошая и дети играют в саду "


def test_phrase_counts_match_brute_force():
    rng = random.Random(0)
    reference = "".join(rng.choices("abé", k=400)).encode()
    lengths = [0, 1, LANE_BYTES, 3 * LANE_BYTES + 1, *range(2, 60)]
    texts = ["".join(rng.choices("abéz", (9, 9, 9, 1), k=length)) for length in lengths]
    texts += ["".join(rng.choices("abé", k=length)) for length in range(200, 3000, 100)]
    # Cover matches longer than a lane, and periodic texts where two parses never synchronize.
    texts += [
        reference.decode(),
        reference.decode() * 5,
        "a" * 5000,
        "ab" * 2500,
        "abé" * 1000,
    ]
    phrase_counts = CrossParser(automaton_edges(reference)).count_phrases(
        *split_into_lanes(*flatten_texts(pa.array(texts)))
    )
    assert phrase_counts.tolist() == [
        brute_force.count_phrases(text.encode(), reference) for text in texts
    ]


def test_predicts_from_full_text_and_marks_edge_cases_undetermined(spark):
    training_rows = [
        (1, ENGLISH, "en"),
        (1, ENGLISH, "en"),
        (2, RUSSIAN, "ru"),
        (3, RUSSIAN, "twin"),
    ]
    training_rows += [
        (4, "123", "digits"),
        (5, None, "none"),
        (None, "unlabelled", None),
    ]
    model = fit_languages(documents(spark, training_rows, SCHEMA))
    assert model.languages == ["en", "ru", "twin"]

    texts = [
        *EDGE_CASE_TEXTS[:3],
        "12345 !!!",
        "THE GARDEN IS FINE!",
        ENGLISH * 300 + RUSSIAN * 2000,
    ]
    docs = documents(spark, enumerate(texts)).withColumnRenamed("key", "score")
    predictions = identify_languages(docs, model).collect()
    assert_rows_equal(
        [(row.doc_id, row.lang_pred, round(row.score, 2)) for row in predictions],
        [
            *((doc_id, "und", 0.0) for doc_id in range(4)),
            (4, "en", 1.0),
            (5, "ru", 0.5),
        ],
    )
    assert identify_languages(docs.limit(0), model).collect() == []


def test_predicts_undetermined_without_training_data(spark):
    model = fit_languages(documents(spark, [], SCHEMA))
    predictions = identify_languages(documents(spark, [(1, ENGLISH)]), model)
    assert_rows_equal(predictions.select("lang_pred", "score"), [("und", 0.0)])


def test_held_out_accuracy_on_sample_data(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    rows = queries.predicted_languages(spark, medium_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)
