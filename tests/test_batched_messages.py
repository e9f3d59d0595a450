"""Tests that the batched text cleaning and term weighting used for large tables match SQL."""

import random

import pytest
from pyspark.sql import functions as F

from tests.test_cleaning_batches import TEXT_FRAGMENTS
from tierwise.config import DeskConfig, VocabularySettings
from tierwise.functions.cleaning import clean_content
from tierwise.models.vocabulary import Vocabulary
from tierwise.operators import cleaning_batches
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.sources.tables import read_table

# All texts and desk configs in this file are synthetic.
NON_ASCII_FRAGMENTS = [
    "é",
    "ß",
    "ж",
    "语",
    "𠀀",
    "😀",
    "½",
    "’",
    "\u0301",
    "\u2003",
    "𝟗",
    "xéx",
]


@pytest.mark.parametrize(
    "desk",
    [DeskConfig(), DeskConfig(address_mask="x_x"), DeskConfig(address_mask="xéx")],
)
def test_batched_cleaning_matches_sql_on_unicode_text(spark, desk):
    rng = random.Random(1)
    texts = [
        ("".join(rng.choices(TEXT_FRAGMENTS + NON_ASCII_FRAGMENTS * 2, k=6)),)
        for _ in range(10_000)
    ]
    emails_df = create_local_dataframe(spark, texts, "body string")
    cleaned_df = cleaning_batches.with_cleaned_body(emails_df, "body", desk)
    comparison_rows = cleaned_df.withColumn(
        "sql", clean_content("body", desk)
    ).collect()
    assert [row for row in comparison_rows if row.cleaned_body != row.sql] == []


def test_accented_letters_do_not_trigger_sql_fallback(spark, monkeypatch):
    monkeypatch.setattr(cleaning_batches, "clean_content", lambda *_: F.lit("by SQL"))
    emails_df = create_local_dataframe(
        spark, [("Hi, café hiés",), ("re\xa0:",)], "body string"
    )
    cleaned_rows = cleaning_batches.with_cleaned_body(emails_df, "body").collect()
    assert [row.cleaned_body for row in cleaned_rows] == ["caf hi s", "by SQL"]


@pytest.mark.parametrize("sublinear_tf", [True, False])
def test_batched_weights_match_sql_exactly_across_term_frequencies(spark, sublinear_tf):
    texts = [(n, "jam " * n + "paper tray " * (n % 7)) for n in range(300)]
    documents_df = create_local_dataframe(
        spark, texts, "row_id long, text_combined string"
    )
    settings = VocabularySettings(max_doc_share=1, sublinear_tf=sublinear_tf)
    vocabulary = Vocabulary.fit(documents_df, settings)
    sql_df, batched_df = (
        vectorizer.vectorize(documents_df)
        for vectorizer in (vocabulary, vocabulary.in_batches())
    )
    assert sorted(batched_df.collect()) == sorted(sql_df.collect())
