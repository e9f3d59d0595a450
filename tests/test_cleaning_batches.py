"""Parity tests for cleaning email bodies in Arrow batches and in SQL."""

import random

import pytest

from tierwise.config import DeskConfig
from tierwise.functions.cleaning import clean_content
from tierwise.operators.cleaning_batches import CLEANED_BODY, with_cleaned_body
from tierwise.operators.corpus import build_corpus
from tierwise.queries import inputs
from tierwise.runtime.sizing import create_local_dataframe

# These email fragments and the second desk config below are synthetic.
TEXT_FRAGMENTS = (
    "Re|r|FWD|sv|:| :|[|]|null|nan|From|sent|May|mar|March|sunday|12|7|.|*****(PERSON)|*|Dear|"
    " user|dear customer|hi|Hello|good morning|thank you| for your reply| very much|sent from my |"
    " cell phone| support issue submit|original message|customer support team|x|_|-| | |\t|\n|\v|"
    "\f|\r|\x1c|\x00|we apologize for the inconvenience"
).split("|")
NON_ASCII_FRAGMENTS = ["é", "ı", "ſ", "İ", "K", "\xa0", "٣"]


@pytest.mark.parametrize(
    "desk", [DeskConfig(), DeskConfig("Mıſt (S+)", r"a\s\b é", "i.s@[x].test")]
)
def test_batched_cleaning_matches_sql(spark, desk):
    rng = random.Random(0)
    fragments = [
        *TEXT_FRAGMENTS,
        desk.vendor,
        "mist (s+)",
        desk.phone_brand,
        desk.address_mask,
    ] * 2 + NON_ASCII_FRAGMENTS
    texts = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(10_000)),
    ]
    emails_df = create_local_dataframe(
        spark, [(text,) for text in texts], "body string"
    )
    comparison_df = with_cleaned_body(emails_df, "body", desk).withColumn(
        "sql", clean_content("body", desk)
    )
    assert [
        row for row in comparison_df.collect() if row[CLEANED_BODY] != row.sql
    ] == []


def test_handles_batch_without_ascii_only_rows(spark):
    emails_df = spark.sql(
        "SELECT explode(array(NULL, 'né', CAST(X'61FF62' AS string))) AS body"
    )
    assert [
        row[CLEANED_BODY] for row in with_cleaned_body(emails_df, "body").collect()
    ] == [
        "",
        "n",
        "a b",
    ]


def test_batched_corpus_matches_sql(spark, odd_dir):
    tickets_df = inputs.tickets(spark, odd_dir)
    sql_df, batched_df = (
        build_corpus(tickets_df, in_batches=batched) for batched in (False, True)
    )
    assert batched_df.dtypes == sql_df.dtypes
    assert sorted(batched_df.collect()) == sorted(sql_df.collect())


def test_fit_on_full_corpus_uses_batched_cleaning(spark, odd_dir, monkeypatch):
    calls = []

    def cleaning_spy(*args):
        calls.append(args)
        return with_cleaned_body(*args)

    monkeypatch.setattr("tierwise.operators.corpus.with_cleaned_body", cleaning_spy)
    monkeypatch.setattr(
        inputs, "fit_model", lambda documents, _: sorted(documents.collect())
    )
    training_rows = inputs.fit_on_full_corpus(spark, odd_dir, inputs.CONVERGED_LOGISTIC)
    assert (
        training_rows == sorted(inputs.corpus(spark, odd_dir).collect())
        and len(calls) == 1
    )
