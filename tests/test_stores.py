"""Test overwrite protection and store merges of duplicate, late and corrected data."""

import pytest
from pyspark.sql import functions as F
from tests.support import assert_matches_sql, assert_rows_equal, read_table_rows
from tierwise.plans.corpus_store import CorpusStore
from tierwise.plans.stores import PredictionStore
from tierwise.queries import monitoring_sql, text_sql
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.sinks.results import write_table
from tierwise.sources.tables import read_table

PAIR_SCHEMA = "id bigint, value string"


def make_pairs_df(spark, *rows):
    return create_local_dataframe(spark, rows, PAIR_SCHEMA)


def test_write_table_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "tickets").mkdir()
    (tmp_path / "tickets" / "mine.csv").write_text("kept")
    with pytest.raises(FileExistsError, match="not an earlier result"):
        write_table(make_pairs_df(spark, (1, "a")), str(tmp_path), "tickets")
    assert (tmp_path / "tickets" / "mine.csv").read_text() == "kept"


def test_late_email_rewrites_only_rows_changed_by_deduplication(spark, tmp_path):
    def make_emails_df(rows):
        df = create_local_dataframe(
            spark, rows, "row_id bigint, interaction_content string"
        )
        blank_columns = dict.fromkeys(["ticket_summary", "y1", "y3", "y4"], F.lit(""))
        return df.withColumns(blank_columns | {"ticket_id": F.lit(7), "y2": F.lit("A")})

    store = CorpusStore(spark, str(tmp_path))
    store.merge(
        make_emails_df((n, f"{'x' * n} Re: common") for n in range(1, 200)), "catch_all"
    )
    store.merge(make_emails_df([(0, "common")]), "late")
    written_df = spark.read.parquet(str(tmp_path / "segments/late/*"))
    assert_rows_equal(
        written_df.select("row_id", "text_combined"), [(0, "common"), (1, "x")]
    )


def test_prediction_merge_handles_out_of_order_and_duplicate_entries(
    spark, odd_dir, tmp_path
):
    log_df = read_table(spark, odd_dir, "prediction_log")
    store = PredictionStore(spark, str(tmp_path))
    for load_id, condition in {
        "late": "log_id >= 200",
        "early": "log_id < 250",
    }.items():
        store.merge(log_df.filter(condition), load_id)
    assert_matches_sql(store.read(), monitoring_sql.CURRENT_PREDICTIONS, odd_dir)
    entries = read_table_rows(odd_dir, "prediction_log")
    expected_quarantined = {
        (entry["log_id"],) for entry in entries if entry["message_id"] is None
    }
    assert_rows_equal(store.quarantined().select("log_id"), expected_quarantined)


def test_corpus_from_late_and_overlapping_loads_matches_full_rebuild(
    spark, odd_dir, tmp_path
):
    raw_df = read_table(spark, odd_dir, "interactions")
    store = CorpusStore(spark, str(tmp_path))
    store.merge(raw_df.filter("row_id >= 300"), "recent")
    store.merge(raw_df.filter("row_id < 400"), "late")
    rebuild_sql = f"SELECT row_id, ticket_id, text_combined, y2, y3, y4 FROM ({text_sql.TRAINING_CORPUS})"
    assert_matches_sql(store.read(), rebuild_sql, odd_dir)


def test_row_correction_restores_deduplicated_passages_in_other_rows(spark, tmp_path):
    store = CorpusStore(spark, str(tmp_path))

    def merge_and_read_texts(load_id, *rows):
        schema = (
            "row_id bigint, ticket_id bigint, interaction_content string, y2 string"
        )
        blank_columns = dict.fromkeys(["ticket_summary", "y1", "y3", "y4"], F.lit(""))
        store.merge(
            create_local_dataframe(spark, rows, schema).withColumns(blank_columns),
            load_id,
        )
        return dict(store.read().select("row_id", "text_combined").collect())

    emails = [
        (1, 7, "one", "A"),
        (2, 7, "two", "A"),
        (3, 7, "three Re: two Re: one", "A"),
    ]
    assert merge_and_read_texts("first", *emails) == {1: "one", 2: "two", 3: "three"}
    moved = (1, 8, "one", "A")
    unlabelled = (2, 7, "two", " ")
    assert merge_and_read_texts("second", moved, unlabelled) == {
        1: "one",
        3: "three two one",
    }
