"""Tests for label error detection, using synthetic rows with hand-computed expected results."""

from tests.made_up_desk import MISSING
from tests.support import assert_rows_equal
from tierwise.functions.chains import Chain
from tierwise.models.cascade import Cascade
from tierwise.models.logistic import Logistic
from tierwise.operators import label_quality
from tierwise.plans.label_audit import find_suspect_labels
from tierwise.runtime.sizing import create_local_dataframe


def make_corpus_df(spark, texts_and_root_labels):
    rows = [
        (row_id, *row, MISSING, MISSING)
        for row_id, row in enumerate(texts_and_root_labels)
    ]
    schema = "row_id long, text_combined string, y2 string, y3 string, y4 string"
    return create_local_dataframe(spark, rows, schema)


def test_maps_each_typo_type_to_frequent_label(spark):
    typos = ["Biling", "Billingg", "Bulling", "Billnig", "BILLING"]
    non_typos = ["Bills", "P2", "Refunds", "Refunds"]
    root_labels = 10 * ["Billing", "P1", "Refund"] + typos + non_typos
    misspelt_df = label_quality.find_misspelt_labels(
        make_corpus_df(spark, [("", label) for label in root_labels])
    )
    assert_rows_equal(misspelt_df, [("y2", typo, 1, "Billing", 10) for typo in typos])


def test_conflicts_require_same_text_and_non_missing_labels(spark):
    rows = [("x", "A"), ("x", "B"), ("x", "A"), ("y", "A"), ("y", MISSING), ("z", "B")]
    conflicts_df = label_quality.find_label_conflicts(make_corpus_df(spark, rows)).drop(
        "text_sha256"
    )
    assert_rows_equal(
        conflicts_df, [("y2", "A", 2, 0, 2 / 3), ("y2", "B", 1, 1, 1 / 3)]
    )


def test_flags_only_confident_contradictions_at_first_mismatched_level(spark):
    rows = [
        (1, "A", "p", "A", "p", 1.0, 0.5),
        (2, "A", "p", "A", "p", 0.5, 0.5),
        (3, "B", "q", "A", "p", 0.75, 0.9),
        (4, "B", "q", "A", "p", 0.7, 0.9),
        (5, "B", "q", "A", "p", float("nan"), 0.9),
        (6, "A", "q", "A", "p", 0.75, 0.6),
        (7, "A", MISSING, "A", "p", 0.75, 0.9),
        (8, "A", "p", "B", "p", 1.0, 1.0),
    ]
    schema = (
        "row_id long, y2_true string, y3_true string, y2_pred string, y3_pred string, "
        "y2_conf double, y3_conf double"
    )
    assert_rows_equal(
        label_quality.find_contradicted_labels(
            create_local_dataframe(spark, rows, schema), Chain(("y2", "y3"))
        ),
        [(3, "y2", "B", "A", 0.75, 0.75), (6, "y3", "q", "p", 0.6, 0.5)],
    )


def test_audit_detects_injected_label_error(spark, tmp_path):
    rows = 30 * [("card declined", "Billing"), ("screen frozen", "Defect")]
    corpus_df = make_corpus_df(spark, [*rows, ("card declined", "Defect")])
    suspects_df = find_suspect_labels(
        corpus_df, Cascade.of(Logistic()), str(tmp_path), n_folds=2
    )
    assert_rows_equal(
        suspects_df.select(suspects_df.columns[:4]), [(60, "y2", "Defect", "Billing")]
    )
