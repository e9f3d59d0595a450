"""Test report queries on a small synthetic dataset against hand-computed values."""

import pytest

from tests.made_up_desk import MISSING, MONDAY, SCHEMAS
from tests.support import assert_rows_equal, save_table
from tierwise.queries import evaluation, labels, monitoring

WEEK = MONDAY.date()

# Model m has chained scores 1, 1/2, 0 and 1. Class C is predicted but is never a true label.
CHAINS = [
    (1, "m", 7, "one", "", "A", "p", MISSING, "A", "p", "z", 0.9, 0.7, 0.7),
    (2, "m", 7, "", "t" * 130, "A", "p", MISSING, "A", "q", "z", 0.7, 0.4, 0.5),
    (3, "m", None, "three", "", "A", "q", MISSING, "C", "q", "z", 0.4375, 0.3, 0.9),
    (4, "m", 8, "four", "", "B", MISSING, MISSING, "B", "p", "z", 0.5, None, 0.9),
    (1, "n", 7, "one", "", "A", "p", MISSING, "A", "p", "z", 1.0, 1.0, 1.0),
    (2, "n", 7, "", "", "A", "p", MISSING, "A", "p", "z", 1.0, 1.0, 1.0),
]
INTERACTIONS = [
    (1, 1, None, "s", "c", "Shop", "A", "p", "u", "first.csv"),
    (2, 1, None, None, "c", None, " A ", "p", None, "first.csv"),
    (3, 2, None, "s", "", "Shop", "A", "q", "", "first.csv"),
    (4, None, None, "s", " ", "Shop", "B", None, "u", "second.csv"),
    (5, 3, None, "", "", "Other", " ", "p", "u", "second.csv"),
]
LOG = [
    (1, 10, "", "A", 0.9, "p", 0.45, "u", 0.45, "a+b+c", "lr", MONDAY),
    (1, 10, "", "A", 0.9, "p", 0.45, "u", 0.45, "a+b+c", "lr", MONDAY),
    (2, 11, "", "B", 0.3, "p", 0.8, "u", 0.8, "a+b+c", "lr", MONDAY),
    (3, 12, "", "B", 0.2, "q", 0.9, "v", 0.9, "a+b+c", "lr", MONDAY),
    (4, 13, "", "N", 0.9, "p", 0.9, "u", 0.9, "a+b+c", "lr", MONDAY),
]
REVIEWS = [
    (1, 12, MONDAY, "approved", "", "", "B", "p", None),
    (2, 13, MONDAY, "approved", "", "", "A", "p", "u"),
    (3, 10, MONDAY, "pending", "", "", "A", "p", "u"),
]

# Maps each query to a filter condition followed by the expected rows.
EXPECTED = {
    evaluation.class_report: (
        "model = 'm' AND level = 'y2'",
        ("m", "y2", "class", "A", 1, 2 / 3, 0.8, 3),
        ("m", "y2", "class", "B", 1, 1, 1, 1),
        ("m", "y2", "class", "C", 0, 0, 0, 0),
        ("m", "y2", "summary", "accuracy", 0.75, 0.75, 0.75, 0.75),
        ("m", "y2", "summary", "macro avg", 2 / 3, 5 / 9, 0.6, 4),
        ("m", "y2", "summary", "weighted avg", 1, 0.75, 0.85, 4),
    ),
    evaluation.level_metrics: (
        "model = 'm'",
        ("m", "y2", 4, 0.75, 2 / 3, 5 / 9, 0.6),
        ("m", "y3", 3, 2 / 3, 0.75, 0.75, 2 / 3),
        ("m", "y4", 0, 0, 0, 0, 0),
    ),
    evaluation.chain_breakdown: (
        "model = 'm'",
        ("m", "y2", 3, 1, 0, 0, 4, 0.75),
        ("m", "y3", 1, 1, 1, 1, 3, 1 / 3),
        ("m", "y4", 0, 0, 0, 4, 0, 0),
    ),
    evaluation.confusion_matrix: (
        "model = 'm' AND level != 'y2'",
        ("m", "y3", "p", "p", 0, 0, 1),
        ("m", "y3", "p", "q", 0, 1, 1),
        ("m", "y3", "q", "p", 1, 0, 0),
        ("m", "y3", "q", "q", 1, 1, 1),
    ),
    evaluation.error_analysis: (
        "true",
        ("m", 2, 7, "t" * 120, "A", "A", "p", "q", MISSING, "z", 0.7),
        ("m", 3, None, "three", "A", "C", "q", "q", MISSING, "z", 0.438),
    ),
    evaluation.model_comparison: ("true", ("m", "n", 2, 0.75, 1, 0, 1, 1, 1)),
    evaluation.confidence_band_accuracy: (
        "model = 'm'",
        ("m", "y2", "high", 2, 2, 1, 0.8, 0),
        ("m", "y2", "medium", 2, 1, 0.5, 0.46875, 1),
        ("m", "y3", "high", 1, 1, 1, 0.7, 0),
        ("m", "y3", "medium", 1, 0, 0, 0.4, 1),
        ("m", "y3", "low", 1, 1, 1, 0.3, 1),
    ),
    evaluation.confidence_threshold_sweep: (
        "model = 'm'",
        *(("m", percent, 3, 0.75, 0.5) for percent in (0, 10, 20, 30)),
        ("m", 40, 2, 0.5, 0.75),
        *(("m", percent, 1, 0.25, 1) for percent in (50, 60, 70)),
        *(("m", percent, 0, 0, None) for percent in (80, 90, 100)),
    ),
    monitoring.review_queue: (
        "true",
        (11, 2, 0.3, "y2", "low", 1),
        (10, 1, 0.45, "y3", "medium", 2),
    ),
    monitoring.prediction_drift: (
        "true",
        (WEEK, "lr", "y2", 4, 1, 0.5),
        (WEEK, "lr", "y3", 4, 0, 1 / 12),
        (WEEK, "lr", "y4", 4, 1, 0.25),
    ),
    monitoring.performance_monitor: ("true", (WEEK, "lr", 4, 2, 0.5, 0.25)),
    monitoring.unseen_predicted_paths: (
        "true",
        *(("lr", "y3", *pair, 1, 0.25, True) for pair in ("Bp", "Bq", "Np")),
        ("lr", "y4", "q", "v", 1, 0.25, False),
    ),
    labels.dropped_row_report: (
        "true",
        ("file", "first.csv", 3, 0, 3, 0),
        ("file", "second.csv", 2, 1, 1, 50),
        ("all", "", 5, 1, 4, 20),
    ),
    labels.data_summary: ("true", (4, 2, 1, 1)),
    labels.label_distribution: (
        "level != 'y4'",
        ("y2", "A", 3, 1),
        ("y2", "B", 1, 2),
        ("y3", "p", 2, 1),
        ("y3", MISSING, 1, 2),
        ("y3", "q", 1, 3),
    ),
    labels.label_path_counts: (
        "depth < 3",
        (1, "A", "", "", 3, 2, 0.75),
        (1, "B", "", "", 1, 0, 0.25),
        (2, "A", "p", "", 2, 1, 2 / 3),
        (2, "A", "q", "", 1, 1, 1 / 3),
        (2, "B", MISSING, "", 1, 0, 1),
    ),
    labels.class_weights: (
        "true",
        ("y2", "A", 0, 3, 2 / 3),
        ("y2", "B", 1, 1, 2),
        ("y3", "p", 0, 2, 0.75),
        ("y3", "q", 1, 1, 1.5),
        ("y4", "u", 0, 2, 1),
    ),
    labels.level_training_sets: (
        "true",
        ("y2", 4, 0, 2, 0, 0, False),
        ("y3", 3, 1, 2, 0, 2, False),
        ("y4", 2, 2, 1, 1, 4, True),
    ),
}


@pytest.fixture(scope="module")
def desk_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by_hand")
    table_names = ("label_chains", "interactions", "prediction_log", "label_feedback")
    for name, rows in zip(table_names, (CHAINS, INTERACTIONS, LOG, REVIEWS)):
        save_table(data_dir, name, SCHEMAS[name], rows)
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_report_matches_expected_rows(spark, desk_dir, query):
    condition, *expected_rows = EXPECTED[query]
    assert_rows_equal(query(spark, desk_dir).filter(condition), expected_rows)
