"""Test training runs and studies using held-out accuracy and their generated reports."""

import json

import numpy as np
import pytest

from tests import brute_force
from tests.support import assert_rows_equal, run_sql
from tierwise.config import LEVELS, MISSING
from tierwise.plans.training import choose_cascades, train
from tierwise.queries import files, text_sql
from tierwise.sources.tables import read_table


def corpus_rows(data_dir):
    columns, rows = run_sql(text_sql.TRAINING_CORPUS, data_dir)
    return {row[0]: dict(zip(columns, row)) for row in rows}


def assert_valid_predictions(
    rows, data_dir, min_accuracy, levels_with_confidence=LEVELS
):
    corpus = corpus_rows(data_dir)
    true_labels = [(row.row_id, row.y2_true, row.y3_true, row.y4_true) for row in rows]
    assert_rows_equal(
        true_labels, [(key, *map(row.get, LEVELS)) for key, row in corpus.items()]
    )
    for level in LEVELS:
        classes = {row[f"{level}_true"] for row in rows if row.side == "train"} - {
            MISSING
        }
        assert {row[f"{level}_pred"] for row in rows} <= classes
        if level in levels_with_confidence:
            assert all(1 / len(classes) <= row[f"{level}_conf"] <= 1 for row in rows)
    text_prediction_pairs = {
        (corpus[row.row_id]["text_combined"], row[5:]) for row in rows
    }
    assert len(text_prediction_pairs) == len(dict(text_prediction_pairs))
    assert (
        brute_force.mean_score([row for row in rows if row.side == "test"])
        >= min_accuracy
    )


def test_choose_cascades_rejects_unknown_model():
    assert list(choose_cascades("lr")) == ["lr"]
    with pytest.raises(ValueError, match="rf, lr, all"):
        choose_cascades("svm")
