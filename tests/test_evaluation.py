"""Tests for chained accuracy and confidence quantiles."""

import json
import math
from collections import defaultdict
from datetime import timedelta
from itertools import product

import pytest

from tests import brute_force
from tests.support import assert_rows_equal, read_table_rows
from tierwise.config import LEVELS, MISSING
from tierwise.functions.chains import Chain
from tierwise.operators import metrics
from tierwise.queries import monitoring
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.sources.tables import read_table


def make_predictions_df(spark, cases, levels=LEVELS):
    """Build a DataFrame from (model name, true labels, predicted labels) tuples."""
    columns = [
        f"{level}_{suffix} string" for suffix in ("true", "pred") for level in levels
    ]
    rows = [(model, *y_true, *y_pred) for model, y_true, y_pred in cases]
    return create_local_dataframe(spark, rows, ", ".join(["model string", *columns]))


def test_levels_below_incorrect_prediction_score_zero(spark):
    expected_scores = {"abc": 1.0, "abx": 2 / 3, "axx": 1 / 3, "xbc": 0.0, "axc": 1 / 3}
    scored_df = metrics.score_rows(
        make_predictions_df(
            spark, [(y_pred, "abc", y_pred) for y_pred in expected_scores]
        )
    )
    assert_rows_equal(scored_df.select("model", "score"), expected_scores.items())


def test_accuracy_is_mean_score_and_ignores_missing_levels(spark):
    cases = [("mean", "abc", y_pred) for y_pred in ("abc", "xbc", "axc")]
    cases += [
        ("open leaf", ["a", "b", MISSING], "abx"),
        ("unknown", [MISSING] * 3, "abc"),
    ]
    cases += [("silent", "abc", ["a", None, "c"])]
    assert_rows_equal(
        metrics.chained_accuracy(make_predictions_df(spark, cases)),
        [
            ("mean", 3, 4 / 9),
            ("open leaf", 1, 1.0),
            ("unknown", 1, 0.0),
            ("silent", 1, 1 / 3),
        ],
    )


@pytest.mark.parametrize("levels", ["p", "pq", "pqrst"])
def test_chained_accuracy_matches_brute_force_across_depths(spark, levels):
    true_paths = ["".join(labels) for labels in product("ab?", repeat=len(levels))]
    y_pred = "a" * len(levels)
    df = make_predictions_df(
        spark, [(y_true, y_true, y_pred) for y_true in true_paths], levels
    )
    expected = [
        (
            y_true,
            1,
            brute_force.chained_score(
                [label.replace("?", MISSING) for label in y_true], y_pred
            ),
        )
        for y_true in true_paths
    ]
    assert_rows_equal(
        metrics.chained_accuracy(df, Chain(list(levels), missing="?")), expected
    )


def test_chain_requires_at_least_one_level():
    with pytest.raises(ValueError, match="at least one level"):
        Chain(levels=[])


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_confidence_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for entry in {
        row["log_id"]: row for row in read_table_rows(data_dir, "prediction_log")
    }.values():
        day = entry["prediction_timestamp_utc"].date()
        for level in LEVELS:
            value = entry[f"{level}_confidence"]
            if value is not None and not math.isnan(value):
                groups[
                    day - timedelta(day.weekday()), entry["model_version"], level
                ].append(value)

    actual = monitoring.approx_confidence_quantiles(spark, data_dir).collect()
    assert_rows_equal(
        [row[:4] for row in actual],
        [(*key, len(group)) for key, group in groups.items()],
    )
    for row in actual:
        values = sorted(groups[row[:3]])
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[4:]):
            ranks = [rank for rank, value in enumerate(values, 1) if value == estimate]
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 0.01 * len(values) + 1
