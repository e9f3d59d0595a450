"""Tests for warm-starting logistic regression on large tables."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_classifiers import make_level_examples, make_classification_data
from tierwise.models import logistic
from tierwise.models.logistic import Logistic


@pytest.mark.parametrize("weighting", ["balanced", "none"])
def test_warm_start_begins_near_optimum_and_converges(spark, monkeypatch, weighting):
    examples = make_level_examples(spark, *make_classification_data(4, n_rows=6000))
    estimator = Logistic(tolerance=1e-10, weighting=weighting)
    cold_start = estimator.solve(examples)
    losses = []
    original_loss_fn = logistic.softmax_loss

    def loss_spy(blocks, *args):
        sums = original_loss_fn(blocks, *args)
        if blocks is examples.blocks():
            losses.append(sums[0])
        return sums

    monkeypatch.setattr(logistic, "softmax_loss", loss_spy)
    monkeypatch.setattr(logistic, "MAX_COLD_START_ROWS", 500)
    warm_start = estimator.solve(examples)
    assert losses[0] < 1.2 * cold_start.objective < examples.n_rows * np.log(4)
    assert warm_start.converged
    assert warm_start.objective == pytest.approx(cold_start.objective, rel=1e-8)
    np.testing.assert_allclose(
        warm_start.coefficients, cold_start.coefficients, atol=5e-3
    )


def test_subsample_preserves_rare_classes_and_weight_balance(spark):
    features, labels = make_classification_data(2, n_rows=6000)
    labels[:2] = 2
    sampled_df = logistic._subsample_by_weight(
        make_level_examples(spark, features, labels).rows
    )
    class_stats = sorted(
        sampled_df.groupBy("label").agg(F.count("*"), F.sum("weight")).collect()
    )
    assert class_stats[2][1] == 2
    assert [weight for *_, weight in class_stats] == pytest.approx(
        [2000 / logistic.THINNING] * 3, 0.2
    )


def test_empty_subsample_falls_back_to_cold_start(spark, monkeypatch):
    examples = make_level_examples(spark, *make_classification_data(3))
    estimator = Logistic(max_iterations=2)
    expected = estimator.solve(examples).coefficients
    monkeypatch.setattr(logistic, "MAX_COLD_START_ROWS", 100)
    monkeypatch.setattr(logistic, "THINNING", 10**9)
    np.testing.assert_array_equal(
        estimator.solve(replace(examples)).coefficients, expected
    )
