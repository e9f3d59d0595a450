"""Test whitening for logistic regression on large datasets with correlated features."""

import numpy as np
import pytest

from tests.test_classifiers import make_level_examples, make_classification_data
from tierwise.models import logistic, whitening
from tierwise.models.logistic import Logistic


def test_whitening_reaches_same_optimum_in_fewer_iterations(spark, monkeypatch):
    base_features, labels = make_classification_data(4, n_rows=6000)
    features = np.repeat(base_features, np.arange(14, 2, -1), axis=1)
    features *= np.random.default_rng(1).random(features.shape) < 0.9
    examples = make_level_examples(spark, features, labels)
    estimator = Logistic(tolerance=1e-7)
    monkeypatch.setattr(logistic, "MAX_COLD_START_ROWS", 1000)
    whitened = estimator.solve(examples)
    monkeypatch.setattr(whitening, "MAX_WHITENED_FEATURES", 0)
    baseline = estimator.solve(examples)
    assert whitened.converged and whitened.iterations < 0.8 * baseline.iterations
    assert whitened.objective == pytest.approx(baseline.objective, rel=1e-5)


def test_computes_inverse_of_damped_correlation_matrix(spark):
    features, labels = make_classification_data(2, n_rows=whitening.DENSE_ROWS * 4)
    features[1:, 5], features[:, 6] = 1, features[:, 0]
    examples = make_level_examples(spark, features, labels)
    inverse = whitening.compute_inverse_correlation(
        examples.blocks(), np.zeros((2, 13)), penalty=0.5
    )
    weights = 1 / np.bincount(labels)[labels]
    hessian = len(labels) / 4 * np.cov(
        features.T, aweights=weights, ddof=0
    ) + 0.5 * np.eye(12)
    scale = np.sqrt(hessian.diagonal())
    damped_correlation = hessian / np.outer(scale, scale) + whitening.DAMPING * np.eye(
        12
    )
    np.testing.assert_allclose(inverse @ damped_correlation, np.eye(12), atol=1e-4)
