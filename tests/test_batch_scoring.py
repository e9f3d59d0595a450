"""Parity tests for logistic regression scoring in Arrow batches and in SQL expressions."""

from dataclasses import replace

import numpy as np

from tests.test_classifiers import (
    N_FEATURES,
    make_level_examples,
    predict_probabilities,
    make_classification_data,
)
from tierwise.models.logistic import LogisticModel


def test_batched_probabilities_match_sql_exactly(spark):
    examples = make_level_examples(spark, *make_classification_data(4))
    model = LogisticModel(
        np.random.default_rng(0).normal(size=(4, N_FEATURES + 1)), 0.0
    )
    batched_probabilities = predict_probabilities(
        replace(model, batched=True), examples
    )
    np.testing.assert_array_equal(
        batched_probabilities, predict_probabilities(model, examples)
    )
