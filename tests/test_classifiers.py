"""Logistic regression tests on random sparse data, plus random forest test helpers."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from tierwise.functions.arrays import named_vector, sparse_vector
from tierwise.models.classifiers import SparkMLClassifier
from tierwise.models.examples import LevelExamples
from tierwise.models.logistic import Logistic
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.runtime.workspace import checkpoint

N_FEATURES = 12


def make_classification_data(n_classes, n_rows=200, seed=0, n_features=N_FEATURES):
    """Generate sparse data with one informative feature per class, a zero row and a zero column."""
    rng = np.random.default_rng(seed)
    labels = np.minimum(rng.integers(n_classes + 2, size=n_rows), n_classes - 1)
    nonzero_probs = np.where(np.arange(n_features) == labels[:, None], 0.95, 0.08)
    features = rng.random(nonzero_probs.shape) * (
        rng.random(nonzero_probs.shape) < nonzero_probs
    )
    features[0], features[:, -1] = 0, 0
    return features, labels


def make_level_examples(spark, features, labels):
    sizes = np.bincount(labels)
    rows = [
        (
            np.flatnonzero(row),
            row[row != 0],
            float(label),
            sizes.mean() / sizes[label],
            key,
        )
        for key, (row, label) in enumerate(zip(features, labels))
    ]
    schema = "indices array<int>, values array<double>, label double, weight double, key long"
    vector = sparse_vector(F.col("indices"), F.col("values"))
    df = create_local_dataframe(spark, rows, schema).select(
        named_vector(vector, "features", features.shape[1]), "label", "weight", "key"
    )
    class_sizes = {str(label): size for label, size in enumerate(sizes.tolist())}
    return LevelExamples("y2", class_sizes, (), features.shape[1], checkpoint(df))


def predict_probabilities(model, examples):
    rows = model.transform(examples.rows).select("key", "probability").collect()
    return np.array([row.probability for row in sorted(rows)])


@pytest.mark.parametrize(
    "n_classes, c, weighting",
    [(2, 10.0, "balanced"), (4, 1.0, "balanced"), (3, 1.0, "none")],
)
def test_logistic_regression_matches_spark_ml(spark, n_classes, c, weighting):
    examples = make_level_examples(spark, *make_classification_data(n_classes))
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1 / (c * examples.n_rows),
        standardization=False,
        weightCol="weight" if weighting == "balanced" else "",
    )
    reference = SparkMLClassifier(estimator).fit(examples)
    model = Logistic(c=c, tolerance=1e-10, weighting=weighting).fit(examples)
    np.testing.assert_allclose(
        model.coefficients[:, :-1],
        reference.model.coefficientMatrix.toArray(),
        atol=2e-3,
    )
    np.testing.assert_allclose(
        predict_probabilities(model, examples),
        predict_probabilities(reference, examples),
        atol=1e-3,
    )


def test_reports_non_convergence_at_max_iterations(spark, caplog):
    solution = Logistic(max_iterations=2).solve(
        make_level_examples(spark, *make_classification_data(3))
    )
    assert (solution.iterations, solution.converged) == (2, False)
    assert "y2 has not converged in 2 iterations" in caplog.text


def test_block_cache_is_reused_and_does_not_affect_coefficients(spark, monkeypatch):
    examples = make_level_examples(spark, *make_classification_data(3))
    logistic = Logistic(max_iterations=3)
    blocks = examples.blocks()
    expected = logistic.fit(examples).coefficients
    assert examples.blocks() is blocks and blocks.is_cached
    examples.release()
    assert not blocks.is_cached
    monkeypatch.setattr(RDD, "persist", lambda rdd, storage_level: rdd)
    np.testing.assert_array_equal(logistic.fit(examples).coefficients, expected)


def gini_impurity(weights, labels):
    return 1 - np.sum((np.bincount(labels, weights) / weights.sum()) ** 2)


def impurities_by_threshold(values, weights, labels):
    """Return the weighted Gini impurity of a split at each midpoint of adjacent distinct values."""
    distinct = np.unique(values)
    return {
        threshold: sum(
            weights[mask].sum() * gini_impurity(weights[mask], labels[mask])
            for mask in (values > threshold, values <= threshold)
        )
        for threshold in (distinct[1:] + distinct[:-1]) / 2
    }
