"""Tests for the nested subsampling that warm-starts logistic regression on very large tables."""

from dataclasses import replace

import numpy as np

from tests.test_classifiers import make_level_examples, make_classification_data
from tierwise.models import logistic
from tierwise.models.examples import LevelExamples, unpersist_on_exit
from tierwise.models.logistic import Logistic


def test_nested_subsamples_share_one_table_scan(spark, monkeypatch):
    examples = make_level_examples(spark, *make_classification_data(3, n_rows=4000))
    rows_read = spark.sparkContext.accumulator(0)
    estimator = Logistic(max_iterations=1)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(logistic, "MAX_COLD_START_ROWS", 100)
    instrumented = replace(
        examples, rows=examples.rows.mapInArrow(count_rows, examples.rows.schema)
    )
    with unpersist_on_exit([instrumented, examples]):
        actual = estimator.solve(instrumented).coefficients
        assert rows_read.value == 2 * examples.n_rows
        monkeypatch.setattr(LevelExamples, "kept", lambda self, name, rows: rows)
        np.testing.assert_allclose(
            actual, estimator.solve(examples).coefficients, atol=1e-5
        )
    assert not logistic._subsample_by_weight(instrumented.rows).storageLevel.useDisk
