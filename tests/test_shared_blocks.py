"""Test that all cascade levels train on one shared copy of the feature blocks."""

from dataclasses import replace

import numpy as np
import pytest

from tests.test_cascade import make_labelled_vectors
from tierwise.config import MISSING
from tierwise.models.examples import build_level_examples, unpersist_on_exit
from tierwise.models.softmax_loss import softmax_loss


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(0)
    labels = rng.choice(np.array(["a", "b", "b", "c", MISSING, None]), (20_000, 3))
    return make_labelled_vectors(
        spark, [([rng.random()], *row) for row in labels]
    ).localCheckpoint()


@pytest.mark.parametrize("chained", [True, False])
def test_shared_and_unshared_blocks_give_same_loss(vectors, chained):
    with unpersist_on_exit(build_level_examples(vectors, chained=chained)) as levels:
        with unpersist_on_exit([replace(level) for level in levels]) as unshared_levels:
            for pair in zip(levels, unshared_levels):
                coefs = np.random.default_rng(1).normal(
                    size=(3, pair[0].n_features + 1)
                )
                for balanced in (True, False):
                    results = (
                        softmax_loss(level.blocks(), coefs, balanced, True)
                        for level in pair
                    )
                    for actual, expected in zip(*results, strict=True):
                        np.testing.assert_allclose(actual, expected, rtol=1e-10)


def test_blocks_are_cached_across_levels_until_unpersisted(spark, vectors):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with unpersist_on_exit(
        build_level_examples(vectors.mapInArrow(count_rows, vectors.schema))
    ) as levels:
        rows_read.value = 0
        block_rdds = [level.blocks() for level in levels]
        assert all(rdd.count() for rdd in block_rdds) and rows_read.value == 20_000
    assert block_rdds[0].count() and rows_read.value == 40_000
