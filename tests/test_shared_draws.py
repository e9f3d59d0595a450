"""Test reuse of warm-start samples across logistic regression fits on one large dataset."""

from tests.test_classifiers import make_level_examples, make_classification_data
from tierwise.models import logistic
from tierwise.models.logistic import Logistic


def test_fits_with_same_weighting_share_cached_samples_until_released(
    spark, monkeypatch
):
    examples = make_level_examples(spark, *make_classification_data(3))
    searched_blocks = []
    original_search = Logistic._search

    def search_spy(self, blocks, *args):
        searched_blocks.append(blocks)
        return original_search(self, blocks, *args)

    monkeypatch.setattr(logistic, "MAX_COLD_START_ROWS", 100)
    monkeypatch.setattr(Logistic, "_search", search_spy)
    for c, weighting in ((0.1, "balanced"), (10, "balanced"), (10, "none")):
        Logistic(c=c, max_iterations=1, weighting=weighting).fit(examples)
    first_sample, second_sample, unweighted_sample = searched_blocks[::2]
    assert first_sample is second_sample and first_sample is not unweighted_sample
    examples.release()
    assert not any(blocks.is_cached for blocks in searched_blocks)
