"""Tests for appending one-hot encoded parent labels to the text features."""

from tests.test_cascade import make_labelled_vectors
from tierwise.config import MISSING
from tierwise.models.examples import with_features


def test_appends_parent_features_using_codegen(spark, capsys):
    rows = [
        ([0.1], "b", "p", "u"),
        ([0.2], MISSING, "q", "u"),
        ([0.3], "new", None, "u"),
    ]
    vectors_df = make_labelled_vectors(spark, rows).localCheckpoint()
    features_df = with_features(vectors_df, {"y2": ["a", "b"], "y3": ["p", "q"]})
    features_df.explain()
    assert "lambda" not in capsys.readouterr().out
    assert [tuple(row.features) for row in features_df.collect()] == [
        ([0, 2, 3], [0.1, 1, 1]),
        ([0, 4], [0.2, 1]),
        ([0], [0.3]),
    ]
