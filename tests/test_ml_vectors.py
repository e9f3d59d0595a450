"""Tests for converting sparse features to Spark ML vectors."""

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tierwise.functions.arrays import named_vector, sparse_vector, vector_size
from tierwise.models.classifiers import with_ml_vectors
from tierwise.runtime.sizing import create_local_dataframe


def test_converts_to_ml_vectors_without_densifying(spark, capsys):
    size = 5000
    entries = [([], []), ([0, 7, 4999], [0.5, 2.0, 1.0])]
    df = create_local_dataframe(
        spark, entries, "indices array<int>, values array<double>"
    ).localCheckpoint()
    vector = named_vector(
        sparse_vector(F.col("indices"), F.col("values")), "features", size
    )
    converted_df = with_ml_vectors(df.select(vector))
    converted_df.explain()
    assert "array_repeat" not in capsys.readouterr().out
    assert vector_size(converted_df, "features") == size
    expected = [SparseVector(size, *entry) for entry in entries]
    assert [row.features for row in converted_df.collect()] == expected
