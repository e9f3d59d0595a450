"""Classifier protocols and Spark ML adapters for the cascade. See also `Logistic` and `Forest`."""

import importlib
from dataclasses import dataclass
from typing import Protocol, Self

import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.arrays import named_vector, vector_size
from tierwise.models.examples import LevelExamples
from tierwise.runtime import filesystem


class LevelModel(Protocol):
    """A fitted classifier."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Score `features`, adding a `prediction` class index and an optional `probability` array."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model from `folder`."""


class LevelClassifier(Protocol):
    """An estimator for one level, with a name and a class weighting strategy."""

    name: str
    weighting: str | None

    def fit(self, examples: LevelExamples) -> LevelModel:
        """Fit a model on the training examples."""


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the class `probability` array and its argmax as `prediction` (lowest index on ties).

    The `explode` stops the optimizer from inlining every level's scoring into a downstream filter.
    """
    argmax = F.array_position("probability", F.array_max("probability")) - 1
    scored_df = df.withColumn("probability", F.explode(F.array(probability)))
    return scored_df.withColumn("prediction", argmax)


def get_class_path(obj: object) -> str:
    """Return an object's fully qualified class name, for use with `import_class`."""
    return f"{type(obj).__module__}.{type(obj).__name__}"


def import_class(path: str) -> type:
    """Import a class by its fully qualified name."""
    module, _, name = path.rpartition(".")
    return getattr(importlib.import_module(module), name)


def with_ml_vectors(df: DataFrame) -> DataFrame:
    """Convert `features` to Spark ML sparse vectors with a UDF, since SQL cannot cast to them."""
    size = vector_size(df, "features")

    @F.arrow_udf(VectorUDT())
    def as_ml_vector(vector_struct: pa.Array) -> pa.Array:
        return vector_struct

    sparse_fields = F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size")
    vector_struct = F.struct(*sparse_fields, "features.indices", "features.values")
    # The `explode` evaluates `features` once and keeps its nested lambdas out of the UDF call.
    features_df = df.withColumn("features", F.explode(F.array("features")))
    vector = as_ml_vector.asNondeterministic()(vector_struct)
    return features_df.select(
        *df.drop("features").columns, named_vector(vector, "features", size)
    )


@dataclass(frozen=True)
class SparkMLModel:
    """A fitted Spark ML classifier."""

    model: Model

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `prediction`, and `probability` if the classifier provides it."""
        scored_df = self.model.transform(with_ml_vectors(df))
        if "probability" not in scored_df.columns:
            return scored_df
        return scored_df.withColumn(
            "probability", vector_to_array(F.col("probability"))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        self.model.save(f"{folder}/model")
        filesystem.write_json(spark, f"{folder}/class.json", get_class_path(self.model))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a saved model from `folder`."""
        model_class = import_class(filesystem.read_json(spark, f"{folder}/class.json"))
        return cls(model_class.load(f"{folder}/model"))


@dataclass(frozen=True)
class SparkMLClassifier:
    """An adapter for any Spark ML classifier. Set `weightCol="weight"` to balance the classes."""

    estimator: Estimator
    name: str = "custom"
    weighting = None

    def fit(self, examples: LevelExamples) -> SparkMLModel:
        """Fit a copy of the estimator, because levels are fitted concurrently."""
        return SparkMLModel(self.estimator.copy().fit(with_ml_vectors(examples.rows)))
