"""Feature vectors stored as NumPy blocks on the executors for iterative training."""

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.models.sparse_products import ColumnSubset, SparseMatrix
from tierwise.runtime.shipping import ship_library

# Features, labels and weights for a batch of rows.
Block = tuple[SparseMatrix | ColumnSubset, np.ndarray, np.ndarray]


def compress(vectors: pa.StructArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse vectors to CSR arrays: row offsets, feature indices and values."""
    indices, values = vectors.flatten()
    offsets = indices.offsets.to_numpy()
    return (
        offsets - offsets[0],
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )


def with_intercept(vectors: pa.StructArray, n_features: int) -> SparseMatrix:
    """Convert the vectors to a sparse matrix, appending an intercept column of ones."""
    offsets, indices, values = compress(vectors)
    return SparseMatrix.of(
        offsets + np.arange(len(offsets)),
        np.insert(indices, offsets[1:], n_features),
        np.insert(values, offsets[1:], 1.0),
        n_features + 1,
    )


def build_sparse_blocks(examples_df: DataFrame, n_features: int) -> RDD[Block]:
    """Pack `features`, `label` and `weight` into blocks, appending an intercept column of ones.

    Returns an RDD so that every iteration reuses the same cached arrays without query planning.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = with_intercept(batch["features"], n_features)
            block = features, batch["label"].to_numpy(), batch["weight"].to_numpy()
            yield pa.record_batch({"block": [pickle.dumps(block)]})

    ship_library(examples_df.sparkSession)
    df = examples_df.select("features", F.col("label").cast("int"), "weight")
    return df.mapInArrow(serialize_blocks, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )
