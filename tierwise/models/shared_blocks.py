"""A cache of NumPy blocks shared by all levels of a hierarchy.

Each level's feature columns are a prefix of those of any deeper level, so they share one matrix.
"""

import pickle
import threading
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.models.blocks import Block, with_intercept
from tierwise.models.sparse_products import ColumnSubset, SparseMatrix
from tierwise.runtime.shipping import ship_library

# Rows are buffered by label depth. Above this total, the largest buffer is flushed.
MAX_BUFFERED_ROWS = 8_000
# Sized so that a block's residuals for a few dozen classes fit in the CPU cache.
BLOCK_ROWS = 3_000

# A block's feature matrix and its class indices per level; -1 marks a missing label.
SharedBlock = tuple[SparseMatrix, np.ndarray]


def _rebatch_by_depth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows by their deepest labelled level, so deeper levels can skip whole batches."""
    buffers = defaultdict(list)

    def count_buffered(depth: int) -> int:
        return sum(map(len, buffers[depth]))

    def flush(depth: int) -> list[pa.RecordBatch]:
        return (
            pa.Table.from_batches(buffers.pop(depth))
            .combine_chunks()
            .to_batches(BLOCK_ROWS)
        )

    for batch in batches:
        depths = batch["depth"].to_numpy()
        for depth in np.unique(depths):
            buffers[depth].append(batch.filter(depths == depth))
        while sum(map(count_buffered, buffers)) > MAX_BUFFERED_ROWS:
            yield from flush(max(buffers, key=count_buffered))
    for depth in list(buffers):
        yield from flush(depth)


def _pack_blocks(
    n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_depth(batches):
        labels = batch["labels"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
        block = with_intercept(batch["features"], n_features), labels
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _select_level_block(
    place: int, columns: np.ndarray, weights: np.ndarray, block: SharedBlock
) -> Iterator[Block]:
    features, labels = block[0], block[1][place]
    if (has_label := labels >= 0).any():
        yield ColumnSubset(features, columns), np.maximum(labels, 0), weights[
            labels
        ] * has_label


class SharedBlocks:
    """Cached blocks with the deepest level's `features` and a nullable class index per level."""

    def __init__(
        self, rows: DataFrame, class_indices: Sequence[Column], n_features: int
    ):
        labels = F.array(*(F.coalesce(index, F.lit(-1)) for index in class_indices))
        labelled_levels = (
            F.when(F.col("labels")[i] >= 0, i) for i in range(len(class_indices))
        )
        self._rows = (
            rows.select("features", labels.alias("labels"))
            .withColumn("depth", F.array_max(F.array(*labelled_levels)))
            .filter(F.isnotnull("depth"))
        )
        self._n_features = n_features
        self._lock = threading.Lock()
        self._cached: RDD[SharedBlock] | None = None

    def of_level(
        self, place: int, n_features: int, class_weights: Sequence[float]
    ) -> RDD[Block]:
        """Return the blocks for the level at index `place`. Unlabelled rows get zero weight."""
        columns = np.append(np.arange(n_features), self._n_features)
        return self._filled().flatMap(
            partial(_select_level_block, place, columns, np.array(class_weights))
        )

    def release(self) -> None:
        """Unpersist the cached blocks."""
        with self._lock:
            if self._cached is not None:
                self._cached.unpersist()
            self._cached = None

    def _filled(self) -> RDD[SharedBlock]:
        with self._lock:
            if self._cached is None:
                ship_library(self._rows.sparkSession)
                packed_df = self._rows.mapInArrow(
                    partial(_pack_blocks, self._n_features), "block binary"
                )
                blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
                # This storage level avoids decompressing in-memory blocks on every pass.
                self._cached = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
                # Materialise now, or concurrent levels would each do so on different executors.
                self._cached.count()
            return self._cached
