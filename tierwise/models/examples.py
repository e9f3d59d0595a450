"""Weighted training examples for each level of a cascade."""

import logging
import math
import threading
from collections.abc import Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import LEVELS, MISSING
from tierwise.functions.arrays import (
    literal_array,
    named_vector,
    sparse_vector,
    vector_size,
)
from tierwise.models.blocks import Block, build_sparse_blocks
from tierwise.models.shared_blocks import SharedBlocks
from tierwise.operators.labels import class_sizes

log = logging.getLogger(__name__)

# Training is iterative, and overhead would dominate tasks with fewer rows than this.
MIN_ROWS_PER_TASK = 8_000

BALANCED = "balanced"
UNWEIGHTED = "none"


def validate_weighting(weighting: str, *choices: str) -> None:
    """Raise `ValueError` if the class weighting is not one of `choices`."""
    if weighting not in choices:
        raise ValueError(
            f"Unknown weighting {weighting!r}; choose one of {', '.join(choices)}"
        )


@dataclass
class LevelExamples:
    """Training data for one level, with row counts per class in class index order.

    `rows` is None if there are fewer than two classes. Each row has `features`, a class index
    `label`, a class-balancing `weight`, and a `key` for seeding per-row random sampling.
    """

    level: str
    class_sizes: dict[str, int]
    parents: tuple[str, ...]
    n_features: int
    rows: DataFrame | None

    def __post_init__(self) -> None:
        self._blocks: dict[Hashable, RDD[Block]] = {}
        self._kept: dict[Hashable, DataFrame] = {}
        self._shared: tuple[SharedBlocks, int] | None = None
        self._lock = threading.Lock()

    @property
    def classes(self) -> tuple[str, ...]:
        """The class labels in index order."""
        return tuple(self.class_sizes)

    @property
    def n_rows(self) -> int:
        """The number of rows."""
        return sum(self.class_sizes.values())

    def share(self, blocks: SharedBlocks, level_index: int) -> None:
        """Use blocks shared across levels, where `level_index` identifies this level."""
        self._shared = blocks, level_index

    def blocks(self) -> RDD[Block]:
        """Return the rows as NumPy blocks, cached and reused across fits until `release`."""
        if self._shared is None:
            return self.blocks_of(None, self.rows)
        with self._lock:
            if None not in self._blocks:
                (shared, level_index), weights = self._shared, _class_weights(
                    self.class_sizes
                )
                self._blocks[None] = shared.of_level(
                    level_index, self.n_features, weights
                )
            return self._blocks[None]

    def blocks_of(self, cache_key: Hashable, df: DataFrame) -> RDD[Block]:
        """Return a subset of the rows as blocks, cached under `cache_key` for reuse across fits."""
        with self._lock:
            if cache_key not in self._blocks:
                blocks = build_sparse_blocks(df, self.n_features)
                self._blocks[cache_key] = blocks.persist(
                    StorageLevel.MEMORY_AND_DISK_DESER
                )
            return self._blocks[cache_key]

    def kept(self, cache_key: Hashable, df: DataFrame) -> DataFrame:
        """Eagerly persist a subset of the rows under `cache_key` for reuse across fits."""
        with self._lock:
            if cache_key not in self._kept:
                self._kept[cache_key] = df.persist(StorageLevel.DISK_ONLY)
                self._kept[cache_key].count()
            return self._kept[cache_key]

    def release(self) -> None:
        """Unpersist all cached data."""
        with self._lock:
            for cache in (self._blocks, self._kept):
                while cache:
                    cache.popitem()[1].unpersist()
            if self._shared is not None:
                self._shared[0].release()


@contextmanager
def unpersist_on_exit(levels: list[LevelExamples]) -> Iterator[list[LevelExamples]]:
    """Yield the examples and unpersist their cached data on exit."""
    try:
        yield levels
    finally:
        for examples in levels:
            examples.release()


def _class_index(label_col: str, classes: Sequence[str]) -> Column:
    """Return the label's zero-based index in `classes`, or null if it is not found."""
    position = F.array_position(literal_array(classes, "string"), F.col(label_col))
    return F.nullifzero(position).cast("int") - 1


def with_features(
    df: DataFrame, parent_classes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add `features`: the text features, then a one-hot encoding of each parent label column."""
    text_features = F.col("text_features")
    size = vector_size(df, "text_features")
    one_hot_indices = []
    for column, classes in parent_classes.items():
        one_hot_indices.append(
            F.coalesce(_class_index(column, classes) + size, F.lit(-1))
        )
        size += len(classes)

    features = text_features
    if one_hot_indices:
        # Avoid a lambda here, since Spark would box every value it copies inside one.
        indices = F.array_remove(F.array(*one_hot_indices), -1)
        ones = F.array_repeat(F.lit(1.0), F.size(indices))
        features = sparse_vector(
            F.concat(text_features["indices"], indices),
            F.concat(text_features["values"], ones),
        )
    return df.select("*", named_vector(features, "features", size))


def _class_weights(class_counts: dict[str, int]) -> list[float]:
    """Return the row weight for each class such that all classes have the same total weight."""
    n_rows = sum(class_counts.values())
    return [n_rows / (len(class_counts) * count) for count in class_counts.values()]


def _coalesce_by_row_count(df: DataFrame, n_rows: int) -> DataFrame:
    return df.coalesce(max(2, math.ceil(n_rows / MIN_ROWS_PER_TASK)))


def _build_balanced_examples(
    df: DataFrame, level: str, class_counts: dict[str, int]
) -> DataFrame:
    """Build training examples in which every class has the same total weight."""
    weights = literal_array(_class_weights(class_counts), "double")
    class_index = _class_index(level, list(class_counts))
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(class_counts)}}
    key_cols = ["row_id"] if "row_id" in df.columns else ["features", level]
    examples_df = df.select(
        "features",
        class_index.cast("double").alias("label", metadata=label_metadata),
        F.get(weights, class_index).alias("weight"),
        F.xxhash64(*key_cols).alias("key"),
    )
    return _coalesce_by_row_count(examples_df, sum(class_counts.values()))


def _attach_shared_blocks(
    df: DataFrame,
    levels: Sequence[LevelExamples],
    class_counts: Mapping[str, dict[str, int]],
) -> None:
    """Share a single copy of the feature blocks across the levels."""
    deepest_level = levels[-1]
    features_df = with_features(
        df, {parent: list(class_counts[parent]) for parent in deepest_level.parents}
    )
    class_indices = [
        _class_index(examples.level, examples.classes) for examples in levels
    ]
    n_rows = max(examples.n_rows for examples in levels)
    blocks = SharedBlocks(
        _coalesce_by_row_count(features_df, n_rows),
        class_indices,
        deepest_level.n_features,
    )
    for level_index, examples in enumerate(levels):
        examples.share(blocks, level_index)


def build_level_examples(
    df: DataFrame,
    levels: Sequence[str] = LEVELS,
    chained: bool = True,
    missing: str = MISSING,
) -> list[LevelExamples]:
    """Build per-level training examples, reusable across classifiers, excluding `missing` labels.

    `df` contains `text_features` and the labels. Training scans it several times, so it should be
    materialized. Rows are keyed by `row_id`, or by their content if that column is absent. If
    `chained`, each level also uses the ground-truth labels of all its ancestors as features.
    """
    class_counts = class_sizes(df, levels, missing)
    n_text_features = vector_size(df, "text_features")

    def prepare_level(level: str) -> LevelExamples:
        ancestors = levels[: levels.index(level)] if chained else ()
        parent_classes = {parent: list(class_counts[parent]) for parent in ancestors}
        n_features = n_text_features + sum(map(len, parent_classes.values()))
        if len(class_counts[level]) < 2:
            message = "Level %s has too little to learn from: %d rows, %d classes"
            log.warning(
                message,
                level,
                sum(class_counts[level].values()),
                len(class_counts[level]),
            )
            examples_df = None
        else:
            labeled_df = df.filter(F.col(level) != missing)
            examples_df = _build_balanced_examples(
                with_features(labeled_df, parent_classes), level, class_counts[level]
            )
        return LevelExamples(
            level, class_counts[level], tuple(parent_classes), n_features, examples_df
        )

    level_examples = [prepare_level(level) for level in levels]
    if (
        len(
            trainable := [
                examples for examples in level_examples if examples.rows is not None
            ]
        )
        > 1
    ):
        _attach_shared_blocks(df, trainable, class_counts)
    return level_examples
