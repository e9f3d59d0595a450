"""A classifier chain in which each level also uses its ancestors' labels as features."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import LEVELS, MISSING
from tierwise.errors import NotFittedError
from tierwise.functions.arrays import literal_array
from tierwise.functions.chains import Chain
from tierwise.models.classifiers import (
    LevelClassifier,
    LevelModel,
    get_class_path,
    import_class,
)
from tierwise.models.examples import (
    LevelExamples,
    build_level_examples,
    unpersist_on_exit,
    with_features,
)
from tierwise.models.logistic import LogisticModel
from tierwise.runtime import filesystem
from tierwise.runtime.concurrency import map_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedLevel:
    """One level of a fitted cascade. `model` is None if there are fewer than two classes."""

    level: str
    classifier: str
    weighting: str | None
    missing: str
    classes: tuple[str, ...]
    parents: tuple[str, ...]
    model: LevelModel | None

    def predict(
        self, df: DataFrame, parent_classes: dict[str, tuple[str, ...]]
    ) -> DataFrame:
        """Add the predicted label and confidence, given the classes of each parent label column."""
        scored_df = df
        label = F.lit(self.classes[0] if self.classes else self.missing)
        confidence = F.lit(1.0)
        if self.model is not None:
            scored_df = self.model.transform(with_features(df, parent_classes))
            class_index = F.col("prediction").cast("int")
            label = F.get(literal_array(self.classes, "string"), class_index)
            if "probability" in scored_df.columns:
                confidence = F.get("probability", class_index)
            else:
                confidence = F.lit(None).cast("double")
        return scored_df.select(
            *df.columns,
            label.alias(f"{self.level}_pred"),
            confidence.alias(f"{self.level}_conf"),
        )

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Save the model under the cascade's folder and return the level's metadata."""
        if self.model is not None:
            self.model.save(spark, f"{folder}/{self.level}")
        return vars(self) | {"model": self.model and get_class_path(self.model)}

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "FittedLevel":
        """Load a level from the metadata returned by `save`."""
        overrides = {name: tuple(metadata[name]) for name in ("classes", "parents")}
        if metadata["model"]:
            overrides["model"] = import_class(metadata["model"]).load(
                spark, f"{folder}/{metadata['level']}"
            )
        return cls(**metadata | overrides)


@dataclass(frozen=True)
class FittedCascade:
    """A fitted cascade, with levels ordered from root to leaf."""

    levels: tuple[FittedLevel, ...]

    @property
    def name(self) -> str:
        """The names of the levels' classifiers, joined by '+'."""
        return "+".join(level.classifier for level in self.levels)

    @property
    def chain(self) -> Chain:
        """The label hierarchy used to evaluate predictions."""
        return Chain(
            tuple(level.level for level in self.levels), self.levels[0].missing
        )

    def parent_classes(
        self, level: FittedLevel, suffix: str = ""
    ) -> dict[str, tuple[str, ...]]:
        """Return the classes of each parent of `level`, keyed by parent name plus `suffix`."""
        classes_by_level = {fitted.level: fitted.classes for fitted in self.levels}
        return {parent + suffix: classes_by_level[parent] for parent in level.parents}

    def in_batches(self) -> "FittedCascade":
        """Return a copy whose logistic levels score in Arrow batches, for large tables."""

        def enable_batching(level: FittedLevel) -> FittedLevel:
            if not isinstance(level.model, LogisticModel):
                return level
            return replace(level, model=replace(level.model, batched=True))

        return FittedCascade(tuple(map(enable_batching, self.levels)))

    def predict(self, df: DataFrame, parent_suffix: str = "_pred") -> DataFrame:
        """Add `<level>_pred` and `<level>_conf` to rows with `text_features`, without a shuffle.

        Each level uses its ancestors' predicted labels by default. Set `parent_suffix` to use other
        columns, such as the ground-truth labels.
        """
        for level in self.levels:
            df = level.predict(df, self.parent_classes(level, parent_suffix))
        return df

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the cascade to a new folder, writing the metadata last as a commit marker."""
        metadata = map_concurrently(
            spark, lambda level: level.save(spark, folder), self.levels
        )
        filesystem.publish_json(spark, f"{folder}/levels.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FittedCascade":
        """Load a saved cascade from `folder`."""
        if not filesystem.exists(spark, f"{folder}/levels.json"):
            raise FileNotFoundError(f"No cascade at {folder}; fit and save one first")
        metadata = filesystem.read_json(spark, f"{folder}/levels.json")
        return cls(
            tuple(
                map_concurrently(
                    spark, partial(FittedLevel.load, spark, folder), metadata
                )
            )
        )


@dataclass(frozen=True)
class Cascade:
    """An estimator with one classifier per hierarchy level. `missing` marks an unknown label."""

    classifiers: Sequence[LevelClassifier]
    levels: Sequence[str] = LEVELS
    missing: str = MISSING

    def __post_init__(self) -> None:
        if not self.levels or len(set(self.levels)) < len(self.levels):
            raise ValueError("A cascade needs one or more levels with different names")
        if len(self.classifiers) != len(self.levels):
            raise ValueError(
                f"{len(self.levels)} levels need as many classifiers, got {len(self.classifiers)}"
            )

    @classmethod
    def of(
        cls,
        classifier: LevelClassifier,
        levels: Sequence[str] = LEVELS,
        missing: str = MISSING,
    ) -> "Cascade":
        """Create a cascade that uses the same classifier at every level."""
        return cls((classifier,) * len(levels), levels, missing)

    def fit(self, df: DataFrame) -> FittedCascade:
        """Fit on a DataFrame with `text_features` and ground-truth labels."""
        with unpersist_on_exit(
            build_level_examples(df, self.levels, missing=self.missing)
        ) as examples:
            return self.fit_examples(df.sparkSession, examples)

    def fit_examples(
        self, spark: SparkSession, examples: Sequence[LevelExamples]
    ) -> FittedCascade:
        """Fit on prepared examples. Ground-truth parent labels let the levels train in parallel."""

        def fit_level(task: tuple[LevelClassifier, LevelExamples]) -> FittedLevel:
            classifier, dataset = task
            model = None
            if dataset.rows is not None:
                model = classifier.fit(dataset)
                log.info(
                    "Fitted %s at %s on %d rows",
                    classifier.name,
                    dataset.level,
                    dataset.n_rows,
                )
            settings = classifier.name, classifier.weighting, self.missing
            return FittedLevel(
                dataset.level, *settings, dataset.classes, dataset.parents, model
            )

        tasks = zip(self.classifiers, examples, strict=True)
        return FittedCascade(tuple(map_concurrently(spark, fit_level, tasks)))

    def predict(self, df: DataFrame) -> NoReturn:
        """Raise `NotFittedError`. Call `predict` on the result of `fit` instead."""
        raise NotFittedError("Fit the cascade and predict with the result")

    def save(self, spark: SparkSession, folder: str) -> NoReturn:
        """Raise `NotFittedError`. Call `save` on the result of `fit` instead."""
        raise NotFittedError("Fit the cascade and save the result")
