"""The end-to-end ticket model: desk configuration, vocabulary and fitted cascade."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import LEVELS, DeskConfig, Settings
from tierwise.models.cascade import Cascade, FittedCascade, FittedLevel
from tierwise.models.examples import build_level_examples, unpersist_on_exit
from tierwise.models.vocabulary import Vocabulary
from tierwise.runtime import filesystem
from tierwise.runtime.concurrency import map_concurrently, run_concurrently
from tierwise.runtime.workspace import ScratchSpace


@dataclass(frozen=True)
class TicketModel:
    """A desk configuration with its matching vocabulary and cascade, saved and loaded as a unit."""

    desk: DeskConfig
    vocabulary: Vocabulary
    cascade: FittedCascade

    def in_batches(self) -> "TicketModel":
        """Return a copy that counts terms and scores in Arrow batches, for large tables."""
        return TicketModel(
            self.desk, self.vocabulary.in_batches(), self.cascade.in_batches()
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add `<level>_pred` and `<level>_conf` to a DataFrame with a `text_combined` column."""
        return self.cascade.predict(self.vocabulary.vectorize(documents)).drop(
            "text_features"
        )

    def feature_names(self, level: FittedLevel) -> list[str | None]:
        """List a level's feature names in index order: terms, then parent classes like 'y2=Defect'.

        An empty vocabulary has a single placeholder feature, whose name is None.
        """
        parents = self.cascade.parent_classes(level)
        terms = [entry.term for entry in self.vocabulary.entries] or [None]
        return terms + [
            f"{parent}={name}" for parent in parents for name in parents[parent]
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        run_concurrently(
            spark,
            lambda: self.vocabulary.save(spark, f"{folder}/vocabulary"),
            lambda: self.cascade.save(spark, f"{folder}/cascade"),
        )
        filesystem.publish_json(spark, f"{folder}/desk.json", asdict(self.desk))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TicketModel":
        """Load a model from a folder."""
        if not filesystem.exists(spark, f"{folder}/desk.json"):
            raise FileNotFoundError(f"No model at {folder}; train one first")
        vocabulary, cascade = run_concurrently(
            spark,
            lambda: Vocabulary.load(spark, f"{folder}/vocabulary"),
            lambda: FittedCascade.load(spark, f"{folder}/cascade"),
        )
        return cls(
            DeskConfig(**filesystem.read_json(spark, f"{folder}/desk.json")),
            vocabulary,
            cascade,
        )


def fit_features(
    documents: DataFrame,
    settings: Settings,
    scratch: ScratchSpace,
    levels: Sequence[str] = LEVELS,
) -> tuple[Vocabulary, DataFrame]:
    """Fit a vocabulary and return it with a materialised table of labels and feature vectors."""
    id_columns = ["row_id"] if "row_id" in documents.columns else []
    labelled_df = documents.select(*id_columns, "text_combined", *levels)
    vocabulary = Vocabulary.fit(labelled_df, settings.vocabulary, in_batches=True)
    vectors = vocabulary.in_batches().vectorize(labelled_df)
    return vocabulary, scratch.table(vectors.drop("text_combined"))


def fit_models(
    documents: DataFrame, cascades: Sequence[Cascade], settings: Settings = Settings()
) -> list[TicketModel]:
    """Fit cascades of one hierarchy on the same documents, sharing vocabulary and features."""
    hierarchies = {(tuple(cascade.levels), cascade.missing) for cascade in cascades}
    if len(hierarchies) != 1:
        raise ValueError(
            "Cascades that are fitted together need the same levels and missing token"
        )
    ((levels, missing_token),) = hierarchies
    spark = documents.sparkSession
    with ScratchSpace(spark) as scratch:
        vocabulary, vectors = fit_features(documents, settings, scratch, levels)
        with unpersist_on_exit(
            build_level_examples(vectors, levels, missing=missing_token)
        ) as examples:
            fitted = map_concurrently(
                spark, lambda cascade: cascade.fit_examples(spark, examples), cascades
            )
    return [TicketModel(settings.desk, vocabulary, cascade) for cascade in fitted]


def fit_model(
    documents: DataFrame, cascade: Cascade, settings: Settings = Settings()
) -> TicketModel:
    """Fit a vocabulary and a cascade on labelled documents."""
    return fit_models(documents, [cascade], settings)[0]
