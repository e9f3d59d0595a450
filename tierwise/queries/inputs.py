"""Input loaders and model builders shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.models.cascade import Cascade
from tierwise.models.classifiers import LevelClassifier
from tierwise.models.logistic import Logistic
from tierwise.models.registry import ModelRegistry
from tierwise.models.ticket_model import TicketModel, fit_model
from tierwise.operators.corpus import build_corpus
from tierwise.operators.labels import normalize_labels
from tierwise.plans.retraining import Retrainer
from tierwise.plans.training import choose_cascades, fit_and_promote, split_corpus
from tierwise.runtime.sizing import repartition_if_small
from tierwise.runtime.workspace import ScratchSpace, new_output_path
from tierwise.sources.csv_files import CsvFiles
from tierwise.sources.exports import parse_exports
from tierwise.sources.tables import read_table
from tierwise.sources.uploads import parse_uploads

# Published coefficients need a tighter convergence tolerance than predictions do.
CONVERGED_LOGISTIC = Logistic(tolerance=1e-6)


def exports(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read and parse the ticket exports used for training."""
    return parse_exports(
        repartition_if_small(read_table(spark, data_dir, "ticket_exports"))
    )


def load_uploads(spark: SparkSession, data_dir: str) -> CsvFiles:
    """Read and parse the files uploaded for scoring."""
    return parse_uploads(
        repartition_if_small(read_table(spark, data_dir, "message_uploads"))
    )


def tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled emails usable for training, with normalized labels."""
    return normalize_labels(read_table(spark, data_dir, "interactions"))


def corpus(spark: SparkSession, data_dir: str, in_batches: bool = False) -> DataFrame:
    """Return the training corpus without materializing it."""
    return build_corpus(tickets(spark, data_dir), in_batches=in_batches)


def build_serving_registry(
    spark: SparkSession, data_dir: str, model: str
) -> ModelRegistry:
    """Create a registry that serves a standard model fitted on the training split."""
    models_dir = new_output_path(spark, "models")
    documents = split_corpus(tickets(spark, data_dir)).train
    fit_and_promote(documents, choose_cascades(model), models_dir)
    return ModelRegistry(spark, models_dir, model)


def fit_on_full_corpus(
    spark: SparkSession, data_dir: str, classifier: LevelClassifier
) -> TicketModel:
    """Fit a cascade on the full corpus, using the same classifier type at every level."""
    with ScratchSpace(spark) as scratch:
        documents = scratch.table(corpus(spark, data_dir, in_batches=True))
        return fit_model(documents, Cascade.of(classifier))


def build_logistic_retrainer(spark: SparkSession, data_dir: str) -> Retrainer:
    """Create a retrainer for logistic cascades on the corpus, with a new, empty registry."""
    registry = ModelRegistry(spark, new_output_path(spark, "models"), "lr")
    return Retrainer(
        split_corpus(tickets(spark, data_dir)), Cascade.of(Logistic()), registry
    )
