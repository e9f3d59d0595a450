"""Training pipeline that turns raw tickets into saved models and evaluation reports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import LEVELS, Settings
from tierwise.errors import InvalidInputError
from tierwise.models.cascade import Cascade
from tierwise.models.forest import Forest
from tierwise.models.logistic import Logistic
from tierwise.models.registry import ModelRegistry
from tierwise.models.ticket_model import TicketModel, fit_models
from tierwise.operators.corpus import build_corpus
from tierwise.operators.split import plan_split
from tierwise.plans.corpus import describe_tickets, usable_tickets
from tierwise.plans.evaluation import evaluate
from tierwise.plans.ingest import load_exports
from tierwise.runtime.concurrency import map_concurrently, run_concurrently
from tierwise.runtime.workspace import ScratchSpace, materialize
from tierwise.sources.csv_files import CsvFiles
from tierwise.sources.exports import with_row_id

ALL_MODELS = "all"
TRUE_LABEL_COLUMNS = {level: f"{level}_true" for level in LEVELS}


@dataclass(frozen=True)
class SplitCorpus:
    """A materialized corpus whose `side` column assigns each row to the training or test set."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set, used to fit the vocabulary and classifiers."""
        return self.rows.filter(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        """The held-out test set."""
        return self.rows.filter(F.col("side") == "test")

    def relabelled(
        self, levels: Sequence[str], labels: Sequence[Column]
    ) -> "SplitCorpus":
        """Return the same split with a custom hierarchy, given as one label column per level."""
        if len(labels) != len(levels):
            raise ValueError(
                f"{len(levels)} levels need as many label columns, got {len(labels)}"
            )
        return SplitCorpus(self.rows.withColumns(dict(zip(levels, labels))))


@dataclass(frozen=True)
class TrainingRun:
    """The corpus, fitted models and evaluation metrics of a training run."""

    corpus: SplitCorpus
    models: dict[str, TicketModel]
    score_sheet: DataFrame


def choose_cascades(
    model_name: str = ALL_MODELS,
    forest: Forest = Forest(),
    logistic: Logistic = Logistic(),
) -> dict[str, Cascade]:
    """Return the standard cascades for `model_name`: 'rf', 'lr' or 'all'."""
    cascades = {"rf": Cascade.of(forest), "lr": Cascade.of(logistic)}
    if model_name == ALL_MODELS:
        return cascades
    if model_name not in cascades:
        options = ", ".join([*cascades, ALL_MODELS])
        raise ValueError(f"Unknown model {model_name!r}; choose one of {options}")
    return {model_name: cascades[model_name]}


def split_corpus(tickets: DataFrame, settings: Settings = Settings()) -> SplitCorpus:
    """Clean normalized tickets and plan the train/test split concurrently, as it needs no text."""
    corpus, assign_split = run_concurrently(
        tickets.sparkSession,
        lambda: materialize(build_corpus(tickets, settings.desk, in_batches=True)),
        lambda: plan_split(tickets, settings.split),
    )
    return SplitCorpus(corpus.transform(assign_split))


def predict_labelled(model: TicketModel, documents: DataFrame) -> DataFrame:
    """Score labelled documents, returning `<level>_true`, `<level>_pred` and `<level>_conf`."""
    true_label_columns = {
        level: f"{level}_true" for level in model.cascade.chain.levels
    }
    return model.in_batches().predict(documents).withColumnsRenamed(true_label_columns)


def fit_and_promote(
    documents: DataFrame,
    cascades: Mapping[str, Cascade],
    models_dir: str,
    settings: Settings = Settings(),
) -> dict[str, TicketModel]:
    """Fit each cascade, register it under its name and promote it to the serving version."""
    spark = documents.sparkSession
    models = dict(
        zip(cascades, fit_models(documents, list(cascades.values()), settings))
    )

    def register_and_promote(name: str) -> None:
        registry = ModelRegistry(spark, models_dir, name)
        registry.promote(registry.register(models[name]))

    map_concurrently(spark, register_and_promote, models)
    return models


def train_on_corpus(
    corpus: SplitCorpus,
    output_dir: str,
    cascades: Mapping[str, Cascade],
    settings: Settings = Settings(),
    summary: dict | None = None,
) -> TrainingRun:
    """Train named cascades that share a hierarchy and evaluate them on the same test set.

    Writes the models to `<output_dir>/models`, and the evaluation reports and dataset `summary` to
    `<output_dir>/reports`.
    """
    spark = corpus.rows.sparkSession
    models_dir = f"{output_dir}/models"
    models = fit_and_promote(corpus.train, cascades, models_dir, settings)
    chain = next(iter(models.values())).cascade.chain
    case_columns = (
        F.col("row_id").alias("case_id"),
        "ticket_id",
        "ticket_summary",
        "text_combined",
    )
    holdout = corpus.test.select(*case_columns, *chain.levels)
    predictions, model_paths = [], {}
    for name, model in models.items():
        predictions.append(
            predict_labelled(model, holdout).withColumn("model", F.lit(name))
        )
        registry = ModelRegistry(spark, models_dir, name)
        model_paths[name] = registry.location(registry.serving_version())
    with ScratchSpace(spark) as scratch:
        all_predictions = scratch.table(reduce(DataFrame.union, predictions))
        scores = evaluate(
            all_predictions, f"{output_dir}/reports", summary, model_paths, chain
        )
    return TrainingRun(corpus, models, scores)


def train(
    raw_tickets: DataFrame,
    output_dir: str,
    cascades: Mapping[str, Cascade],
    settings: Settings = Settings(),
) -> TrainingRun:
    """Normalize, clean and split raw tickets, then run `train_on_corpus`."""
    tickets = usable_tickets(raw_tickets)
    corpus, summary = run_concurrently(
        raw_tickets.sparkSession,
        lambda: split_corpus(tickets, settings),
        lambda: describe_tickets(tickets),
    )
    if summary["n_rows"] < 2:
        raise InvalidInputError(
            "Training and testing need at least two rows with a root label"
        )
    return train_on_corpus(corpus, output_dir, cascades, settings, summary)


def train_from_exports(
    exports: CsvFiles,
    output_dir: str,
    cascades: Mapping[str, Cascade],
    settings: Settings = Settings(),
    strict: bool = False,
) -> TrainingRun:
    """Load ticket exports with `load_exports`, then `train` on them in file order."""
    return train(
        with_row_id(load_exports(exports, output_dir, strict)),
        output_dir,
        cascades,
        settings,
    )
