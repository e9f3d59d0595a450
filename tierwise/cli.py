"""Command-line interface. Run `python -m tierwise <command>` or `spark-submit` this file."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import DeskConfig, Settings, SplitSettings
from tierwise.errors import InvalidInputError
from tierwise.models.cascade import Cascade
from tierwise.models.examples import BALANCED, UNWEIGHTED
from tierwise.models.forest import BALANCED_SUBSAMPLE, Forest
from tierwise.models.logistic import Logistic
from tierwise.models.registry import ModelRegistry
from tierwise.operators.labels import count_rows_per_class, normalize_labels
from tierwise.plans import monitoring, scoring, training
from tierwise.plans.corpus import usable_tickets
from tierwise.plans.evaluation import evaluate
from tierwise.plans.ingest import load_exports
from tierwise.plans.retraining import Retrainer, list_versions
from tierwise.runtime.session import build_session
from tierwise.runtime.sizing import create_local_dataframe
from tierwise.sources.exports import check_exports, read_exports, with_row_id
from tierwise.sources.schemas import MESSAGE_SCHEMA
from tierwise.sources.tables import LEVEL_NAMES
from tierwise.sources.uploads import read_uploads

MAX_DISPLAY_ROWS = 20


def _table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumnsRenamed(LEVEL_NAMES)


def _build_settings(options: argparse.Namespace) -> Settings:
    desk = DeskConfig(
        **{field.name: getattr(options, field.name) for field in fields(DeskConfig)}
    )
    return Settings(desk, SplitSettings(options.test_share, options.seed))


def _build_cascades(options: argparse.Namespace) -> dict[str, Cascade]:
    forest = Forest(
        options.trees, options.max_depth, options.seed, options.forest_weighting
    )
    logistic = Logistic(options.c, weighting=options.logistic_weighting)
    return training.choose_cascades(options.model, forest, logistic)


def _validate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Validate ticket exports without ingesting them."""
    validation_df = check_exports(read_exports(spark, options.input, options.files))
    return validation_df.orderBy(validation_df.status == "ok", "file_name")


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, save and evaluate cascades on a folder of ticket exports."""
    cascades = _build_cascades(options)
    settings = _build_settings(options)
    exports = read_exports(spark, options.input, options.files)
    run = training.train_from_exports(
        exports, options.output, cascades, settings, options.strict
    )
    return run.score_sheet.orderBy("model", "level")


def _retrain(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train model versions with and without approved reviews, and promote the better one."""
    cascade = _build_cascades(options)[options.model]
    settings = _build_settings(options)
    reviews_df = _table(spark, options.reviews)
    exports = read_exports(spark, options.input, options.files)
    tickets_df = usable_tickets(
        with_row_id(load_exports(exports, options.output, options.strict))
    )
    corpus = training.split_corpus(tickets_df, settings)
    registry = ModelRegistry(spark, f"{options.output}/models", options.model)
    Retrainer(corpus, cascade, registry, settings).retrain(reviews_df)
    return list_versions(registry).orderBy("version", ascending=False)


def _versions(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a model's versions, newest first, optionally promoting one for serving."""
    registry = ModelRegistry(spark, options.models, options.model)
    if options.serve is not None:
        registry.promote(options.serve)
    return list_versions(registry).orderBy("version", ascending=False)


def _monitor(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the review queue and the retraining alerts for a log of served predictions."""
    log_df = _table(spark, options.log)
    reviews_df = _table(spark, options.reviews)
    baseline_df = count_rows_per_class(normalize_labels(_table(spark, options.tickets)))
    monitoring.write_review_queue(log_df, reviews_df, options.output)
    alerts_df = monitoring.write_alerts(log_df, reviews_df, baseline_df, options.output)
    return alerts_df.orderBy(alerts_df.week_start.desc(), "model_version", "reason")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict labels for the messages in a CSV file or Parquet table."""
    return scoring.score_batch(
        spark,
        options.input,
        options.output,
        options.models,
        options.model,
        options.run_time,
    )


def _score_uploads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score each CSV file in a folder, producing predictions or a rejection reason."""
    uploads = read_uploads(spark, options.input)
    return scoring.score_uploads(
        uploads, options.output, options.models, options.model, options.run_time
    )


def _score_folder(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Score all valid CSV files in a folder and write one predictions file in input order."""
    uploads = read_uploads(spark, options.input)
    return scoring.score_folder(
        uploads, options.output, options.models, options.model, options.run_time
    )


def _classify(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Classify a single message."""
    message_df = create_local_dataframe(
        spark, [(1, options.summary, options.content, None)], MESSAGE_SCHEMA
    )
    model = ModelRegistry(spark, options.models, options.model).load()
    return scoring.classify(message_df, model, options.model).drop("message_id")


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write all evaluation reports for a Parquet table of held-out predictions."""
    return evaluate(spark.read.parquet(options.input), options.output).orderBy(
        "model", "level"
    )


def _add_training_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail on an unusable file"
    )
    parser.add_argument("--test-share", type=float, default=SplitSettings.test_share)
    parser.add_argument("--seed", type=int, default=SplitSettings.seed)
    parser.add_argument("--trees", type=int, default=Forest.trees)
    parser.add_argument("--max-depth", type=int, default=Forest.max_depth)
    parser.add_argument(
        "--c", type=float, default=Logistic.c, help="inverse of the L2 penalty"
    )
    weightings = [BALANCED_SUBSAMPLE, BALANCED, UNWEIGHTED]
    parser.add_argument(
        "--forest-weighting", choices=weightings, default=Forest.weighting
    )
    parser.add_argument(
        "--logistic-weighting", choices=weightings[1:], default=Logistic.weighting
    )
    for field in fields(DeskConfig):
        parser.add_argument(f"--{field.name.replace('_', '-')}", default=field.default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tierwise")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, *path_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    validate = add_command("validate", _validate, "input")
    train = add_command("train", _train, "input", "output")
    retrain = add_command("retrain", _retrain, "input", "reviews", "output")
    versions = add_command("versions", _versions, "models")
    score = add_command("score", _score, "input", "output", "models")
    score_uploads = add_command(
        "score-uploads", _score_uploads, "input", "output", "models"
    )
    score_folder = add_command(
        "score-folder", _score_folder, "input", "output", "models"
    )
    classify = add_command("classify", _classify, "models")
    add_command("evaluate", _evaluate, "input", "output")
    add_command("monitor", _monitor, "log", "reviews", "tickets", "output")

    for command in (validate, train, retrain):
        command.add_argument(
            "--files", nargs="+", help="read only these files of the input folder"
        )
    train.add_argument("--model", choices=["rf", "lr", "all"], default="all")
    retrain.add_argument("--model", choices=["rf", "lr"], default="rf")
    for command in (train, retrain):
        _add_training_options(command)
    versions.add_argument(
        "--serve", type=int, metavar="VERSION", help="serve this version"
    )

    for command in (score, score_uploads, score_folder, classify, versions):
        command.add_argument(
            "--model", default="rf", help="the saved model's name, such as rf or lr"
        )
    for command in (score, score_uploads, score_folder):
        command.add_argument(
            "--run-time", type=datetime.fromisoformat, help="default: now"
        )
    classify.add_argument("--summary", default="")
    classify.add_argument("--content", default="")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tierwise").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        options.run(spark, options).show(MAX_DISPLAY_ROWS, truncate=40)
    except (InvalidInputError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"tierwise: {error}\n")


if __name__ == "__main__":
    main()
