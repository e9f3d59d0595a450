"""Model monitoring queries on `prediction_log`, `label_feedback` and `new_messages`."""

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import LEVELS
from tierwise.functions.times import utc_week
from tierwise.models.vocabulary import Vocabulary
from tierwise.operators import label_quality
from tierwise.operators.corpus import deduplicate_messages, prepare_messages
from tierwise.operators.drift import text_drift
from tierwise.operators.feedback import approved_labels
from tierwise.operators.labels import count_rows_per_class
from tierwise.operators.monitoring import (
    confidence_quantiles,
    unseen_paths,
    weekly_performance,
)
from tierwise.plans import monitoring
from tierwise.plans.stores import FeedbackStore, PredictionStore
from tierwise.queries import inputs
from tierwise.runtime.workspace import new_output_path
from tierwise.sources.tables import read_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_feedback")


def merge_current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into a store in batches and return the latest prediction per message."""
    store = PredictionStore(spark, new_output_path(spark, "predictions"))
    store.backfill(_read_prediction_log(spark, data_dir))
    return store.read()


def merge_feedback_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the reviews into a store in batches and return the approved human labels."""
    store = FeedbackStore(spark, new_output_path(spark, "feedback"))
    store.backfill(_read_reviews(spark, data_dir))
    return store.read().select("message_id", "feedback_id", "reviewed_at", *LEVELS)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the uncertain predictions awaiting a verdict, least confident first."""
    output_path = new_output_path(spark, "queue")
    return monitoring.write_review_queue(
        _read_prediction_log(spark, data_dir),
        _read_reviews(spark, data_dir),
        output_path,
    )


def review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inter-annotator agreement per level, as a benchmark for model accuracy."""
    return label_quality.compute_review_agreement(_read_reviews(spark, data_dir))


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of incoming text from the training corpus."""
    dated_messages = deduplicate_messages(
        read_table(spark, data_dir, "new_messages").dropna(subset="sent_at")
    )
    messages = prepare_messages(dated_messages).withColumn(
        "week_start", utc_week("sent_at")
    )
    return text_drift(
        messages, Vocabulary.fit(inputs.corpus(spark, data_dir)), ["week_start"]
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of predicted labels from training labels per week, model and level."""
    baseline = count_rows_per_class(inputs.tickets(spark, data_dir))
    return monitoring.prediction_drift(_read_prediction_log(spark, data_dir), baseline)


def performance_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy on human-labelled messages per week and model."""
    return weekly_performance(
        _read_prediction_log(spark, data_dir),
        approved_labels(_read_reviews(spark, data_dir)),
    )


def retraining_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return alerts for weeks in which a model had label drift or low accuracy."""
    return monitoring.write_alerts(
        _read_prediction_log(spark, data_dir),
        _read_reviews(spark, data_dir),
        count_rows_per_class(inputs.tickets(spark, data_dir)),
        new_output_path(spark, "alerts"),
    )


def unseen_predicted_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find predicted parent-child label pairs that never occur in the training data."""
    return unseen_paths(
        _read_prediction_log(spark, data_dir), inputs.tickets(spark, data_dir)
    )


def approx_confidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of prediction confidence per week, model and level."""
    return confidence_quantiles(_read_prediction_log(spark, data_dir))
