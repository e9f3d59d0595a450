"""Resolution of final message labels from served predictions and human reviews."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import LEVELS
from tierwise.functions.chains import SERVED_CHAIN
from tierwise.functions.confidence import is_uncertain
from tierwise.functions.times import utc_stamp, utc_week
from tierwise.models.registry import ModelRegistry
from tierwise.operators.corpus import deduplicate_messages
from tierwise.operators.feedback import (
    CONFIDENCE_COLUMNS,
    PREDICTED_COLUMNS,
    REVIEW_ORDER,
    approvals,
    deciding_reviews,
)
from tierwise.plans.scoring import ANSWER_COLUMNS, answer
from tierwise.runtime.concurrency import run_concurrently
from tierwise.sinks.results import write_report, write_table

REVIEWED = "reviewed"
UNCERTAIN = "uncertain"
AUTOMATIC = "automatic"


def final_labels(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the `status` and final labels of each served message.

    If the deciding review is an approval, its labels override the prediction and determine its
    chained `score`. Otherwise, confident predictions are used and uncertain ones give null labels.
    """
    verdicts = reviews.select("message_id", *REVIEW_ORDER, "verdict", *LEVELS)
    is_reviewed = F.isnotnull("feedback_id")
    min_confidence = F.least(*CONFIDENCE_COLUMNS)
    unreviewed_status = F.when(is_uncertain(min_confidence), UNCERTAIN).otherwise(
        AUTOMATIC
    )
    status = F.when(is_reviewed, REVIEWED).otherwise(unreviewed_status)
    labels = (
        F.when(status != UNCERTAIN, F.coalesce(level, predicted)).alias(level)
        for level, predicted in zip(LEVELS, PREDICTED_COLUMNS)
    )
    return predictions.join(
        approvals(deciding_reviews(verdicts)), "message_id", "left"
    ).select(
        "message_id",
        "week_start",
        *PREDICTED_COLUMNS,
        min_confidence.alias("min_confidence"),
        "feedback_id",
        status.alias("status"),
        *labels,
        F.when(is_reviewed, SERVED_CHAIN.score()).alias("score"),
    )


def serve_and_review(
    messages: DataFrame,
    reviews: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Score deduplicated messages with the registry's serving model and return `final_labels`.

    Writes `served` (the prediction log), `final_labels`, `uncertain`, `weekly_scores` and
    `quarantine` (reviews with no matching prediction) to `output_dir`. A rerun overwrites them all.
    """
    version = registry.serving_version()
    prediction_log = answer(
        deduplicate_messages(messages), registry.load(version).in_batches()
    ).select(
        "message_id",
        utc_week("sent_at").alias("week_start"),
        *ANSWER_COLUMNS,
        F.lit(registry.name).alias("model_version"),
        F.lit(version).alias("version"),
        utc_stamp(run_time).cast("timestamp").alias("prediction_timestamp_utc"),
    )
    predictions = write_table(prediction_log, output_dir, "served")
    labels = write_table(final_labels(predictions, reviews), output_dir, "final_labels")
    weekly_scores = labels.groupBy("week_start").agg(
        F.count("score").alias("n_reviewed"), F.avg("score").alias("mean_score")
    )
    unmatched_reviews = reviews.join(
        predictions, "message_id", "left_anti"
    ).dropDuplicates(["feedback_id"])
    run_concurrently(
        registry.spark,
        lambda: write_table(
            labels.filter(F.col("status") == UNCERTAIN), output_dir, "uncertain"
        ),
        lambda: write_report(
            weekly_scores, output_dir, "weekly_scores", ["week_start"]
        ),
        lambda: write_table(unmatched_reviews, output_dir, "quarantine"),
    )
    return labels
