"""Queries that replay the stored tables through the streaming jobs.

Each table is delivered to its job's inbox in batches. After each batch, the job starts from its
checkpoint and processes all available data, as a scheduled job would.
"""

from collections.abc import Iterable
from datetime import datetime, timezone
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.ranking import split_by_id_range
from tierwise.plans.retraining import feedback_documents
from tierwise.queries import inputs
from tierwise.runtime.sizing import repartition_if_small
from tierwise.runtime.workspace import new_output_path
from tierwise.sources import schemas
from tierwise.sources.tables import read_table
from tierwise.streaming.dedup import PassageDeduplicator
from tierwise.streaming.inbox import Inbox
from tierwise.streaming.ingest import ExportIngest
from tierwise.streaming.job import StreamJob
from tierwise.streaming.monitoring import DailyBandAggregator, FeedbackMatcher
from tierwise.streaming.scoring import MessageClassifier, ServingModelScorer

N_DELIVERIES = 3
ROLLOVER_TIME = datetime(2025, 5, 5, tzinfo=timezone.utc)


def _create_inbox(spark: SparkSession, schema: str) -> Inbox:
    return Inbox(spark, new_output_path(spark, "inbox"), schema)


def _split_into_deliveries(df: DataFrame, id_column: str) -> Iterable[DataFrame]:
    return split_by_id_range(df, id_column, N_DELIVERIES).values()


def _replay_deliveries(
    job: StreamJob, deliveries: dict[Inbox, Iterable[DataFrame]]
) -> None:
    for batches in zip_longest(*deliveries.values()):
        for inbox, batch in zip(deliveries, batches):
            if batch is not None:
                inbox.deliver(batch)
        job.drain()


def classify_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labels, confidence bands and an uncertainty flag per non-blank streamed message."""
    messages = read_table(spark, data_dir, "new_messages")
    inbox = _create_inbox(spark, schemas.MESSAGE_SCHEMA)
    registry = inputs.build_serving_registry(spark, data_dir, "lr")
    classifier = MessageClassifier(registry, new_output_path(spark, "classify"))
    job = classifier.job(repartition_if_small(inbox.stream(), sized_like=messages))
    _replay_deliveries(
        job, {inbox: _split_into_deliveries(messages, "message_id") or [messages]}
    )
    return classifier.read().drop("prediction_timestamp_utc")


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per streamed message, switching models at `ROLLOVER_TIME`.

    The first version is trained on the corpus only; the second is also trained on the feedback.
    """
    retrainer = inputs.build_logistic_retrainer(spark, data_dir)
    feedback = feedback_documents(read_table(spark, data_dir, "label_feedback"))
    versions = retrainer.add_versions([None, feedback])

    messages = read_table(spark, data_dir, "new_messages")
    is_before_rollover = F.coalesce(F.col("sent_at") < ROLLOVER_TIME, F.lit(False))
    inbox = _create_inbox(spark, schemas.MESSAGE_SCHEMA)
    scorer = ServingModelScorer(retrainer.registry, new_output_path(spark, "rollover"))
    job = scorer.job(inbox.stream())
    for version, batch_filter in zip(
        versions, (is_before_rollover, ~is_before_rollover)
    ):
        retrainer.registry.promote(version)
        _replay_deliveries(job, {inbox: [messages.filter(batch_filter)]})
    return scorer.read()


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status and the stored and dropped row counts of each streamed training file."""
    files = read_table(spark, data_dir, "ticket_exports")
    inbox = _create_inbox(spark, schemas.FILE_SCHEMA)
    ingest = ExportIngest(spark, new_output_path(spark, "ingest"))
    in_first_batch = F.xxhash64("file_name") < 0
    batches = [files.filter(in_first_batch), files.filter(~in_first_batch)]
    _replay_deliveries(ingest.job(inbox.stream()), {inbox: batches})
    return ingest.receipts.read().drop("missing_columns")


def stream_dedup_fragments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the passages of streamed emails within each ticket, keeping first occurrences."""
    emails = read_table(spark, data_dir, "interactions")
    inbox = _create_inbox(spark, schemas.MAIL_SCHEMA)
    deduplicator = PassageDeduplicator(spark, new_output_path(spark, "dedup"))
    job = deduplicator.job(
        repartition_if_small(inbox.stream(), "row_id", sized_like=emails)
    )
    _replay_deliveries(job, {inbox: _split_into_deliveries(emails, "row_id")})
    return deduplicator.read()


def stream_confidence_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily counts of high, medium, low and uncertain predictions per model and level."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    inbox = _create_inbox(spark, schemas.LOG_SCHEMA)
    aggregator = DailyBandAggregator(spark, new_output_path(spark, "bands"))
    _replay_deliveries(
        aggregator.job(inbox.stream()),
        {inbox: _split_into_deliveries(prediction_log, "log_id")},
    )
    return aggregator.read()


def stream_feedback_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each served prediction against the labels approved in the following 72 hours."""
    log_inbox = _create_inbox(spark, schemas.LOG_SCHEMA)
    review_inbox = _create_inbox(spark, schemas.VERDICT_SCHEMA)
    matcher = FeedbackMatcher(spark, new_output_path(spark, "matches"))
    deliveries = {
        log_inbox: _split_into_deliveries(
            read_table(spark, data_dir, "prediction_log"), "log_id"
        ),
        review_inbox: _split_into_deliveries(
            read_table(spark, data_dir, "label_feedback"), "feedback_id"
        ),
    }
    _replay_deliveries(
        matcher.job(log_inbox.stream(), review_inbox.stream()), deliveries
    )
    return matcher.read()
