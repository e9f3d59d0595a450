"""Incrementally maintained views of the prediction log.

Log entries and reviews must be counted however late they arrive, so a watermark cannot be used to
evict streaming state. State is stored in Parquet tables instead, and each micro-batch reads only
the relevant ID or time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.feedback import MATCH_HOURS, approvals, match_reviews
from tierwise.operators.monitoring import BAND_COUNTS, BAND_KEY, daily_bands
from tierwise.runtime.concurrency import run_concurrently
from tierwise.sinks.loads import AppendTable, KeyedTable
from tierwise.sources.schemas import LOG_SCHEMA, VERDICT_SCHEMA
from tierwise.streaming.job import StreamJob

BAND_SCHEMA = "prediction_day date, model_version string, level string, " + ", ".join(
    f"{column} bigint" for column in BAND_COUNTS
)
MATCH_SCHEMA = (
    "log_id bigint, feedback_id bigint, message_id bigint, model_version string, "
    "delay_seconds bigint, score double"
)


class DailyBandAggregator:
    """Incrementally updates the `daily_bands` counts, deduplicating by log_id."""

    def __init__(self, spark: SparkSession, folder: str):
        self._counted = AppendTable(spark, f"{folder}/counted", "log_id bigint")
        self._counts = KeyedTable(spark, f"{folder}/counts", BAND_SCHEMA, BAND_KEY)
        self._checkpoint = f"{folder}/checkpoint"

    def job(self, log_df: DataFrame) -> StreamJob:
        """Build the job for a stream of log entries."""
        return StreamJob.by_load(log_df, self.process, self._checkpoint)

    def process(self, log_df: DataFrame, load_id: str) -> None:
        """Add a micro-batch's new log entries to the daily counts.

        IDs are recorded last, so a retry after a failure treats the same entries as new.
        """
        increments_df = daily_bands(self._counted.unseen(log_df, "log_id"))
        totals_df = (
            increments_df.unionByName(self._counts.lookup(increments_df))
            .groupBy(*BAND_KEY)
            .agg(*(F.sum(column).alias(column) for column in BAND_COUNTS))
        )
        self._counts.upsert(totals_df, load_id)
        self._counted.append(log_df.select("log_id").distinct(), load_id)

    def read(self) -> DataFrame:
        """Return the current counts per day, model and level."""
        return self._counts.read()


class FeedbackMatcher:
    """Appends each `match_reviews` pair as soon as both its log entry and review have arrived."""

    def __init__(self, spark: SparkSession, folder: str, hours: int = MATCH_HOURS):
        self._entries = AppendTable(spark, f"{folder}/entries", LOG_SCHEMA, ["log_id"])
        self._approvals = AppendTable(
            spark, f"{folder}/approvals", VERDICT_SCHEMA, ["feedback_id"]
        )
        self._matches = AppendTable(spark, f"{folder}/matches", MATCH_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"
        self._hours = hours

    def job(self, log_df: DataFrame, reviews_df: DataFrame) -> StreamJob:
        """Build the job for the log and review streams, which share a checkpoint."""
        combined_df = log_df.unionByName(
            approvals(reviews_df), allowMissingColumns=True
        )
        valid_df = combined_df.filter(F.isnotnull("message_id"))
        return StreamJob.by_load(valid_df, self._match, self._checkpoint)

    def read(self) -> DataFrame:
        """Return all stored matches."""
        return self._matches.read()

    def _match(self, combined_df: DataFrame, load_id: str) -> None:
        is_log_entry = F.isnotnull("log_id")
        event_time_micros = F.unix_micros(
            F.coalesce("prediction_timestamp_utc", "reviewed_at")
        )
        new_entries_df, new_approvals_df, (min_micros, max_micros) = run_concurrently(
            combined_df.sparkSession,
            lambda: self._entries.append_unseen(
                combined_df.filter(is_log_entry), "log_id", load_id
            ),
            lambda: self._approvals.append_unseen(
                combined_df.filter(~is_log_entry), "feedback_id", load_id
            ),
            combined_df.agg(F.min(event_time_micros), F.max(event_time_micros)).first,
        )

        def is_in_match_window(column: str) -> Column:
            max_delay = timedelta(hours=self._hours)
            start, end = (
                F.timestamp_micros(F.lit(micros)) for micros in (min_micros, max_micros)
            )
            return F.col(column).between(start - max_delay, end + max_delay)

        all_approvals_df = self._approvals.read().filter(
            is_in_match_window("reviewed_at")
        )
        previous_entries_df = self._entries.read(before_load=load_id).filter(
            is_in_match_window("prediction_timestamp_utc")
        )
        matches_df = match_reviews(new_entries_df, all_approvals_df, self._hours).union(
            match_reviews(previous_entries_df, new_approvals_df, self._hours)
        )
        self._matches.append(matches_df, load_id)
