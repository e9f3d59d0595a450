"""Streaming deduplication of passages in ticket emails."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import DeskConfig
from tierwise.operators.dedup import find_first_occurrences, reassemble_passages
from tierwise.sinks.loads import AppendTable
from tierwise.streaming.job import StreamJob

RESULT_SCHEMA = "row_id bigint, ticket_id bigint, deduped_content string, n_kept int"


class PassageDeduplicator:
    """Streaming equivalent of `dedup_passages`, provided `row_id` increases across micro-batches.

    Runs the same aggregation statefully, with one small state store entry per ticket and passage.
    Each micro-batch accesses only the entries for its own passages, regardless of ticket length.
    Replies can arrive arbitrarily late, so there is no watermark and state never expires.
    """

    def __init__(
        self, spark: SparkSession, folder: str, desk_config: DeskConfig = DeskConfig()
    ):
        self._mails = AppendTable(spark, f"{folder}/mails", RESULT_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"
        self._desk = desk_config

    def job(self, emails_df: DataFrame) -> StreamJob:
        """Build the job for a stream with row_id, ticket_id and interaction_content columns."""
        combined_df = emails_df.unionByName(
            find_first_occurrences(emails_df, self._desk), allowMissingColumns=True
        )
        job = StreamJob.by_load(combined_df, self._store, self._checkpoint)
        return StreamJob(job.spark, job.writer.outputMode("update"))

    def read(self) -> DataFrame:
        """Return one row per processed email."""
        return self._mails.read()

    def _store(self, combined_df: DataFrame, load_id: str) -> None:
        """Reassemble and append the deduplicated emails of one micro-batch.

        Passages first seen in an earlier micro-batch match no email in this one and are dropped.
        """
        is_email = F.isnull("passage")
        emails_df = combined_df.filter(is_email).drop("position", "passage")
        self._mails.append(
            reassemble_passages(emails_df, combined_df.filter(~is_email)), load_id
        )
