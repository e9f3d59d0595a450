"""Tables that store the latest prediction and the deciding review for each message."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.feedback import ENTRY_ORDER, REVIEW_ORDER, approvals
from tierwise.operators.ranking import split_by_id_range, last_per_key
from tierwise.runtime.concurrency import run_concurrently
from tierwise.sinks.loads import AppendTable, KeyedTable
from tierwise.sources.schemas import LOG_SCHEMA, REVIEW_SCHEMA


class _LatestPerMessageStore:
    """Stores the latest row per message by `order_by`, whose last column must be a unique row ID.

    Merges are idempotent and independent of load order. Rows with a null message_id are written
    to a separate quarantine table.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, order_by: Sequence[str]
    ):
        self._current = KeyedTable(spark, f"{path}/current", schema, key=["message_id"])
        self._quarantine = AppendTable(
            spark, f"{path}/quarantine", schema, key=order_by[-1:]
        )
        self._order = order_by
        self._id_column = order_by[-1]

    def merge(self, batch: DataFrame, load_id: str) -> None:
        """Upsert a batch by message_id, writing only rows that are newer than the stored row."""
        source = batch.select(*self._current.schema.names)
        valid_rows = source.filter(F.isnotnull("message_id"))
        sort_key = F.struct(*self._order)
        existing = self._current.lookup(valid_rows).select(
            "message_id", sort_key.alias("stored")
        )
        updates = (
            last_per_key(valid_rows, ["message_id"], self._order)
            .join(existing, "message_id", "left")
            .filter(F.isnull("stored") | (sort_key > F.col("stored")))
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self._current.upsert(updates, load_id),
            lambda: self._quarantine.append(
                source.filter(F.isnull("message_id")), load_id
            ),
        )

    def backfill(self, history: DataFrame, n_loads: int = 3) -> None:
        """Merge historical rows in ascending ID ranges, so an interruption loses at most one load."""
        for load_id, batch in split_by_id_range(
            history, self._id_column, n_loads
        ).items():
            self.merge(batch, load_id)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated rows that were quarantined for a null message_id."""
        return self._quarantine.read().dropDuplicates([self._id_column])


class PredictionStore(_LatestPerMessageStore):
    """Stores the latest prediction per message, updated incrementally from the prediction log."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, LOG_SCHEMA, ENTRY_ORDER)

    def read(self) -> DataFrame:
        """Return the latest log entry for each message."""
        return self._current.read()


class FeedbackStore(_LatestPerMessageStore):
    """Stores approved human labels and the message text they apply to.

    Rejections are also stored, so a late-arriving older approval cannot restore a rejected label.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REVIEW_SCHEMA, REVIEW_ORDER)

    def read(self) -> DataFrame:
        """Return messages whose deciding review is an approval, with normalized labels."""
        return approvals(self._current.read())
