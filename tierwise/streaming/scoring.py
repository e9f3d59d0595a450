"""Streaming model inference on incoming messages."""

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import LEVELS
from tierwise.models.registry import ModelRegistry
from tierwise.plans.scoring import answer, classify, round_confidences
from tierwise.runtime.sizing import repartition_if_small
from tierwise.sinks.loads import AppendTable
from tierwise.sources.schemas import ANSWER_SCHEMA
from tierwise.streaming.job import StreamJob

CLASSIFIED_SCHEMA = (
    f"message_id bigint, {ANSWER_SCHEMA}, {', '.join(f'{level}_band string' for level in LEVELS)}, "
    "uncertain boolean, model_version string, prediction_timestamp_utc timestamp"
)


class MessageClassifier:
    """Classifies each non-blank message, adding confidence bands and a prediction timestamp.

    Messages are scored independently, so the stream is stateless and unaffected by late data.
    """

    def __init__(self, registry: ModelRegistry, folder: str):
        self._registry = registry
        self._folder = folder

    def job(self, messages_df: DataFrame) -> StreamJob:
        """Build a classification job pinned to the current serving model version."""
        classified_df = classify(
            messages_df, self._registry.load().in_batches(), self._registry.name
        )
        timestamped_df = classified_df.withColumn(
            "prediction_timestamp_utc", F.current_timestamp()
        )
        return StreamJob.to_table(
            timestamped_df, f"{self._folder}/answers", f"{self._folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return all stored predictions."""
        reader = self._registry.spark.read.schema(CLASSIFIED_SCHEMA)
        return reader.parquet(f"{self._folder}/answers")


class ServingModelScorer:
    """Scores each message_id once, using the model version serving when it first arrives.

    The registry is checked before every micro-batch, so promotions take effect without a restart.
    """

    def __init__(self, registry: ModelRegistry, folder: str):
        self._registry = registry
        self._load_version = lru_cache(maxsize=1)(registry.load)
        self._checkpoint = f"{folder}/checkpoint"
        schema = f"message_id bigint, version int, {ANSWER_SCHEMA}"
        self._predictions = AppendTable(registry.spark, f"{folder}/predictions", schema)

    def job(self, messages_df: DataFrame) -> StreamJob:
        """Build a job that scores a stream of messages."""
        return StreamJob.by_load(messages_df, self.process, self._checkpoint)

    def process(self, messages_df: DataFrame, load_id: str) -> None:
        """Score a micro-batch's unscored messages and store the predictions."""
        version = self._registry.serving_version()
        unscored_df = repartition_if_small(
            self._predictions.unseen(messages_df, "message_id")
        )
        scored_df = round_confidences(
            answer(unscored_df, self._load_version(version).in_batches())
        )
        self._predictions.append(
            scored_df.withColumn("version", F.lit(version)), load_id
        )

    def read(self) -> DataFrame:
        """Return one prediction per message, with the model version that produced it."""
        return self._predictions.read()
