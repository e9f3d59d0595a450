"""Run checkpointed streaming queries indefinitely or until all available input is processed."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def build_streaming_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Create an isolated session with the caller's SQL config, using RocksDB state by default.

    The first run fixes `state_partitions` for the life of a checkpoint, so size it for future load.
    If omitted, Spark's setting applies, except that a local session defaults to its core count.
    """
    sc = spark.sparkContext
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if sc.master.partition("[")[0] == "local":
        defaults[SHUFFLE_PARTITIONS_SETTING] = sc.defaultParallelism
    overrides = (
        {SHUFFLE_PARTITIONS_SETTING: state_partitions} if state_partitions else {}
    )
    session = spark.newSession()
    for key, value in (defaults | spark.conf.getAll | overrides).items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. Each run resumes where the previous one stopped."""

    spark: SparkSession
    writer: DataStreamWriter

    @classmethod
    def to_table(
        cls, stream_df: DataFrame, table_path: str, checkpoint_path: str
    ) -> "StreamJob":
        """Build a job that appends the stream to a Parquet table with exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option("path", table_path)
        return cls(
            stream_df.sparkSession, writer.option("checkpointLocation", checkpoint_path)
        )

    @classmethod
    def by_load(
        cls,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, str], None],
        checkpoint_path: str,
        skip_empty: bool = True,
    ) -> "StreamJob":
        """Build a job that calls `handler` per micro-batch with a load ID stable across retries."""

        def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # count() evaluates every partition, which stateful operators need to commit state.
                if batch_df.count() or not skip_empty:
                    handler(batch_df, f"batch_{batch_id}")
            finally:
                batch_df.unpersist()

        writer = stream_df.writeStream.foreachBatch(handle_batch)
        return cls(
            stream_df.sparkSession, writer.option("checkpointLocation", checkpoint_path)
        )

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start and return a query that processes new input at each interval until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def drain(self) -> None:
        """Process all currently available input, then stop."""
        query = self.writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
