"""A landing folder that is written in batches and read as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.runtime import filesystem
from tierwise.streaming.job import build_streaming_session


class Inbox:
    """A folder of Parquet files with a declared schema.

    Appending historical rows lets a streaming job backfill with the same code that handles live
    traffic.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        filesystem.make_folder(spark, folder)

    def deliver(self, df: DataFrame) -> None:
        """Conform rows to the declared schema and append them to the landing folder."""
        df.to(self._schema).write.mode("append").parquet(self._folder)

    def stream(
        self, max_batch_bytes: int | None = None, state_partitions: int | None = None
    ) -> DataFrame:
        """Read the folder as a stream, using a session from `build_streaming_session`.

        Without `max_batch_bytes`, each micro-batch includes all files added since the previous one.
        """
        reader = build_streaming_session(
            self._spark, state_partitions
        ).readStream.schema(self._schema)
        if max_batch_bytes:
            reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
        return reader.parquet(self._folder)
