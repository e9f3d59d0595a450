"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tierwise.runtime import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder, setting it as the checkpoint directory if none is set.

    Uses `spark.checkpoint.dir` or the existing checkpoint directory. Only a local session can fall
    back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tierwise-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for the outputs of one run."""
    return f"{get_shared_folder(spark)}/tierwise/{prefix}-{uuid.uuid4().hex}"


class ScratchSpace(filesystem.ScratchFolder):
    """Shared temporary storage for one step's tables, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, f"{get_shared_folder(spark)}/tierwise")

    def table(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet so downstream jobs benefit from column pruning."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, compression=compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as a Parquet table for the lifetime of the application."""
    return ScratchSpace(df.sparkSession).table(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame, preserving its partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
