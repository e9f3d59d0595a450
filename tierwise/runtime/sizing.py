"""Size-aware helpers for collecting, broadcasting and repartitioning DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwise.errors import InvalidInputError
from tierwise.runtime.workspace import checkpoint

MAX_BROADCAST_ROWS = 100_000
ROW_GROUP_BYTES = 128 * 2**20


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so the optimizer knows its size."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema)


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `InvalidInputError` if they exceed `max_rows`."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise InvalidInputError(f"Found more than {max_rows} {description}")
    return rows


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if it has at most `max_rows` rows."""
    checkpointed_df = checkpoint(frame)
    return (
        F.broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


@contextmanager
def scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Yield a broadcast variable and destroy it on exit. The caller must check the value's size."""
    broadcast_var = spark.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate for a batch DataFrame, in bytes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_underpartitioned(frame: DataFrame) -> bool:
    """Return whether the estimated size is less than one row group per core."""
    return estimate_size_bytes(frame) < _default_parallelism(frame) * ROW_GROUP_BYTES


def _default_parallelism(frame: DataFrame) -> int:
    return frame.sparkSession.sparkContext.defaultParallelism


def repartition_if_small(
    frame: DataFrame, *keys: str, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input to one partition per core; return a large input unchanged.

    Text processing costs far more per byte than a shuffle, so using every core is worth the
    shuffle. Streaming DataFrames have no size estimate; pass a batch DataFrame as `sized_like`.
    """
    is_small = _is_underpartitioned(frame if sized_like is None else sized_like)
    return frame.repartition(_default_parallelism(frame), *keys) if is_small else frame


def repartition_by_keys(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by `keys` without letting a small input coalesce below one partition per core."""
    if _is_underpartitioned(frame):
        return frame.repartition(_default_parallelism(frame), *keys)
    return frame.repartition(*keys)
