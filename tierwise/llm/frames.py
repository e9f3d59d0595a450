"""DataFrame helpers shared by the corpus operators."""

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.arrays import SLICE_BYTES, text_slices
from tierwise.runtime.shipping import ship_library
from tierwise.runtime.workspace import ScratchSpace

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_cleanup_lock = threading.Lock()


def columns_except(df: DataFrame, without: Iterable[str] = ()) -> list[Column]:
    """Return all columns except those in `without`. Names may contain special characters."""
    excluded = {name.lower() for name in without}
    return [
        df[quote_identifier(name)]
        for name in df.columns
        if name.lower() not in excluded
    ]


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so Spark does not parse dots as struct field access."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(
    df: DataFrame, struct_col: Column, joined: DataFrame | None = None
) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns of the same name.

    The struct may reference `joined`, a join of `df` with lookup tables. It is evaluated once
    per row: the generator prevents the optimizer from inlining it into downstream filters.
    """
    source = df if joined is None else joined
    field_names = source.select(struct_col).schema[0].dataType.names
    return source.select(
        *columns_except(df, without=field_names), F.inline(F.array(struct_col))
    )


def sliced_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` slice by slice. The first column must be the text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[rows] for column in columns)) for rows in slices]
        )

    return F.arrow_udf(apply_in_slices, result_type)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of a DataFrame with a `text` column to the columns returned by `func`."""

    def apply_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"], slice_bytes):
                yield pa.record_batch(func(batch[rows]))

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_in_slices, schema)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup. If contexts overlap, the one that enabled it disables it."""
    with _cleanup_lock:
        was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        if not was_enabled:
            with _cleanup_lock:
                spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def materialize(df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Write a DataFrame to shared scratch space and have Spark delete its upstream shuffle files.

    These would otherwise stay on executor disks until a later garbage collection, so a pipeline
    would need disk space for all of its shuffles instead of only the largest.
    Materializing an aggregation before a join also lets Spark split the join's skewed keys, which
    it does not do while one side reuses the aggregation's partitioning.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return scratch.table(df, compression="zstd")


def hash_bucket(key: Column | str, n_buckets: Column | str) -> Column:
    """Hash a key uniformly into one of `n_buckets` buckets."""
    return F.pmod(F.xxhash64(key), n_buckets)
