"""Writers for results that are overwritten on each run.

Each result is written under a fixed name in the output folder and tracked by an ownership marker.
Existing paths without a marker are never modified, even if their name matches a result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tierwise.runtime import filesystem

OWNERSHIP_MARKERS_FOLDER = "_tierwise"

# Standard CSV: escape quotes by doubling them and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Mark an output path as owned and return it. Raise if it already exists without a marker."""
    path = f"{folder}/{name}"
    marker_path = f"{folder}/{OWNERSHIP_MARKERS_FOLDER}/{name}"
    if not filesystem.exists(spark, marker_path):
        if filesystem.exists(spark, path):
            raise FileExistsError(
                f"{path} is not an earlier result; choose another output folder"
            )
        filesystem.make_folder(spark, marker_path)
    return path


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def write_table(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = _claim_output_path(spark, folder, name)
    _build_overwrite_writer(df, partition_by).parquet(path)
    return (
        spark.read.schema(df.schema)
        .parquet(filesystem.escape(path))
        .select(*df.columns)
    )


def write_csv(
    df: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame of any size as a folder of CSV files, each with a header."""
    _build_overwrite_writer(df, partition_by).csv(
        _claim_output_path(df.sparkSession, folder, name), **CSV_OPTIONS
    )


def write_report(
    df: DataFrame, folder: str, name: str, order_by: Sequence[str]
) -> None:
    """Write a sorted CSV report. Adaptive query execution coalesces a small one into one file."""
    struct_columns = (
        column for column, dtype in df.dtypes if dtype.startswith("struct")
    )
    string_casts = {column: F.col(column).cast("string") for column in struct_columns}
    write_csv(df.orderBy(*order_by).withColumns(string_casts), folder, name)


def write_json(spark: SparkSession, value: dict, folder: str, name: str) -> None:
    """Write a small, nested result as one JSON file."""
    filesystem.write_json(spark, _claim_output_path(spark, folder, name), value)
