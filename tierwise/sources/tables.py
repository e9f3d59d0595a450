"""Read the support desk's Parquet tables, stored as `<folder>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

# Map the source label columns (type_1 to type_4) to the library's level names (y1 to y4).
LEVEL_NAMES = {f"type_{level}": f"y{level}" for level in (1, 2, 3, 4)}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and rename its raw label columns to the level names."""
    return spark.read.parquet(table_path(data_dir, name)).withColumnsRenamed(
        LEVEL_NAMES
    )
