"""Queries that validate and load the CSV files stored in the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.plans.ingest import load_exports, load_files
from tierwise.queries import inputs
from tierwise.runtime.sizing import repartition_if_small
from tierwise.runtime.workspace import new_output_path
from tierwise.sources.exports import check_exports, parse_exports
from tierwise.sources.tables import read_table
from tierwise.sources.uploads import check_uploads, parse_uploads, upload_messages


def validate_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each training file's status, missing columns, spurious columns and record count."""
    return check_exports(inputs.exports(spark, data_dir)).drop("fault_record")


def load_ticket_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records of all valid training files, with their source file and position."""
    tickets = load_exports(
        inputs.exports(spark, data_dir), new_output_path(spark, "exports")
    )
    return tickets.drop("extra_columns")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each upload can be scored and which column holds its message IDs."""
    return check_uploads(inputs.load_uploads(spark, data_dir)).drop("fault_record")


def read_upload_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the messages of all valid uploads, using row numbers where no IDs are provided."""
    return upload_messages(inputs.load_uploads(spark, data_dir))


def read_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read truncated, merged or hand-edited files, reporting why and where any are rejected."""
    files = repartition_if_small(read_table(spark, data_dir, "damaged_files"))
    is_export = F.col("kind") == "export"
    exports = parse_exports(files.filter(is_export))
    uploads = parse_uploads(files.filter(~is_export))
    return load_files(exports, uploads, new_output_path(spark, "files"))
