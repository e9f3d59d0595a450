"""Streaming ingestion of ticket exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.labels import normalize_labels
from tierwise.sinks.loads import AppendTable
from tierwise.sources import csv_folders
from tierwise.sources.csv_files import OK, CsvFiles
from tierwise.sources.exports import (
    COLUMNS_BY_HEADER,
    DIALECT,
    check_exports,
    export_tickets,
    parse_exports,
)
from tierwise.streaming.job import StreamJob, build_streaming_session

TICKET_SCHEMA = (
    "source_file string, record_no bigint, "
    + "".join(f"{column} string, " for column in COLUMNS_BY_HEADER.values())
    + "extra_columns map<string, string>"
)
RECEIPT_SCHEMA = "file_name string, status string, missing_columns string, n_stored bigint, n_dropped bigint"


class ExportIngest:
    """Appends valid rows from incoming files to `tickets` and an audit row per file to `receipts`.

    Each file is parsed using its own header. Invalid files are recorded without failing the stream.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.tickets = AppendTable(spark, f"{folder}/tickets", TICKET_SCHEMA)
        self.receipts = AppendTable(spark, f"{folder}/receipts", RECEIPT_SCHEMA)
        self._checkpoint = f"{folder}/checkpoint"

    def job(self, files_df: DataFrame) -> StreamJob:
        """Build the job for a stream with file_name and csv_text columns."""

        def ingest_csv_texts(batch_df: DataFrame, load_id: str) -> None:
            self.store(parse_exports(batch_df), load_id)

        return StreamJob.by_load(files_df, ingest_csv_texts, self._checkpoint)

    def watch(
        self,
        landing_folder: str,
        files_per_batch: int = 1000,
        max_whole_file_bytes: int = csv_folders.MAX_WHOLE_FILE_BYTES,
    ) -> StreamJob:
        """Build a job that ingests fully written `*.csv` files moved into a landing folder.

        Only file names are streamed. The batch reader loads the files, large ones in blocks.
        """
        spark = self._spark

        def ingest_new_files(new_files_df: DataFrame, load_id: str) -> None:
            empty_files_df = self.receipts.unseen(
                csv_folders.empty_files(spark, landing_folder), "file_name"
            )
            if file_names := [
                name for (name,) in new_files_df.union(empty_files_df).collect()
            ]:
                files = csv_folders.read_files(
                    spark, landing_folder, DIALECT, file_names, max_whole_file_bytes
                )
                self.store(files, load_id)

        file_names_df = csv_folders.stream_file_names(
            build_streaming_session(spark), landing_folder, files_per_batch
        )
        return StreamJob.by_load(
            file_names_df, ingest_new_files, self._checkpoint, skip_empty=False
        )

    def store(self, exports: CsvFiles, load_id: str) -> None:
        """Store one batch of files. Audit counts reflect the rows actually written to `tickets`."""
        self.tickets.append(normalize_labels(export_tickets(exports)), load_id)
        stored_by_file = self.tickets.read_load(load_id).groupBy(
            F.col("source_file").alias("file_name")
        )
        n_stored = F.zeroifnull("count")
        audit_df = (
            check_exports(exports)
            .join(stored_by_file.count(), "file_name", "left")
            .withColumns(
                {
                    "n_stored": n_stored,
                    "n_dropped": F.zeroifnull("n_records") - n_stored,
                }
            )
        )
        self.receipts.append(audit_df, load_id)

    def quarantined(self) -> DataFrame:
        """Return the quarantined files and their rejection reasons."""
        invalid_df = self.receipts.read().filter(F.col("status") != OK)
        return invalid_df.select("file_name", "status", "missing_columns")
