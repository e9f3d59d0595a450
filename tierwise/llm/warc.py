"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive contains a `bundles/` directory and an `index/` table that maps each record to its
bundle, frame and offset within the frame. Spark expressions build and parse the records; Python
only handles frame I/O. Reading a record decompresses only the frame that contains it.

Each task attempt writes to unique file names, and a bundle is visible only once the committed index
references it. Executor loss can leave orphaned files, but never missing or duplicate records.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierwise.functions.strings import evaluate_once, null_to_empty
from tierwise.llm.frames import materialize
from tierwise.llm.seekable import SeekableReader, SeekableWriter
from tierwise.runtime import filesystem
from tierwise.runtime.shipping import ship_library
from tierwise.runtime.workspace import ScratchSpace

BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"
CRLF = "\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"

INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
# Number of consecutive frames assigned to the same read task.
FRAMES_PER_READ = 4


@dataclass(frozen=True)
class BundleConfig:
    """Uncompressed frame size and compressed bundle size in bytes, and the compression level."""

    frame_bytes: int = 2**18
    bundle_bytes: int = 2**28
    level: int = 3


def payload_digest(payload: Column | str) -> Column:
    """Return the payload's Base32-encoded SHA-1. Every ten hex digits map to eight characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in (1, 11, 21, 31)
        )
        digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_ALPHABET)

    return evaluate_once(F.sha1(payload), hex_to_base32)


def _record_id(page_id_col: str, digest_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its response without a lookup."""
    name_hash = F.sha1(F.concat_ws("/", page_id_col, digest_col))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(name_hash, pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _format_headers(start_line: str, fields: dict[str, Column]) -> Column:
    """Format WARC or HTTP headers, including the trailing blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(start_line), *lines, F.lit(CRLF)).cast("binary")


def _encode_target_uri(url: Column) -> Column:
    """Percent-encode URL characters that would break a header line."""
    for character in "\t\n\r ":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit(DEFAULT_TARGET_URI))


def _build_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    payloads_df = pages.select(
        F.col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", payload_digest("payload"))
    originals_df = (
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") > 1)
    )
    is_revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(
        F.col("page_id")
    )
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    blocks_df = payloads_df.join(
        materialize(originals_df, scratch), "digest", "left"
    ).withColumns(
        {
            "record_id": _record_id("page_id", "digest"),
            "block": F.when(is_revisit, http_headers).otherwise(
                F.concat(http_headers, "payload")
            ),
        }
    )
    warc_headers = _format_headers(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": _encode_target_uri(F.col("url")),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, _record_id("original", "digest")),
            "Page-ID": F.col("page_id"),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length("block"),
        },
    )
    record = F.concat(warc_headers, "block", F.lit(HEADER_TERMINATOR))
    return blocks_df.select("record_id", "page_id", record.alias("record"))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


def _write_bundles(
    uri: str, layout: BundleConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's records, yielding each bundle's index rows once it is complete."""
    fs, folder = _resolve_filesystem(uri)
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for first_row in rows:
        filename = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        with fs.open_output_stream(f"{folder}/{filename}", compression=None) as stream:
            writer = SeekableWriter(stream, layout.frame_bytes, layout.level)
            for record_id, page_id, record in chain([first_row], rows):
                entries.append(
                    (record_id, page_id, filename, *writer.add(record), len(record))
                )
                if stream.tell() >= layout.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries)), schema=INDEX_SCHEMA)


def _read_frames(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield record headers and payloads for index entries already sorted by bundle and frame."""
    fs, folder = _resolve_filesystem(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
        with fs.open_input_file(f"{folder}/{bundle}") as stream:
            reader = SeekableReader(stream, stream.size())
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                records = (
                    frame[entry["offset"] : entry["offset"] + entry["length"]]
                    for entry in frame_entries
                )
                parts = (
                    record.removesuffix(HEADER_TERMINATOR).split(HEADER_TERMINATOR, 2)
                    for record in records
                )
                yield pa.record_batch(
                    list(zip(*parts)), ["warc_head", "http_head", "payload"]
                )


def _extract_header_field(name: str) -> Column:
    pattern = F.lit(rf"\n{name}: ([^\r]*)")
    return F.get(F.regexp_extract_all(F.col("warc_head").cast("string"), pattern), 0)


class WarcArchive:
    """A WARC archive. Its folder must be accessible to Spark and PyArrow on every executor."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_library(spark)
        self._spark = spark
        self._index = f"{folder}/index"
        self._bundles = filesystem.qualify_path(spark, f"{folder}/bundles")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime,
        min_revisit_bytes: int = 0,
        layout: BundleConfig = BundleConfig(),
    ) -> None:
        """Create the archive with one record per row of `page_id`, `url` and `html`.

        Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id
        becomes a response record, and the others become revisits that reference it with no payload.

        Null html becomes an empty payload, and a null or empty url becomes 'about:blank'. Null ids
        sort last. Rows with the same id and html are all stored, under the same record id.
        Raises an error if the archive already exists.
        """
        filesystem.make_folder(self._spark, self._bundles)
        write_partition = partial(_write_bundles, self._bundles, layout)
        with ScratchSpace(self._spark) as scratch:
            records_df = _build_records(pages, captured_at, min_revisit_bytes, scratch)
            records_df.mapInArrow(
                write_partition, from_arrow_schema(INDEX_SCHEMA)
            ).write.parquet(self._index)

    def index(self) -> DataFrame:
        """Read the index: `record_id`, `page_id`, `bundle`, `frame`, `offset` and `length`."""
        reader = self._spark.read.schema(from_arrow_schema(INDEX_SCHEMA))
        return reader.parquet(filesystem.escape(self._index))

    def read(self, ids_df: DataFrame | None = None) -> DataFrame:
        """Read all records, or those with a `record_id` in `ids_df`, touching only their frames.

        Each record has `record_id`, `record_type`, `page_id`, `url`, `captured_at` and
        `payload_digest`. Responses also have `payload`; revisits have a response id in `refers_to`.
        """
        index_df = self.index()
        selected_df = (
            index_df
            if ids_df is None
            else index_df.join(ids_df, "record_id", "left_semi")
        )
        # Set the partition count explicitly: index rows are tiny, so Spark would choose too few.
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        locations_df = (
            selected_df.select("bundle", "frame", "offset", "length")
            .repartition(
                n_partitions, "bundle", F.floor(F.col("frame") / FRAMES_PER_READ)
            )
            .sortWithinPartitions("bundle", "frame", "offset")
        )
        schema = "warc_head binary, http_head binary, payload binary"
        return locations_df.mapInArrow(
            partial(_read_frames, self._bundles), schema
        ).select(
            _extract_header_field("WARC-Record-ID").alias("record_id"),
            _extract_header_field("WARC-Type").alias("record_type"),
            _extract_header_field("Page-ID").cast("long").alias("page_id"),
            _extract_header_field("WARC-Target-URI").alias("url"),
            _extract_header_field("WARC-Date").cast("timestamp").alias("captured_at"),
            F.substring_index(
                _extract_header_field("WARC-Payload-Digest"), ":", -1
            ).alias("payload_digest"),
            _extract_header_field("WARC-Refers-To").alias("refers_to"),
            F.when(
                _extract_header_field("WARC-Type") == "response", F.col("payload")
            ).alias("payload"),
        )
