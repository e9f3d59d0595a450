"""Tests for WARC archives stored as seekable bundles. All pages are synthetic."""

import base64
import hashlib
import io
import re
from datetime import UTC, datetime

import pytest
import zstandard

from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows_equal, save_table, read_table_rows
from tierwise.errors import InvalidInputError
from tierwise.llm import queries
from tierwise.llm.seekable import SeekableReader, SeekableWriter
from tierwise.llm.warc import BundleConfig, WarcArchive

SCHEMA = "page_id long, url string, html string"
WARC_DATE = datetime(2025, 6, 2, 12, tzinfo=UTC)
HTMLS = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\n\r\n",
    *(generate_text(n % 25, 200) for n in range(40)),
]
PAGES = [(n, f"https://example.test/{n}", html) for n, html in enumerate(HTMLS)]
PAGES += [
    (-1, None, "no url"),
    (-2, "a b\r\nWARC-Type: revisit", "forged"),
    (None, "", "one"),
]


def expected_pages(pages):
    first_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        yield page_id, len(payload), digest, *type_and_ref


def read_warc_headers(bundle):
    """Yield each record's headers as a standard WARC reader would, without the seek table."""
    with zstandard.ZstdDecompressor().stream_reader(
        bundle, read_across_frames=True
    ) as stream:
        remaining = stream.read()
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[length : length + 4] == b"\r\n\r\n"
        remaining = remaining[length + 4 :]
        yield fields


def test_reads_frame_when_other_frames_are_corrupted():
    stream = io.BytesIO()
    writer = SeekableWriter(stream, frame_bytes=10, level=3)
    assert [writer.add(b"%06d" % n) for n in range(5)] == [
        (0, 0),
        (0, 6),
        (1, 0),
        (1, 6),
        (2, 0),
    ]
    writer.finish()
    corrupted = bytes(30) + stream.getvalue()[30:]
    assert SeekableReader(io.BytesIO(corrupted), len(corrupted)).frame(2) == b"000004"
    with pytest.raises(InvalidInputError, match="seek table"):
        SeekableReader(io.BytesIO(corrupted[:-1]), len(corrupted) - 1)


def test_bundles_are_valid_warc_and_support_lookup_by_id(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    archive = WarcArchive(spark, str(archive_dir))
    bundle_config = BundleConfig(frame_bytes=3000, bundle_bytes=4000)
    archive.write(
        documents(spark, PAGES, SCHEMA),
        WARC_DATE,
        min_revisit_bytes=4,
        layout=bundle_config,
    )
    bundles = [path.read_bytes() for path in (archive_dir / "bundles").iterdir()]
    headers_by_id = {
        header["WARC-Record-ID"]: header
        for bundle in bundles
        for header in read_warc_headers(bundle)
    }
    assert len(headers_by_id) == len(PAGES) and len(bundles) > 3
    assert all(
        re.fullmatch(r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", record_id)
        for record_id in headers_by_id
    )
    assert {header["WARC-Date"] for header in headers_by_id.values()} == {
        "2025-06-02T12:00:00Z"
    }
    revisits = [
        header for header in headers_by_id.values() if header["WARC-Type"] == "revisit"
    ]
    assert [
        headers_by_id[header["WARC-Refers-To"]]["WARC-Type"] for header in revisits
    ] == ["response"] * 15

    # Simulate a partial file left behind by a lost executor.
    (archive_dir / "bundles" / "stray.warc.zst").write_bytes(bundles[0][:100])
    lookup_df = archive.index().filter("page_id IN (-2, -1, 9, 49)")
    assert_rows_equal(
        archive.read(lookup_df).select("page_id", "url", "payload"),
        [
            (-2, "a%20b%0D%0AWARC-Type:%20revisit", b"forged"),
            (-1, "about:blank", b"no url"),
            (9, "https://example.test/9", HTMLS[9].encode()),
            (49, "https://example.test/49", None),
        ],
    )


@pytest.mark.parametrize(
    "pages", [[*PAGES, PAGES[3], PAGES[49]], []], ids=["odd", "empty"]
)
def test_round_trip(spark, tmp_path, pages):
    save_table(tmp_path, "pages", SCHEMA, pages)
    assert_rows_equal(
        queries.archived_pages(spark, str(tmp_path)), expected_pages(pages)
    )


def test_round_trip_on_sample_data(spark, medium_dir):
    pages = [tuple(row.values()) for row in read_table_rows(medium_dir, "pages")]
    assert_rows_equal(queries.archived_pages(spark, medium_dir), expected_pages(pages))
