"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table stores the frame sizes in a skippable frame, so standard Zstandard tools can still
decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

from tierwise.errors import InvalidInputError

# Binary layouts and magic numbers from the format specification.
TABLE_HEADER = struct.Struct("<II")
TABLE_ENTRY = struct.Struct("<II")
TABLE_FOOTER = struct.Struct("<IBI")
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. No record spans two frames."""

    def __init__(self, stream: BinaryIO, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._entries.append(TABLE_ENTRY.pack(len(frame), len(self._pending)))
        self._pending.clear()

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        table = b"".join(self._entries) + TABLE_FOOTER.pack(
            len(self._entries), 0, SEEKABLE_MAGIC
        )
        self._stream.write(TABLE_HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)


class SeekableReader:
    """Uses the seek table to read individual frames from a file of `size` bytes."""

    def __init__(self, stream: BinaryIO, size: int):
        self._stream = stream
        table_end = size - TABLE_FOOTER.size
        footer = self._read(max(table_end, 0), TABLE_FOOTER.size).ljust(
            TABLE_FOOTER.size
        )
        n_frames, flags, magic = TABLE_FOOTER.unpack(footer)
        table_size = n_frames * TABLE_ENTRY.size
        if magic != SEEKABLE_MAGIC or flags or table_size > table_end:
            raise InvalidInputError("The bundle does not end in a seek table")
        entries = TABLE_ENTRY.iter_unpack(
            self._read(table_end - table_size, table_size)
        )
        self._bounds = list(
            accumulate((compressed_size for compressed_size, _ in entries), initial=0)
        )

    def _read(self, start: int, size: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(size)

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._bounds[index : index + 2]
        return zstandard.decompress(self._read(start, end - start))
