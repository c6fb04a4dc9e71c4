"""The seekable Zstandard format: independent frames followed by a seek table in a skippable frame.

Any Zstandard decoder can read these files sequentially. The seek table allows random access to individual frames.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and little-endian layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER_FORMAT = "<II"  # magic, payload size
_ENTRY_FORMAT = "<II"  # compressed size, uncompressed size
_FOOTER_FORMAT = "<IBI"  # number of frames, flags, magic


class FrameWriter:
    """Buffers records into frames of about `frame_bytes`. A record is never split across frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []
        self.plain_bytes = 0

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and byte offset within the uncompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        self.plain_bytes += len(record)
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def close(self) -> None:
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        self._file.close()

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._file.write(frame)
        self._entries.append(struct.pack(_ENTRY_FORMAT, len(frame), len(self._pending)))
        self._pending = bytearray()


class FrameReader:
    """Reads individual frames using the file's seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        entry_size = struct.calcsize(_ENTRY_FORMAT)
        footer_offset = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, footer_offset).ljust(footer_size, b"\0")
        self.n_frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if (magic, flags) != (_SEEKABLE_MAGIC, 0):
            raise ValueError(
                "The file does not end with a plain seek table; it may have been cut off."
            )
        seek_table = file.read_at(
            self.n_frames * entry_size, footer_offset - self.n_frames * entry_size
        )
        self._starts = [
            0,
            *accumulate(
                compressed_size
                for compressed_size, _ in struct.iter_unpack(_ENTRY_FORMAT, seek_table)
            ),
        ]

    def frame(self, index: int) -> bytes:
        """Return a frame's decompressed bytes. Raises if the checksum detects corruption."""
        start = self._starts[index]
        end = self._starts[index + 1]
        return self._decompressor.decompress(self._file.read_at(end - start, start))
