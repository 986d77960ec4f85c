"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can read the file as one stream; the seek table allows random access by frame.
"""

import struct
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"


class FrameWriter:
    """Appends records to a stream, flushing each frame once full. Records never span frames."""

    def __init__(self, stream: pa.NativeFile, frame_bytes: int, level: int):
        self._stream = stream
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the decompressed frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._pending:
            self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join(self._entries) + footer
        self._stream.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
        self._pending.clear()


class FrameReader:
    """Reads individual frames from a file using its seek table."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        entry_size = struct.calcsize(_ENTRY)
        footer_offset = file.size() - footer_size
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(footer_size, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain seek table")
        seek_table = file.read_at(
            num_frames * entry_size, footer_offset - num_frames * entry_size
        )
        self._offsets = [
            0,
            *accumulate(size for size, _ in struct.iter_unpack(_ENTRY, seek_table)),
        ]

    def __getitem__(self, index: int) -> bytes:
        start = self._offsets[index]
        end = self._offsets[index + 1]
        return self._decompressor.decompress(self._file.read_at(end - start, start))

    def __iter__(self) -> Iterator[bytes]:
        return (self[index] for index in range(len(self._offsets) - 1))
