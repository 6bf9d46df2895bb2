"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table allows random access to individual frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from plantlake.llm.words import lengths_to_offsets

# Magic numbers, checksum flag and seek table struct layouts defined by the format.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(ValueError):
    """Raised when a file has no valid seek table, or a frame fails decompression or checksum validation."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends compressed frames to a stream. Call ``finish`` to write the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3) -> None:
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def __len__(self) -> int:
        return len(self._entries) // _ENTRY.size

    def append(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))
        return len(self) - 1

    def finish(self) -> None:
        """Write the seek table."""
        seek_table = bytes(self._entries) + _FOOTER.pack(
            len(self), _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)


class SeekableReader:
    """Reads individual frames from a seekable stream. ``content_offsets`` holds their decompressed byte offsets."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(self._last(_FOOTER.size))
        if (flags, magic) != (_CHECKSUM_FLAG, _SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file doesn't end in a seek table with checksums"
            )
        table_size = n_frames * _ENTRY.size + _FOOTER.size
        seek_table = self._last(_HEADER.size + table_size)
        if _HEADER.unpack_from(seek_table) != (_SKIPPABLE_MAGIC, table_size):
            raise CorruptFileError("the seek table has no valid header")
        frame_sizes, content_sizes, self._checksums = (
            np.frombuffer(seek_table[_HEADER.size : -_FOOTER.size], "<u4")
            .reshape(-1, 3)
            .T
        )
        self._frame_offsets = lengths_to_offsets(frame_sizes)
        self.content_offsets = lengths_to_offsets(content_sizes)

    def _last(self, size: int) -> bytes:
        start = self._stream.seek(0, 2) - size
        if start < 0:
            raise CorruptFileError("the file is shorter than its seek table")
        self._stream.seek(start)
        return self._stream.read(size)

    def read(self, frame_index: int) -> bytes:
        """Decompress one frame, verify its checksum and return its content."""
        start, end = self._frame_offsets[frame_index : frame_index + 2].tolist()
        self._stream.seek(start)
        try:
            content = self._decompressor.decompress(self._stream.read(end - start))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} can't be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} doesn't match its checksum")
        return content
