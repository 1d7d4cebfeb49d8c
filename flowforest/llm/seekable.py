"""Support for the Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file, and the seek table allows random access to individual frames.
"""

import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard

from flowforest.errors import InputError

# Magic numbers and struct layouts from the seekable format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_FRAME_HEADER = "<II"
_ENTRY = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_HAS_CHECKSUMS = 0x80


def compress_frame(content: bytes, level: int) -> bytes:
    """Compress ``content`` into a single frame that includes its content size and checksum."""
    return zstandard.ZstdCompressor(level, write_checksum=True).compress(content)


def build_seek_table(frames: Sequence[bytes]) -> bytes:
    """Build the seek table to append after ``frames``: their compressed and decompressed sizes, plus the footer."""
    entries = b"".join(
        struct.pack(_ENTRY, len(frame), zstandard.frame_content_size(frame))
        for frame in frames
    )
    table = entries + struct.pack(_FOOTER, len(frames), 0, _SEEKABLE_MAGIC)
    return struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(table)) + table


class SeekableFile:
    """Random-access reader for an open file. Reads only the seek table and the requested frames."""

    def __init__(self, file: pa.NativeFile):
        table_end = max(file.size() - _FOOTER_BYTES, 0)
        n_frames, descriptor, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, table_end).ljust(_FOOTER_BYTES)
        )
        fields_per_entry = 3 if descriptor & _HAS_CHECKSUMS else 2
        table_bytes = 4 * fields_per_entry * n_frames
        if magic != _SEEKABLE_MAGIC or table_bytes > table_end:
            raise InputError(
                "a bundle doesn't end in a seek table; it may have been cut off"
            )
        entries = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), "<u4"
        )
        self._file = file
        self._bounds = [
            0,
            *np.cumsum(entries[::fields_per_entry], dtype=np.int64).tolist(),
        ]

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._bounds[index : index + 2]
        return zstandard.decompress(self._file.read_at(end - start, start))
