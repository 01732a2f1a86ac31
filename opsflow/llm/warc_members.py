"""Read the records that belong to one byte range of a gzip-compressed WARC file."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BUFFER_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13

# Maximum size of a deflate stored block, which holds incompressible data verbatim.
_STORED_BLOCK_BYTES = 65_535


class Record(NamedTuple):
    """A WARC record's headers and content block, and the end offset of its gzip member."""

    headers: dict[str, str]
    block: bytes
    end: int


class Archive:
    """Random-access reader for the gzip members of one WARC file."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffered_from = b"", 0

    def records_of_range(
        self, start: int, end: int
    ) -> Iterator[tuple[int, Record | None]]:
        """Yield ``(offset, record)`` pairs for a byte range, with None for a corrupt record.

        Reading runs from the first member boundary in the range to the first boundary past it.
        Adjacent ranges share that boundary, so every record is read exactly once wherever the file
        is split.
        """
        offset = self._next_boundary(start, end) if start else 0
        if offset >= min(end, self._size):
            return
        stop = self._next_boundary(end, self._size)
        while offset < stop:
            record = self._record_at(offset)
            yield offset, record
            offset = record.end if record else self._next_boundary(offset + 1, stop)

    def _next_boundary(self, start: int, end: int) -> int:
        """Return the first member boundary in ``[start, end)``, or else ``end`` capped at EOF."""
        end = min(end, self._size)
        for base in range(start, end, _INFLATE_BYTES):
            data = self._read(
                base, min(_INFLATE_BYTES, end - base) + len(_GZIP_MAGIC) - 1
            )
            for magic_match in re.finditer(_GZIP_MAGIC, data):
                if self._is_boundary(base + magic_match.start()):
                    return base + magic_match.start()
        return end

    def _is_boundary(self, start: int) -> bool:
        """Check whether valid records run from ``start`` to EOF or for more than a stored block.

        One valid record can be a false positive: a payload can itself be an archive whose members
        deflate stored verbatim. Such a run of nested records ends with the stored block.
        """
        offset = start
        while offset < self._size and offset - start <= _STORED_BLOCK_BYTES:
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _record_at(self, offset: int) -> Record | None:
        """Parse the record at ``offset``.

        Returns None unless the gzip member has a valid checksum and exactly one complete record.
        """
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        content = bytearray()
        while not decompressor.eof:
            data = self._read(offset, _INFLATE_BYTES)
            try:
                content += decompressor.decompress(data)
            except zlib.error:
                return None
            if not data or not b"WARC/".startswith(content[:5]):
                return None
            offset += len(data) - len(decompressor.unused_data)
        head, _, body = bytes(content).partition(b"\r\n\r\n")
        lines = re.sub(r"\r\n[ \t]+", " ", head.decode(errors="replace")).split("\r\n")[
            1:
        ]
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in fields}
        length = headers.get("content-length", "")
        if not length.isdecimal() or body[int(length) :] != b"\r\n\r\n":
            return None
        return Record(headers, body[: int(length)], offset)

    def _read(self, offset: int, length: int) -> bytes:
        buffer_pos = offset - self._buffered_from
        length = min(length, self._size - offset)
        if length > 0 and not 0 <= buffer_pos <= len(self._buffer) - length:
            self._buffer = self._file.read_at(
                min(_BUFFER_BYTES, self._size - offset), offset
            )
            self._buffered_from, buffer_pos = offset, 0
        return self._buffer[buffer_pos : buffer_pos + length]
