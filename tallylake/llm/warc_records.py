"""Parse and serialize WARC records (ISO 28500), uncompressed or with one gzip member per record."""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
HTTP_MESSAGE = "application/http"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header with a single extra field, "sl", where crawlers store the member's compressed and
# uncompressed sizes. This lets a reader skip a record without decompressing it.
_GZIP_HEADER = struct.Struct("<4s6xH2sHII")
_GZIP_HEADER_SIGNATURE = (_GZIP_MAGIC + b"\x08\x04", 12, b"sl", 8)
_GZIP_TRAILER = struct.Struct("<II")
_HEADER_CHUNK_BYTES = 1 << 10
_MAX_HEADER_BYTES = 1 << 24
_CONTENT_CHUNK_BYTES = 1 << 16


class Record(NamedTuple):
    """A WARC record with lowercase header names and lazily loaded content.

    ``offset`` is the byte offset of the record or its gzip member. ``block`` reads the content and
    is valid only until the iterator advances to the next record.
    """

    offset: int
    headers: dict[str, str]
    block: Callable[[], bytes]

    def content(self) -> tuple[str | None, bytes]:
        """Return the HTTP head (None for non-HTTP records) and the payload."""
        if not self.headers.get("content-type", "").startswith(HTTP_MESSAGE):
            return None, self.block()
        head, *body = re.split(rb"\r?\n\r?\n", self.block(), maxsplit=1)
        return head.decode(errors="replace"), b"".join(body)


def serialize_record(
    headers: Mapping[str, str], payload: bytes, http_head: str | None = None
) -> bytes:
    """Serialize a record, escaping CR and LF in WARC headers to prevent header injection."""
    block = (
        payload
        if http_head is None
        else http_head.rstrip().encode() + _BLANK_LINE + payload
    )
    lines = [VERSION, *map(": ".join, headers.items()), f"Content-Length: {len(block)}"]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_gzip_member(record: bytes) -> bytes:
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(record) + compressor.flush()
    member_size = _GZIP_HEADER.size + len(compressed) + _GZIP_TRAILER.size
    gzip_header = _GZIP_HEADER.pack(*_GZIP_HEADER_SIGNATURE, member_size, len(record))
    return (
        gzip_header + compressed + _GZIP_TRAILER.pack(zlib.crc32(record), len(record))
    )


def read_records(file: BinaryIO, start: int, stop: int) -> Iterator[Record]:
    """Yield the records in the byte range ``[start, stop)``. ``start`` must be a record boundary.

    Only headers are read eagerly. Unread payloads are skipped, or decompressed and discarded if the
    gzip member does not declare its size. Raises ValueError if the file is corrupt.
    """
    offset = start
    while offset < stop:
        file.seek(offset)
        prefix = file.read(_GZIP_HEADER.size)
        file.seek(offset)
        stream = (
            _GzipMemberStream(file, prefix)
            if prefix.startswith(_GZIP_MAGIC)
            else _UncompressedStream(file)
        )
        while True:
            headers = stream.headers()
            yield Record(offset, headers, stream.block)
            if (end := stream.finish_record()) is not None:
                break
        if end > stop:
            raise ValueError(f"The record at byte {offset} is cut off")
        offset = end


class _RecordStream:
    """Base record reader. ``_ahead`` buffers uncompressed bytes read past the last header."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._start = file, file.tell()
        self._ahead = bytearray()
        self._length = self._record_size = 0

    def _more(self, size: int) -> bytes:
        raise NotImplementedError

    def _fill(self, size: int) -> None:
        while len(self._ahead) < size:
            if not (chunk := self._more(size - len(self._ahead))):
                raise ValueError(f"The record at byte {self._start} is cut off")
            self._ahead += chunk

    def headers(self) -> dict[str, str]:
        while (end := self._ahead.find(_BLANK_LINE)) < 0:
            chunk = self._more(max(_HEADER_CHUNK_BYTES, len(self._ahead)))
            if not chunk or len(self._ahead) > _MAX_HEADER_BYTES:
                raise ValueError(f"The header at byte {self._start} has no end")
            self._ahead += chunk
        header_text = self._ahead[:end].decode(errors="replace")
        del self._ahead[: end + len(_BLANK_LINE)]
        version, *lines = (
            header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
        )
        fields = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
        if (
            not version.startswith("WARC/")
            or not headers.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"No WARC record begins at byte {self._start}")
        self._length = int(headers["content-length"])
        self._record_size = end + self._length + 2 * len(_BLANK_LINE)
        return headers

    def block(self) -> bytes:
        self._fill(self._length)
        return bytes(self._ahead[: self._length])


class _UncompressedStream(_RecordStream):
    def _more(self, size: int) -> bytes:
        return self._file.read(size)

    def finish_record(self) -> int:
        """Return the offset of the next record."""
        return self._start + self._record_size


class _GzipMemberStream(_RecordStream):
    def __init__(self, file: BinaryIO, opening: bytes) -> None:
        super().__init__(file)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        *signature, member_size, record_size = _GZIP_HEADER.unpack(
            opening.ljust(_GZIP_HEADER.size)
        )
        self._sizes = (
            (member_size, record_size)
            if tuple(signature) == _GZIP_HEADER_SIGNATURE and member_size
            else None
        )

    def _more(self, size: int) -> bytes:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                max(size, _HEADER_CHUNK_BYTES)
            )
            try:
                decompressed = self._inflater.decompress(compressed, size)
            except zlib.error as error:
                raise ValueError(
                    f"The member at byte {self._start} is damaged: {error}"
                ) from error
            if not compressed and not decompressed and not self._inflater.eof:
                raise ValueError(f"The member at byte {self._start} is cut off")
        return decompressed

    def block(self) -> bytes:
        # Once the payload is read, decompress to the end of the member to verify its checksum.
        self._sizes = None
        return super().block()

    def finish_record(self) -> int | None:
        """Return the offset of the next member, or None if this member contains more records."""
        if self._sizes and self._sizes[1] == self._record_size:
            return self._start + self._sizes[0]
        remaining = self._length + len(_BLANK_LINE)
        while remaining:
            chunk_size = min(remaining, _CONTENT_CHUNK_BYTES)
            self._fill(chunk_size)
            del self._ahead[:chunk_size]
            remaining -= chunk_size
        self._ahead += self._more(1)
        return (
            None if self._ahead else self._file.tell() - len(self._inflater.unused_data)
        )
