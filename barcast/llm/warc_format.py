"""Encode and parse WARC (ISO 28500) records, uncompressed or gzip-compressed."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

_END_OF_RECORD = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")

# Header of a gzip member with a single extra field, "sl", which stores its compressed and uncompressed lengths.
_GZIP_MAGIC = b"\x1f\x8b"
_MEMBER_HEADER_FORMAT = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER_FORMAT)
_WITH_EXTRA_FIELD = _GZIP_MAGIC + b"\x08\x04"
_LENGTHS_FIELD = b"\x0c\x00sl\x08\x00"

_MAX_HEADER_BYTES = 1 << 24
_HEAD_STEP = 1 << 9
_PACKED_STEP = 1 << 12
_BODY_STEP = 1 << 20


def encode_record(
    headers: Mapping[str, str | None], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record as its own gzip member, or uncompressed if the level is None. Null headers are omitted."""

    def escape_control_chars(text: str) -> str:
        return _CONTROL_CHARS.sub(lambda match: quote(match[0]), text)

    fields = {**headers, "Content-Length": len(block)}
    lines = [
        escape_control_chars(f"{name}: {value}")
        for name, value in fields.items()
        if value is not None
    ]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + _END_OF_RECORD
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, wbits=-zlib.MAX_WBITS)
    compressed += struct.pack("<II", zlib.crc32(record), len(record))
    length = _MEMBER_HEADER_BYTES + len(compressed)
    return (
        struct.pack(
            _MEMBER_HEADER_FORMAT,
            _WITH_EXTRA_FIELD,
            _LENGTHS_FIELD,
            length,
            len(record),
        )
        + compressed
    )


class _DecompressingReader:
    """Reader for plain or gzip files that decompresses only as many bytes as requested."""

    def __init__(self, file: io.BufferedReader):
        self._file, self._buffer = file, b""
        self._is_compressed = file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
        self._inflater = None
        # End offset and remaining uncompressed bytes of the current gzip member, if its header stores the lengths.
        self._member_end, self._member_rest = None, 0

    def read_head(self, limit: int) -> bytes | None:
        """Read through the next blank line. Return None and consume nothing if none is within ``limit`` bytes."""
        while not (blank_line := _BLANK_LINE.search(self._buffer, 0, limit)):
            if len(self._buffer) >= limit or not (
                chunk := self._next(max(_HEAD_STEP, len(self._buffer)))
            ):
                return None
            self._buffer += chunk
        return self.read(blank_line.end())

    def skip_blank_lines(self) -> bool:
        """Skip blank lines and return whether any data remains."""
        while not (remaining := self._buffer.lstrip(b"\r\n")):
            self._buffer = self._next(_HEAD_STEP)
            if not self._buffer:
                return False
        self._buffer = remaining
        return True

    def read(self, size: int) -> bytes:
        return b"".join(self._pieces(size))

    def skip(self, size: int) -> None:
        """Skip the rest of a record by seeking if possible, otherwise by reading and discarding chunks."""
        unbuffered_size = size - len(self._buffer)
        ends_member = (
            self._member_end is not None
            and 0 <= self._member_rest - unbuffered_size <= len(_END_OF_RECORD)
        )
        if unbuffered_size > 0 and (ends_member or not self._is_compressed):
            self._buffer, self._inflater = b"", None
            self._file.seek(
                (
                    self._member_end
                    if ends_member
                    else self._file.tell() + unbuffered_size
                )
                - 1
            )
            if not self._file.read(1):
                raise ValueError("the file ends within a record")
        else:
            for _ in self._pieces(size):
                pass

    def _pieces(self, size: int) -> Iterator[bytes]:
        while size > 0:
            available = self._buffer or self._next(min(size, _BODY_STEP))
            if not available:
                raise ValueError("the file ends within a record")
            chunk, self._buffer = available[:size], available[size:]
            size -= len(chunk)
            yield chunk

    def _next(self, size: int) -> bytes:
        """Read up to ``size`` uncompressed bytes. The result is empty only at EOF."""
        if not self._is_compressed:
            return self._file.read(size)
        while True:
            if self._inflater is None or self._inflater.eof:
                if not (compressed := self._begin_member()):
                    return b""
            else:
                compressed = self._inflater.unconsumed_tail or self._file.read(
                    _PACKED_STEP
                )
            if data := self._inflater.decompress(compressed, size):
                self._member_rest -= len(data)
                return data
            if not compressed and not self._inflater.eof:
                raise ValueError("the file ends within a gzip member")

    def _begin_member(self) -> bytes:
        start = self._file.seek(
            -len(self._inflater.unused_data) if self._inflater else 0, io.SEEK_CUR
        )
        header = self._file.read(_MEMBER_HEADER_BYTES)
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS) if header else None
        prefix, extra_field, length, self._member_rest = struct.unpack(
            _MEMBER_HEADER_FORMAT, header.ljust(_MEMBER_HEADER_BYTES)
        )
        self._member_end = (
            start + length
            if (prefix, extra_field) == (_WITH_EXTRA_FIELD, _LENGTHS_FIELD)
            else None
        )
        return header


class Record:
    """A WARC record with parsed ``headers``, keyed by lowercase name, and a lazily read content block."""

    def __init__(self, raw_headers: bytes, content: _DecompressingReader):
        _, *lines = _HEADER_FOLD.sub(" ", raw_headers.decode(errors="replace")).split(
            "\n"
        )
        fields = (line.partition(":") for line in lines)
        self.headers = {
            name.strip().lower(): value.strip(" \t\r")
            for name, colon, value in fields
            if colon
        }
        if not self.headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no valid Content-Length")
        self.length = self._unread = int(self.headers["content-length"])
        self._content = content

    def read_http_head(self) -> bytes | None:
        """Read the status line and headers at the start of the block, or return None if it is not an HTTP message."""
        if (
            not self.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return None
        http_head = self._content.read_head(min(self._unread, _MAX_HEADER_BYTES))
        self._unread -= len(http_head or b"")
        return http_head

    def read_rest(self) -> bytes:
        size, self._unread = self._unread, 0
        return self._content.read(size)

    def skip_rest(self) -> None:
        size, self._unread = self._unread, 0
        self._content.skip(size)


def read_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records in a file. Advancing the iterator skips any unread bytes of the current record."""
    reader = _DecompressingReader(file)
    while reader.skip_blank_lines():
        raw_headers = reader.read_head(_MAX_HEADER_BYTES)
        if raw_headers is None or not raw_headers.startswith(b"WARC/"):
            raise ValueError("expected the headers of a WARC record")
        record = Record(raw_headers, reader)
        yield record
        record.skip_rest()
