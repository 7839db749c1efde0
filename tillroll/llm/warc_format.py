"""Encode and decode individual WARC records (ISO 28500)."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 1
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_CHUNKED = re.compile(rb"^transfer-encoding:.*chunked", re.IGNORECASE | re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")


class Record(NamedTuple):
    """A WARC record: header `fields` (lowercase name to list of values) and a content `block`."""

    fields: dict[str, list[str]]
    block: bytes

    def field(self, name: str) -> str | None:
        """Return the first value of a header field, or None if it is missing."""
        return self.fields.get(name, [None])[0]


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a separate gzip member so that readers can seek to any record.

    Null fields are omitted, and control characters in field values are percent-encoded.
    """
    lines = [
        f"{name}: {_CONTROL.sub(lambda match: quote(match[0]), str(value))}\r\n"
        for name, value in {**fields, "Content-Length": len(block)}.items()
        if value is not None
    ]
    record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % ("".join(lines).encode(), block)
    return zlib.compress(record, _GZIP_LEVEL, wbits=31)


def decode_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of a plain or gzipped archive, raising `ValueError` if it is corrupt."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(_GZIP_MAGIC):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
            elif line.strip():
                raise ValueError(f"A WARC record cannot start with {line[:40]!r}")
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"The compressed data is damaged: {error}") from error


def _read_record(stream: BinaryIO) -> Record:
    fields: dict[str, list[str]] = {}
    values: list[str] = []
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and values:
            values[-1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            values = fields.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    length = int(fields.get("content-length", ["-1"])[0])
    block = stream.read(max(length, 0))
    if len(block) != length:
        raise ValueError("A WARC record has no length or is cut short")
    return Record(fields, block)


def split_http_message(record: Record) -> tuple[bytes | None, bytes]:
    """Split a record's block into its HTTP head (None if not HTTP) and its dechunked payload."""
    if not (record.field("content-type") or "").lower().startswith("application/http"):
        return None, record.block
    separator = _HTTP_HEAD_END.search(record.block)
    if not separator:
        return record.block, b""
    head = record.block[: separator.start()]
    body = record.block[separator.end() :]
    return head, _decode_chunked_body(body) if _CHUNKED.search(head) else body


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a body that uses chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so an unchunked body is returned unchanged.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        size = int(size_match[1], 16)
        if size == 0:
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return body
