"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as its own gzip members."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
"""The profile of a revisit record whose payload is identical to that of an earlier response."""

LAST_BYTE = "\x00"
"""The last byte of every encoded record.

A gzip member ends with the high byte of its uncompressed size, which `_MEMBER_BYTES` keeps at zero.
"""

_MEMBER_BYTES = 2**24 - 1
_COMPRESSION_LEVEL = 4
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_UNSAFE_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The body if the block is an HTTP message, otherwise the whole block."""
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        separator = _BLANK_LINE.search(self.block)
        return self.block[separator.end() :] if separator else b""


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def payload_digest(payload: bytes) -> str:
    return encode_base32(hashlib.sha1(payload).digest())


def escape_uri(url: str | None) -> str:
    """Percent-encode whitespace and control characters so that the URL is safe in a header."""
    return _UNSAFE_URI_CHARS.sub(lambda match: quote(match[0]), url or "about:blank")


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise and gzip a record, omitting fields that are None and adding Content-Length."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    record = b"\r\n\r\n".join([header, block, b""])
    return b"".join(
        gzip.compress(
            record[start : start + _MEMBER_BYTES], _COMPRESSION_LEVEL, mtime=0
        )
        for start in range(0, len(record), _MEMBER_BYTES)
    )


def decode_records(archive: bytes) -> Iterator[Record]:
    """Yield the records of an uncompressed or gzipped archive, raising an error on corrupt data."""
    stream: BinaryIO = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for line in stream:
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        fields = _read_fields(stream)
        block = stream.read(length := int(fields["content-length"]))
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    lines: list[bytes] = []
    while line := stream.readline().rstrip(b"\r\n"):
        if lines and line.startswith((b" ", b"\t")):
            line = lines.pop() + b" " + line.lstrip()
        lines.append(line)
    split_lines = (line.partition(b":") for line in lines)
    return {
        name.decode().lower(): value.strip().decode(errors="replace")
        for name, _, value in split_lines
    }
