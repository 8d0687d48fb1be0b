"""Serialize and parse WARC 1.1 records (ISO 28500). Each record is a separate gzip member, for random access."""

from __future__ import annotations

import base64
import hashlib
import string
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 4


class CorruptRecordError(OSError):
    """Raised when a record is malformed or does not match its index entry."""


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in Base32, the conventional WARC encoding."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_header_value(text: str) -> str:
    """Percent-encode whitespace, control characters and non-ASCII characters."""
    return quote(text, safe=string.punctuation)


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a gzip member, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return (
        compressor.compress(header + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR)
        + compressor.flush()
    )


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_HEADER_TERMINATOR)
    pairs = (
        line.partition(":")
        for line in header.decode("utf-8", "replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in pairs}, body


@dataclass(frozen=True)
class WarcRecord:
    """A parsed response or revisit record. WARC ``fields`` and ``http`` headers are keyed by lowercase name."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes

    @classmethod
    def unpack(cls, gzip_member: bytes) -> WarcRecord:
        try:
            content = zlib.decompress(gzip_member, _GZIP_WBITS)
        except zlib.error as error:
            raise CorruptRecordError(str(error)) from error
        fields, body = _parse_headers(content)
        block = body.removesuffix(_HEADER_TERMINATOR)
        if not content.startswith(b"WARC/") or fields.get("content-length") != str(
            len(block)
        ):
            raise CorruptRecordError("not a whole WARC record")
        record = cls(fields, *_parse_headers(block))
        if (
            fields.get("warc-type") == RESPONSE
            and payload_digest(record.payload) != record.digest
        ):
            raise CorruptRecordError("the payload does not match its digest")
        return record

    @property
    def digest(self) -> str:
        return self.fields.get("warc-payload-digest", "").removeprefix("sha1:")
