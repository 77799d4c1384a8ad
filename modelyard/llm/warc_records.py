"""The WARC 1.1 record format (ISO 28500), with one gzip member per record so that each can be fetched by offset."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_READ_BYTES = 16_384
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A record at ``offset`` in its archive. Header names are lowercase; ``payload`` excludes the HTTP headers."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest as uppercase Base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a WARC record as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE,
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream records one at a time from the current position. Raise ``ValueError`` if the archive is corrupt."""
    offset, unused = archive.tell(), b""
    while data := unused or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        try:
            while data:
                chunks.append(decompressor.decompress(data))
                length += len(data) - len(unused := decompressor.unused_data)
                data = b"" if decompressor.eof else archive.read(_READ_BYTES)
        except zlib.error as error:
            raise ValueError(
                f"The record at byte {offset} is damaged: {error}"
            ) from error
        head, _, rest = b"".join(chunks).partition(_BLANK_LINE)
        headers = _parse_headers(head)
        block = rest.removesuffix(_BLANK_LINE)
        if not (
            decompressor.eof
            and head.startswith(b"WARC/")
            and headers.get("content-length") == str(len(block))
        ):
            raise ValueError(f"The record at byte {offset} is incomplete.")
        is_http = headers.get("content-type", "").startswith("application/http")
        http_head, _, payload = (
            block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
        )
        yield Record(offset, length, headers, _parse_headers(http_head), payload)
        offset += length


def _parse_headers(head: bytes) -> dict[str, str]:
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in fields}
