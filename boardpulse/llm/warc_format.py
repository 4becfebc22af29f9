"""Read and write WARC 1.1 records (ISO 28500), gzipped individually for random access by offset."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

VERSION = "WARC/1.1"
# Standard profile URI for revisit records with an identical payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 16


class Record(NamedTuple):
    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body, without the header."""
        return self.block.partition(_BLANK_LINE)[2]


def labelled_digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def build_http_header(payload_bytes: int) -> bytes:
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    return (
        "\r\n".join([*lines, f"Content-Length: {payload_bytes}"]).encode() + _BLANK_LINE
    )


def compress_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record as a gzip member, omitting fields whose value is None."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join([VERSION, *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), 3, _GZIP_WBITS
    )


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes]]:
    """Yield the compressed length and decompressed content of each gzip member."""
    buffer = stream.read(_READ_BYTES)
    while buffer:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise ValueError("the archive ends inside a record")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data or stream.read(_READ_BYTES)
        yield length, b"".join(chunks)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield an archive's records. Raise ``ValueError`` on a version, length or digest mismatch."""
    offset = 0
    for length, content in _iter_gzip_members(stream):
        header, _, body = content.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(_BLANK_LINE)
        expected = (VERSION, str(len(block)), labelled_digest(block))
        if (
            version,
            fields.get("Content-Length"),
            fields.get("WARC-Block-Digest"),
        ) != expected:
            raise ValueError(f"the record at offset {offset} is damaged")
        yield Record(offset, length, fields, block)
        offset += length
