"""Encode and parse WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import BinaryIO

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31
_READ_BYTES = 4096
_CONTENT_LENGTH = re.compile(r"[0-9]{1,18}")
_HEADER_LINE = re.compile(rb"(?:[!-9;-~]+:|[ \t]).*\r\n")
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, content block, exclusive end offset."""

    fields: Mapping[str, str]
    block: bytes
    end: int

    def http_parts(self) -> tuple[Mapping[str, str], bytes]:
        """Return the HTTP headers and payload. For non-HTTP records, the block is the payload."""
        if (
            not self.fields.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            return {}, self.block
        header, _, payload = self.block.partition(_BLANK_LINE)
        return _fields(header.split(b"\r\n")[1:]), payload


def payload_digest(payload: bytes) -> str:
    """Return the payload's base32-encoded SHA-1 digest, the convention in web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a record, omitting ``None`` fields and adding ``Content-Length``."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    record = (
        "\r\n".join(("WARC/1.1", *lines)).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    if not compressed:
        return record
    compressor = zlib.compressobj(level=3, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def read_record_at(
    file: BinaryIO, offset: int, file_size: int, compressed: bool
) -> Record | None:
    """Read the record at ``offset``, or return ``None`` if no well-formed record starts there."""
    file.seek(offset)
    if not compressed:
        return _read_plain_record(file, file_size)
    member = _read_gzip_member(file)
    if member is None:
        return None
    content, end = member
    record = _read_plain_record(io.BytesIO(content), len(content))
    fills_member = record is not None and record.end == len(content)
    return Record(record.fields, record.block, end) if fills_member else None


def _read_plain_record(file: BinaryIO, file_size: int) -> Record | None:
    if not _VERSION_LINE.fullmatch(file.read(len(PLAIN_MAGIC) + 3)):
        return None
    lines = []
    while (line := file.readline()) != b"\r\n":
        if not _HEADER_LINE.fullmatch(line):
            return None
        lines.append(line)
    fields = _fields(lines)
    if not _CONTENT_LENGTH.fullmatch(fields.get("content-length", "")):
        return None
    start = file.tell()
    length = int(fields["content-length"])
    end = start + length + len(_BLANK_LINE)
    if end > file_size:
        return None
    # Check the terminator before reading the block: a spurious header may declare a huge length.
    file.seek(start + length)
    if file.read(len(_BLANK_LINE)) != _BLANK_LINE:
        return None
    file.seek(start)
    return Record(fields, file.read(length), end)


def _read_gzip_member(file: BinaryIO) -> tuple[bytes, int] | None:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    try:
        while not decompressor.eof and (data := file.read(_READ_BYTES)):
            chunks.append(decompressor.decompress(data))
    except zlib.error:
        return None
    return (
        (b"".join(chunks), file.tell() - len(decompressor.unused_data))
        if decompressor.eof
        else None
    )


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Parse header lines. A line with leading whitespace continues the previous field."""
    fields, name = {}, ""
    for line in (line.decode(errors="replace") for line in lines):
        if line.startswith((" ", "\t")):
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields
