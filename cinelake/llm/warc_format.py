"""Serialize and parse WARC 1.1 records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from urllib.parse import quote

BLANK_LINE = b"\r\n\r\n"
CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
READ_BYTES = 1 << 20


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as `name: value` lines, omitting nulls and escaping control characters."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    if CONTROL_CHAR_PATTERN.search("".join(lines)):
        lines = [
            CONTROL_CHAR_PATTERN.sub(lambda match: quote(match[0]), line)
            for line in lines
        ]
    return "\r\n".join([*lines, ""]).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = format_fields({**fields, "Content-Length": len(block)})
    return b"".join([b"WARC/1.1\r\n", header, b"\r\n", block, BLANK_LINE])


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_fields(lines: bytes) -> dict[str, str]:
    """Parse fields, keyed by lowercase name. Folded lines and repeated fields are space-joined."""
    fields: dict[str, str] = {}
    name = ""
    for line in lines.decode(errors="replace").rstrip().split("\n"):
        if line[:1] not in " \t":
            name, _, line = line.partition(":")
            name = name.lower()
        fields[name] = (
            f"{fields[name]} {line.strip()}" if name in fields else line.strip()
        )
    fields.pop("", None)
    return fields


def parse_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header and content block. Raises `ValueError` on a corrupt record."""
    stream = io.BufferedReader(_ChunkReader(chunks), 1 << 16)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"A record starts with {line[:20]!r}")
        header_lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            header_lines.append(line)
        header = parse_fields(b"".join(header_lines))
        if not header.get("content-length", "").isdecimal():
            raise ValueError(f"The record {header.get('warc-record-id')} has no length")
        block = _read_at_most(stream, int(header["content-length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(
                f"The record {header.get('warc-record-id')} has the wrong length"
            )
        yield header, block


def _read_at_most(stream: io.BufferedReader, size: int) -> bytes:
    """Read up to `size` bytes in chunks, since a corrupt length may exceed available memory."""
    chunks = []
    while size and (chunk := stream.read(min(size, READ_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


class _ChunkReader(io.RawIOBase):
    """Read-only file-like wrapper around an iterator of byte buffers."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks = filter(len, chunks)
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self.rest = self.rest or memoryview(next(self.chunks, b""))
        size = min(len(buffer), len(self.rest))
        buffer[:size], self.rest = self.rest[:size], self.rest[size:]
        return size
