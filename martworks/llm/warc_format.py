"""Serialization and parsing of WARC (ISO 28500) records and archive files."""

import io
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

VERSION = "WARC/1.1"
GZIP_MAGIC = b"\x1f\x8b"
BLANK_LINE = b"\r\n\r\n"
_GZIP_FRAMING = 16
_READ_BYTES = 16 * 1024

Fields = dict[str, list[str]]


class BrokenArchiveError(ValueError):
    """Raised when a file is truncated or does not contain valid WARC records."""


def format_fields(fields: Mapping[str, object]) -> bytes:
    """Serialize fields as header lines, skipping None values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def parse_fields(lines: bytes) -> Fields:
    """Parse header lines into value lists keyed by lowercase name, unfolding continuation lines."""
    fields = {}
    text = lines.decode(errors="replace").replace("\r", "")
    for line in text.replace("\n ", " ").replace("\n\t", " ").split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            fields.setdefault(name.strip().lower(), []).append(value.strip())
    return fields


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    header_lines = format_fields({**headers, "Content-Length": len(block)})
    return b"".join(
        [VERSION.encode(), b"\r\n", header_lines, b"\r\n", block, BLANK_LINE]
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as one gzip member, sizing the window and hash tables to the record."""
    window_bits = min(max(len(record).bit_length() + 1, 9), zlib.MAX_WBITS)
    compressor = zlib.compressobj(
        level, wbits=_GZIP_FRAMING + window_bits, memLevel=window_bits - 7
    )
    return compressor.compress(record) + compressor.flush()


class _MultiMemberGzipReader(io.RawIOBase):
    """Streaming reader for concatenated gzip members; `gzip.open` is slow on small members."""

    def __init__(self, raw: BinaryIO):
        self._raw = raw
        self._unread = b""
        self._inflater = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and (data := self._unread or self._raw.read(_READ_BYTES)):
            inflater = self._inflater or zlib.decompressobj(
                _GZIP_FRAMING + zlib.MAX_WBITS
            )
            content = inflater.decompress(data, len(buffer))
            self._unread = (
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            self._inflater = None if inflater.eof else inflater
        if self._inflater and not content:
            raise BrokenArchiveError("The last gzip member is cut off")
        buffer[: len(content)] = content
        return len(content)


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's headers and block. Blocks are length-delimited and may hold any bytes."""
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise BrokenArchiveError(f"Expected a record but found {line[:40]!r}")
        header_lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            header_lines.append(line)
        headers = parse_fields(b"".join(header_lines))
        length = headers.get("content-length", [""])[0]
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise BrokenArchiveError(
                f"The record {headers.get('warc-record-id')} is cut off"
            )
        yield headers, block


def read_archive(location: str) -> Iterator[tuple[Fields, bytes]]:
    """Stream records from a plain or gzipped file, keeping one in memory at a time."""
    filesystem, path = resolve_filesystem(location)
    with io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), 1 << 20
    ) as raw:
        is_gzipped = raw.peek(2).startswith(GZIP_MAGIC)
        try:
            yield from parse_records(
                io.BufferedReader(_MultiMemberGzipReader(raw)) if is_gzipped else raw
            )
        except (BrokenArchiveError, zlib.error) as error:
            raise BrokenArchiveError(f"{location}: {error}") from error


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
