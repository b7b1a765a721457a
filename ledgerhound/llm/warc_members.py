"""Encode and decode the gzip members of a WARC file, and locate them from any byte offset."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_MAGIC = b"\x1f\x8b\x08"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 256 << 10
_INFLATE_BYTES = 8 << 10
# Maximum size of a deflate stored (uncompressed) block, after which a new block header is inserted.
_MAX_STORED_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one WARC record."""


class WarcRecord(NamedTuple):
    """A WARC record with the start and end offsets of its gzip member."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def compress_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record and compress it as a single gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    header_bytes, _, body = message.partition(_HEADER_TERMINATOR)
    lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in fields if name}, body


def read_range(
    file: pa.NativeFile, start: int, end: int, file_name: str
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip members start in the byte range ``[start, end)``."""
    first_offset = next(_find_member_offsets(file, start, end), None) if start else 0
    if first_offset is None:
        return
    try:
        next_split_offset = None
        for record in _iter_records(file, first_offset):
            if record.offset < end:
                yield record
                continue
            # Repeat the next split's validation of its first member, so corruption fails here instead of being skipped.
            next_split_offset = next_split_offset or record.offset
            if record.end - next_split_offset > _MAX_STORED_BYTES:
                return
    except CorruptArchiveError as error:
        raise CorruptArchiveError(f"{file_name}: {error}") from None


def _find_member_offsets(file: pa.NativeFile, start: int, end: int) -> Iterator[int]:
    """Yield the offsets in ``[start, end)`` where the gzip magic bytes begin a valid member."""
    for chunk_start in range(start, end, _READ_BYTES):
        chunk = (
            file.read_at(
                min(_READ_BYTES, end - chunk_start) + len(GZIP_MAGIC) - 1, chunk_start
            )
            if chunk_start < file.size()
            else b""
        )
        magic_index = chunk.find(GZIP_MAGIC)
        while magic_index >= 0:
            if _is_member_start(file, chunk_start + magic_index):
                yield chunk_start + magic_index
            magic_index = chunk.find(GZIP_MAGIC, magic_index + 1)


def _is_member_start(file: pa.NativeFile, offset: int) -> bool:
    """Check whether records decode from ``offset`` to EOF, or for more than the maximum stored block size.

    One valid record is not enough: a nested archive can embed complete members verbatim inside another.
    """
    try:
        any(
            record.end - offset > _MAX_STORED_BYTES
            for record in _iter_records(file, offset)
        )
    except CorruptArchiveError:
        return False
    return True


def _iter_records(file: pa.NativeFile, offset: int) -> Iterator[WarcRecord]:
    """Decode consecutive members up to the end of the file."""
    file_size, buffer = file.size(), memoryview(b"")
    while offset < file_size:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        position = offset
        while not decompressor.eof:
            if position >= file_size:
                raise CorruptArchiveError(f"the member at byte {offset} is cut off")
            buffer = buffer or memoryview(file.read_at(_READ_BYTES, position))
            chunk = buffer[:_INFLATE_BYTES]
            try:
                parts.append(decompressor.decompress(chunk))
            except zlib.error as error:
                raise CorruptArchiveError(
                    f"the member at byte {offset} cannot be decompressed ({error})"
                ) from None
            consumed_bytes = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[consumed_bytes:]
            position = position + consumed_bytes
        yield _parse_record(b"".join(parts), offset, position)
        offset = position


def _parse_record(content: bytes, offset: int, end: int) -> WarcRecord:
    headers, body = split_message(content)
    length = headers.get("content-length", "")
    if not (
        content.startswith(b"WARC/") and "warc-type" in headers and length.isdecimal()
    ):
        raise CorruptArchiveError(f"the member at byte {offset} has no WARC header")
    if len(body) < int(length) or body[int(length) :].strip(b"\r\n"):
        raise CorruptArchiveError(
            f"the member at byte {offset} does not hold exactly one record"
        )
    return WarcRecord(offset, end, headers, body[: int(length)])
