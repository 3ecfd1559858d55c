"""Split a plain or per-record gzipped WARC file (ISO 28500) into records, tolerating corruption.

Content is always read in small chunks, so neither a file nor a record has to fit in memory.
"""

import base64
import hashlib
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa

_GZIP = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP)
_RECORD_START_BYTES = len(b"WARC/1.0\r\n")
_VERSIONS = (b"WARC/1.0\r", b"WARC/1.1\r")
_FIELD = re.compile(
    rb"(content-length|warc-record-id|warc-block-digest):[ \t]*(\S+)", re.I
)
_DIGESTS = (b"md5", b"sha1", b"sha256", b"sha512")
# Deflate's maximum compression ratio is about 1000:1, so this chunk size bounds memory use.
_SLICE_BYTES = 16 << 10
# Large enough for most headers, yet small enough that line splitting scans little of the content block.
_HEADER_PIECE_BYTES = 1 << 10


class PagedFile:
    """A file wrapper that supports bytes-style slicing, backed by a small LRU page cache."""

    def __init__(self, file: pa.NativeFile, page_bytes: int = 4 << 20):
        self._size = file.size()
        self._page_bytes = page_bytes
        self._page_at = lru_cache(maxsize=4)(
            lambda offset: file.read_at(page_bytes, offset)
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, end, _ = byte_range.indices(self._size)
        page_offsets = range(start - start % self._page_bytes, end, self._page_bytes)
        return b"".join(
            self._page_at(offset)[max(start - offset, 0) : end - offset]
            for offset in page_offsets
        )


Content = bytes | PagedFile


class Record(NamedTuple):
    """A stored byte range and its SHA-256. ``sound`` is true if its framing is valid and any checksum matches."""

    start: int
    end: int
    digest: bytes
    record_id: str | None
    sound: bool


def split_records(
    content: Content, start: int = 0, stop: int | None = None
) -> Iterator[Record]:
    """Yield records covering every byte. Unparseable bytes form an invalid record that extends to the next record.

    Given a byte range, yield in full the records that start inside it, plus any unparseable bytes that follow them.
    If the range starts mid-record, false matches of the start marker in the rest of that record are yielded too.
    """
    stop = len(content) if stop is None else min(stop, len(content))
    if start > 0 and (start := _find_next_record_start(content, start, stop)) == stop:
        return
    while start < stop or (
        start < len(content)
        and not _RECORD_START.match(content[start : start + _RECORD_START_BYTES])
    ):
        read_record = (
            _read_gzipped if _matches_at(content, start, _GZIP) else _read_plain
        )
        end, fields, is_valid = read_record(content, start)
        if end is None:
            end = _find_next_record_start(content, start + 1, len(content))
        record_id = fields.get(b"warc-record-id")
        yield Record(
            start,
            end,
            _digest(content, start, end, "sha256"),
            record_id and record_id.decode(errors="replace"),
            is_valid,
        )
        start = end


def _matches_at(content: Content, offset: int, expected: bytes) -> bool:
    return content[offset : offset + len(expected)] == expected


def _find_next_record_start(content: Content, start: int, stop: int) -> int:
    """Return the offset of the first record start marker at or after ``start``, or ``stop`` if there is none."""
    for offset in range(start, stop, _SLICE_BYTES):
        if match := _RECORD_START.search(
            content[offset : offset + _SLICE_BYTES + _RECORD_START_BYTES]
        ):
            return min(offset + match.start(), stop)
    return stop


def _digest(content: Content, start: int, end: int, algorithm: str) -> bytes:
    hasher = hashlib.new(algorithm)
    for offset in range(start, end, _SLICE_BYTES):
        hasher.update(content[offset : min(offset + _SLICE_BYTES, end)])
    return hasher.digest()


def _read_header(chunks: Iterable[bytes]) -> tuple[dict[bytes, bytes], int]:
    """Return the ``_FIELD`` values and byte size of a header of any length. A malformed header has no fields."""
    fields, size = {}, 0
    for line_number, (line, length) in enumerate(_iter_lines(chunks)):
        size += length
        if not line.endswith(b"\r") or (line in _VERSIONS) != (line_number == 0):
            break
        if line == b"\r":
            return fields, size
        if match := _FIELD.match(line):
            fields[match[1].lower()] = match[2]
    return {}, 0


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    """Yield each line and its original length. The middle of a long line is dropped unless it matches ``_FIELD``."""
    buffer, skipped_bytes = b"", 0
    for chunk in chunks:
        *lines, buffer = (buffer + chunk).split(b"\n")
        for line in lines:
            yield line, skipped_bytes + len(line) + 1
            skipped_bytes = 0
        if len(buffer) > _SLICE_BYTES and not _FIELD.match(buffer):
            buffer, skipped_bytes = (
                buffer[:_RECORD_START_BYTES] + buffer[-1:],
                skipped_bytes + len(buffer) - _RECORD_START_BYTES - 1,
            )


def _read_plain(
    content: Content, start: int
) -> tuple[int | None, dict[bytes, bytes], bool]:
    chunks = (
        content[offset : offset + _HEADER_PIECE_BYTES]
        for offset in range(start, len(content), _HEADER_PIECE_BYTES)
    )
    fields, header_bytes = _read_header(chunks)
    block_start = start + header_bytes
    length = fields.get(b"content-length", b"")
    if not re.fullmatch(rb"\d{1,15}", length) or not _matches_at(
        content, block_start + int(length), _RECORD_END
    ):
        return None, fields, False
    block_end = block_start + int(length)
    is_valid = _verify_block_digest(
        content, block_start, block_end, fields.get(b"warc-block-digest", b"")
    )
    return block_end + len(_RECORD_END), fields, is_valid


def _verify_block_digest(
    content: Content, start: int, end: int, expected_digest: bytes
) -> bool:
    """Check a block against a base32 or hex digest. A missing digest or an unsupported algorithm counts as valid."""
    algorithm, _, value = expected_digest.lower().partition(b":")
    if algorithm not in _DIGESTS:
        return True
    digest = _digest(content, start, end, algorithm.decode())
    return value == digest.hex().encode() or value.rstrip(b"=") == base64.b32encode(
        digest
    ).lower().rstrip(b"=")


def _read_gzipped(
    content: Content, start: int
) -> tuple[int | None, dict[bytes, bytes], bool]:
    """Read a record stored as one gzip member, using the member's CRC as the checksum."""
    decompressor, position, fields = zlib.decompressobj(wbits=31), start, {}

    def decompress_chunks() -> Iterator[bytes]:
        nonlocal position
        while not decompressor.eof and (
            chunk := content[position : position + _SLICE_BYTES]
        ):
            position += len(chunk)
            yield decompressor.decompress(chunk)

    try:
        fields, _ = _read_header(decompress_chunks())
        deque(decompress_chunks(), maxlen=0)
    except zlib.error:
        return None, fields, False
    return (
        (position - len(decompressor.unused_data), fields, bool(fields))
        if decompressor.eof
        else (None, fields, False)
    )
