"""Encode and parse WARC 1.1 records, recovering all valid records from corrupt files."""

import base64
import hashlib
import math
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_PATTERN = re.compile(rb"WARC/[01]\.\d\d?\r\n")
_RESYNC_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_PATTERN.pattern)
_MAX_RESYNC_MARKER_BYTES = 11
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_CHUNK_BYTES = 1 << 15
_BUFFER_BYTES = 1 << 22


class Record(NamedTuple):
    """A valid record and its byte range. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A skipped byte range and the first validation error in it."""

    start: int
    end: int
    damage: str


class _CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields, adding the block's digest and length."""
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    all_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest}",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in all_fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def scan_records(
    read_at: Callable[[int, int], bytes],
    size: int,
    max_bytes: int,
    begin: int = 0,
    stop: float = math.inf,
) -> Iterator[Record | Gap]:
    """Yield the records of a plain or gzipped file and the gaps between them, which together cover every byte.

    ``read_at(count, offset)`` reads the file. Lengths in a corrupt record cannot be trusted, so after a validation
    error the scan searches from the next byte for a valid gzip member or version line. A member or record larger
    than ``max_bytes`` when decompressed is also a gap, which bounds memory even for a gzip bomb.
    Entries inside a gzip member are reported with that member's byte range.

    Pass ``begin`` and ``stop`` to read one split. The scan ends before the first record at or after ``stop``.
    """
    reader = _BufferedReader(read_at, size)

    def parse_entries(start: int) -> list[Record | Gap]:
        if reader.read(start, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            return [_parse_record(reader, start, max_bytes)]
        content, end = _inflate(reader, start, max_bytes)
        member_reader = _BufferedReader(
            lambda count, offset: content[offset : offset + count], len(content)
        )
        member_entries = list(
            _scan(
                member_reader,
                lambda offset: [_parse_record(member_reader, offset, max_bytes)],
            )
        )
        if not any(isinstance(entry, Record) for entry in member_entries):
            raise _CorruptRecordError(
                member_entries[0].damage if member_entries else "empty gzip member"
            )
        return [entry._replace(start=start, end=end) for entry in member_entries]

    return _scan(reader, parse_entries, begin, stop)


class _BufferedReader:
    """Random-access file reader with a buffer of a few megabytes."""

    def __init__(self, read_at: Callable[[int, int], bytes], size: int):
        self.read_at, self.size = read_at, size
        self.offset, self.window = 0, b""

    def read(self, start: int, count: int) -> bytes:
        end = min(start + count, self.size)
        if start < end and not self.offset <= start <= end <= self.offset + len(
            self.window
        ):
            self.offset, self.window = start, self.read_at(
                min(max(count, _BUFFER_BYTES), self.size - start), start
            )
        return self.window[start - self.offset : end - self.offset]

    def next_restart(self, start: int) -> int:
        for offset in range(start, self.size, _CHUNK_BYTES):
            if match := _RESYNC_PATTERN.search(
                self.read(offset, _CHUNK_BYTES + _MAX_RESYNC_MARKER_BYTES)
            ):
                return offset + match.start()
        return self.size


def _scan(
    reader: _BufferedReader,
    parse_entries: Callable[[int], list[Record | Gap]],
    offset: int = 0,
    stop: float = math.inf,
) -> Iterator[Record | Gap]:
    gap = None
    while offset < reader.size:
        try:
            entries = parse_entries(offset)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, reader.size, str(error))
            offset = reader.next_restart(offset + 1)
            continue
        if gap:
            yield gap._replace(end=offset)
        if offset >= stop:
            return
        yield from entries
        offset, gap = entries[-1].end, None
    if gap:
        yield gap


def _inflate(reader: _BufferedReader, offset: int, max_bytes: int) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := reader.read(offset, _CHUNK_BYTES)):
            raise _CorruptRecordError("cut-off gzip member")
        offset += len(chunk)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        if len(content) > max_bytes:
            raise _CorruptRecordError("oversized")
    return bytes(content), offset - len(decompressor.unused_data)


def _parse_record(reader: _BufferedReader, start: int, max_bytes: int) -> Record:
    buffer = reader.read(start, _CHUNK_BYTES)
    if not _VERSION_PATTERN.match(buffer):
        raise _CorruptRecordError("no version line")
    while (header_size := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) > max_bytes or start + len(buffer) >= reader.size:
            raise _CorruptRecordError("cut-off header")
        buffer = reader.read(start, 2 * len(buffer))

    unfolded = (
        buffer[:header_size]
        .decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    fields = {name.lower(): value.strip() for name, _, value in lines}
    # A duplicate required field means that a truncated header has run into the next record's header.
    required = [
        name.lower() for name, _, _ in lines if name.lower() in _REQUIRED_FIELDS
    ]
    if sorted(required) != sorted(_REQUIRED_FIELDS) or not all(
        colon for _, colon, _ in lines
    ):
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise _CorruptRecordError("wrong length")

    length = int(fields["content-length"])
    block_start = start + header_size + len(_BLANK_LINE)
    if reader.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if length > max_bytes:
        raise _CorruptRecordError("oversized")
    block = reader.read(block_start, length)
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("wrong digest")
    return Record(start, block_start + length + len(_BLANK_LINE), fields, block)
