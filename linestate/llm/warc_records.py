"""Serialize WARC 1.1 records and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START_PATTERN = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_VERSION_BYTES = len(b"WARC/1.1\r\n")
_FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):([^\x00-\x08\x0a-\x1f]*)")
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")

# Header fields required in every record.
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_MAX_HEADER_BYTES = 1 << 20
_BUFFER_BYTES = 1 << 22
_STEP_BYTES = 1 << 14


class Record(NamedTuple):
    """A valid WARC record with lowercase field names.

    ``start`` and ``end`` are the byte offsets of the record, or of its gzip member if compressed.
    """

    start: int
    end: int
    fields: dict[str, str]
    http_head: bytes
    payload: bytes


class Gap(NamedTuple):
    """A byte range containing no valid record, with the first validation error found in it."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a record with its block digest and length, optionally as a single gzip member."""
    block_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in {**fields, **block_fields}.items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    if not compress:
        return record
    compressor = zlib.compressobj(3, wbits=_GZIP_WBITS)
    return compressor.compress(record) + compressor.flush()


def _check_digest(fields: dict[str, str], name: str, content: bytes) -> None:
    """Validate an optional digest field, which may be Base32- or hex-encoded."""
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        actual = hashlib.new(algorithm, content).digest()
        base32 = base64.b32encode(actual).decode().lower().rstrip("=")
        if expected.rstrip("=") not in (base32, actual.hex()):
            raise _CorruptRecordError(f"{name} does not match")


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = _LINE_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split("\r\n")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise _CorruptRecordError("malformed header line")
    names = [match[1].lower() for match in matches]
    for name in _REQUIRED_FIELDS:
        if names.count(name) != 1:
            raise _CorruptRecordError(f"{name} is missing or repeated")
    return {name: match[2].strip() for name, match in zip(names, matches)}


class SalvageReader:
    """Fault-tolerant WARC reader that yields records and gaps covering every byte of a file.

    Records may be uncompressed or in gzip members. The reader validates the gzip checksum, version
    line, header, content length, trailing blank lines and digests. After a validation error it
    resynchronizes from the next byte, so an incorrect length cannot cause later records to be
    skipped. Memory is bounded by ``max_record_bytes``; larger records or members become gaps.
    """

    def __init__(
        self, source: pa.NativeFile, max_record_bytes: int, inflate: bool = True
    ):
        self._source, self._size = source, source.size()
        self._limit = max_record_bytes
        self._inflate = inflate
        self._buffer = memoryview(b"")
        self._buffer_start = 0

    def _read(self, start: int, length: int) -> memoryview:
        length = max(0, min(length, self._size - start))
        offset = start - self._buffer_start
        if length and not 0 <= offset <= len(self._buffer) - length:
            read_size = min(max(length, _BUFFER_BYTES), self._size - start)
            self._buffer = memoryview(self._source.read_at(read_size, start))
            self._buffer_start, offset = start, 0
        return self._buffer[offset : offset + length]

    def _next_start(self, position: int) -> int:
        for start in range(position, self._size, _STEP_BYTES):
            if match := _RECORD_START_PATTERN.search(
                self._read(start, _STEP_BYTES + _VERSION_BYTES)
            ):
                return start + match.start()
        return self._size

    def _plain_record(self, start: int) -> Record:
        head = self._read(start, _MAX_HEADER_BYTES)
        if not _VERSION_LINE.match(head):
            raise _CorruptRecordError("no version line")
        if not (separator := re.search(_BLANK_LINE, head)):
            raise _CorruptRecordError("the header does not end")
        fields = _parse_fields(bytes(head[_VERSION_BYTES : separator.start()]))
        if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
            raise _CorruptRecordError("content-length is not a number")
        block_start = start + separator.end()
        length = int(fields["content-length"])
        if length > self._limit:
            raise _CorruptRecordError("the record is too large")
        block_with_trailer = self._read(block_start, length + len(_BLANK_LINE))
        if block_with_trailer[length:] != _BLANK_LINE:
            raise _CorruptRecordError("the record does not end at its content-length")
        http_head = b""
        payload = bytes(block_with_trailer[:length])
        _check_digest(fields, "warc-block-digest", payload)
        if fields.get("content-type", "").startswith("application/http"):
            http_head, _, payload = payload.partition(_BLANK_LINE)
        has_full_payload = (
            fields["warc-type"] != "revisit" and "warc-truncated" not in fields
        )
        if has_full_payload and b"transfer-encoding:" not in http_head.lower():
            _check_digest(fields, "warc-payload-digest", payload)
        return Record(
            start, block_start + len(block_with_trailer), fields, http_head, payload
        )

    def _member(self, start: int) -> list[Record | Gap]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        while not decompressor.eof:
            if not (chunk := self._read(position, _STEP_BYTES)):
                raise _CorruptRecordError("the gzip member is cut off")
            try:
                content += decompressor.decompress(chunk)
            except zlib.error as error:
                raise _CorruptRecordError("the gzip member is corrupt") from error
            if len(content) > self._limit + _MAX_HEADER_BYTES:
                raise _CorruptRecordError("the gzip member is too large")
            position += len(chunk)
        end = position - len(decompressor.unused_data)
        member_reader = SalvageReader(
            pa.BufferReader(content), self._limit, inflate=False
        )
        items = list(member_reader) or [Gap(start, end, "the gzip member is empty")]
        return [item._replace(start=start, end=end) for item in items]

    def __iter__(self) -> Iterator[Record | Gap]:
        position, gap = 0, None
        while position < self._size:
            try:
                if (
                    self._inflate
                    and self._read(position, len(_GZIP_MAGIC)) == _GZIP_MAGIC
                ):
                    items = self._member(position)
                else:
                    items = [self._plain_record(position)]
            except _CorruptRecordError as error:
                gap = gap or Gap(position, self._size, str(error))
                position = self._next_start(position + 1)
                continue
            if gap:
                yield gap._replace(end=position)
            yield from items
            position, gap = items[-1].end, None
        if gap:
            yield gap
