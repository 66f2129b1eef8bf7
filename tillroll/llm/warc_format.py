"""The WARC file format (ISO 28500): record encoding and fault-tolerant stream parsing."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24


class Record(NamedTuple):
    """A validated WARC record. Field names are lowercase."""

    start: int
    stop: int
    fields: dict[str, str]
    block: bytes

    def payload(self) -> bytes:
        """Return the content block, stripping the headers if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range outside any valid record, with the validation error at its start offset."""

    start: int
    stop: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when the bytes at an offset are not a valid record."""


def encode_record(
    fields: Mapping[str, str], block: bytes, compress: bool = True
) -> bytes:
    """Serialize a record with its length and block digest, optionally as its own gzip member."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items()).encode()
    record = b"".join([_VERSION_LINES[-1], header, b"\r\n", block, _BLANK_LINE])
    return zlib.compress(record, wbits=_GZIP_WBITS) if compress else record


def recover_records(
    source: BinaryIO, file_size: int, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file in order, covering each byte exactly once.

    After a validation failure, scanning resumes at the next byte rather than at the corrupt record's
    declared end, and continues to the next gzip member or version line that starts a valid record.
    """
    offset, gap = 0, None
    while offset < file_size:
        try:
            record = _read_record_at(source, offset, file_size, max_record_bytes)
        except CorruptRecordError as error:
            gap = gap or Gap(offset, file_size, str(error))
            offset = _find_next_candidate_offset(source, offset + 1, file_size)
            continue
        if gap:
            yield gap._replace(stop=offset)
        yield record
        offset, gap = record.stop, None
    if gap:
        yield gap


def _find_next_candidate_offset(source: BinaryIO, start: int, file_size: int) -> int:
    for offset in range(start, file_size, _READ_BYTES):
        source.seek(offset)
        if match := _RECORD_START_PATTERN.search(
            source.read(_READ_BYTES + len(_VERSION_LINES[0]))
        ):
            return offset + match.start()
    return file_size


def _read_record_at(
    source: BinaryIO, offset: int, file_size: int, max_bytes: int
) -> Record:
    source.seek(offset)
    data = source.read(_READ_BYTES)
    if data.startswith(_GZIP_MAGIC):
        data, stop = _decompress_member(source, data, max_bytes)
        fields, block_start, length = _parse_header(data)
    else:
        while data.startswith(_VERSION_LINES) and _BLANK_LINE not in data:
            if len(data) >= min(_MAX_HEADER_BYTES, file_size - offset):
                break
            data += source.read(len(data))
        fields, block_start, length = _parse_header(data)
        stop = offset + length
        if stop > file_size or length > max_bytes:
            raise CorruptRecordError(
                "record cut off" if stop > file_size else "record too large"
            )
        data = data[:length] + source.read(max(length - len(data), 0))
    if len(data) != length or not data.endswith(_BLANK_LINE):
        raise CorruptRecordError("wrong content length")
    block = data[block_start : -len(_BLANK_LINE)]
    _check_digest(fields.get("warc-block-digest", ""), block)
    return Record(offset, stop, fields, block)


def _decompress_member(
    source: BinaryIO, chunk: bytes, max_bytes: int
) -> tuple[bytes, int]:
    """Return the content and end offset of the member starting with ``chunk``. zlib checks its CRC."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while chunk:
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if len(content) > max_bytes:
            raise CorruptRecordError("record too large")
        if decompressor.eof:
            return bytes(content), source.tell() - len(decompressor.unused_data)
        chunk = source.read(_READ_BYTES)
    raise CorruptRecordError("record cut off")


def _parse_header(data: bytes) -> tuple[dict[str, str], int, int]:
    """Return the header fields, the block offset and the total record length implied by the header."""
    if not data.startswith(_VERSION_LINES):
        raise CorruptRecordError("no version line")
    if (header_end := data.find(_BLANK_LINE)) < 0:
        raise CorruptRecordError("header without end")
    unfolded = re.sub(r"\r\n[ \t]+", " ", data[:header_end].decode(errors="replace"))
    lines = [line.partition(":") for line in unfolded.split("\r\n")[1:]]
    names = [name.lower() for name, colon, _ in lines if colon]
    # A second version line means the header was truncated and runs into the next record.
    is_truncated = any(
        version in data[1 : header_end + 2] for version in _VERSION_LINES
    )
    if (
        is_truncated
        or len(names) < len(lines)
        or any(names.count(n) != 1 for n in _MANDATORY_FIELDS)
    ):
        raise CorruptRecordError("malformed header")
    fields = {name: value.strip(" \t") for name, (_, _, value) in zip(names, lines)}
    if not re.fullmatch("[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("malformed header")
    block_start = header_end + len(_BLANK_LINE)
    return (
        fields,
        block_start,
        block_start + int(fields["content-length"]) + len(_BLANK_LINE),
    )


def _check_digest(declared_digest: str, block: bytes) -> None:
    """Verify a hexadecimal or Base32 block digest. Skip the check for unknown algorithms."""
    algorithm, _, expected = declared_digest.lower().replace("-", "").partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex():
            if expected.rstrip("=") != base64.b32encode(digest).decode().lower().rstrip(
                "="
            ):
                raise CorruptRecordError("wrong block digest")
