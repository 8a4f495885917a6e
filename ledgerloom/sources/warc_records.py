"""Read and write pages as WARC 1.1 (ISO 28500) records, the standard web crawl archive format."""

import io
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

# Maps each page column to its WARC header field. Values are percent-encoded; nulls are omitted.
TEXT_FIELDS = {
    "kind": "Page-Kind",
    "url": "Page-URL",
    "stock_symbol": "Page-Stock-Symbol",
}
NUMBER_FIELDS = {
    "seq": "Page-Seq",
    "duration": "Page-Duration",
    "doc_type": "Page-Doc-Type",
    "page": "Page-Number",
}
_NO_BODY = "Page-Has-No-Body"

_END = b"\r\n\r\n"
_VERSIONS = (b"WARC/1.1\r\n", b"WARC/1.0\r\n")
_BOUNDARY = re.compile(rb"(?<=\r\n\r\n)WARC/1\.[01]\r\n")
_GZIP_MEMBER = re.compile(rb"\x1f\x8b\x08")
_CHARSET = re.compile(r"charset\s*=\s*\"?([\w.:-]+)", re.IGNORECASE)
_URI_SIGNS = "!#$&'()*+,/:;=?@"
_MAX_LINE_BYTES = 1 << 24
_SEARCH_BYTES = 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when the bytes at a file offset do not form a complete record."""


class WarcRecord(NamedTuple):
    """A record's header ``fields``, keyed by lowercase name, and its content ``block``."""

    fields: dict[str, str]
    block: bytes


class DecompressedStream(io.BufferedReader):
    """A stream that decompresses a gzip file, beginning with the member at offset ``start``.

    Crawlers compress each record as a separate member, but member boundaries may fall anywhere.
    Reading can only start where a record and a member both begin, so ``tell`` returns an offset in
    the compressed file and advances only when called exactly on a member boundary.
    """

    def __init__(self, file: BinaryIO, start: int) -> None:
        file.seek(start)
        super().__init__(_GzipMemberReader(file), _SEARCH_BYTES)
        self._place = start

    def tell(self) -> int:
        self.peek(1)  # Advance to the member that contains the next byte
        if super().tell() == self.raw.n_before_member:
            self._place = self.raw.member_place
        return self._place


class _GzipMemberReader(io.RawIOBase):
    """Decompresses gzip members sequentially. A single read never spans two members."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._n_inflated = file, 0
        self._start_member(b"")

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._n_inflated

    def readinto(self, target: memoryview) -> int:
        data = b""
        while self._member and not data:
            if self._member.eof:
                self._start_member(self._member.unused_data)
            else:
                data = self._inflate(len(target))
        target[: len(data)] = data
        self._n_inflated += len(data)
        return len(data)

    def _start_member(self, unused_data: bytes) -> None:
        self._unread = unused_data.lstrip(b"\0")  # Files may be zero-padded
        while not self._unread and (chunk := self._file.read(_SEARCH_BYTES)):
            self._unread = chunk.lstrip(b"\0")
        self._member = zlib.decompressobj(zlib.MAX_WBITS | 16) if self._unread else None
        self.member_place = self._file.tell() - len(self._unread)
        self.n_before_member = self._n_inflated

    def _inflate(self, max_length: int) -> bytes:
        compressed = self._unread or self._file.read(_SEARCH_BYTES)
        with suppress(zlib.error):
            data = self._member.decompress(compressed, max_length)
            self._unread = self._member.unconsumed_tail
            if data or compressed:
                return data
        raise CorruptArchiveError(
            f"No whole gzip member starts at byte {self.member_place}."
        )


def build_info_record(file_name: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of a file."""
    fields = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: ledgerloom\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", datetime.now(UTC).replace(tzinfo=None), fields, block
    )


def build_response_record(page: Mapping) -> bytes:
    """Build an HTTP response record from a ``landed_pages`` row whose ``html`` is bytes."""
    fields = {
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SIGNS + "%"),
        "Content-Type": "application/http;msgtype=response",
    }
    for column, name in (TEXT_FIELDS | NUMBER_FIELDS).items():
        if page[column] is not None:
            fields[name] = quote(str(page[column]), _URI_SIGNS)
    if page["html"] is None:
        fields[_NO_BODY] = "true"
    body = page["html"] or b""
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    return _serialize_record(
        "response",
        page["fetched_at"],
        fields,
        _serialize_header("HTTP/1.1 200 OK", http_headers) + body,
    )


def read_records(stream: BinaryIO, stop: int | None = None) -> Iterator[WarcRecord]:
    """Yield the records that start between the stream's current position and offset ``stop``.

    Blocks are read by declared length and never scanned for delimiters, so they may hold any bytes.
    """
    while (stop is None or stream.tell() < stop) and stream.peek(1):
        fields = _read_record_header(stream)
        block = stream.read(int(fields["content-length"]))
        _read_record_terminator(stream)
        yield WarcRecord(fields, block)


def skip_records(stream: BinaryIO, first: int, stop: int) -> int:
    """Seek header to header from ``first`` and return the first record offset >= ``stop``."""
    file_size = stream.seek(0, io.SEEK_END)
    stream.seek(first)
    while stream.tell() < stop:
        length = int(_read_record_header(stream)["content-length"])
        stream.seek(min(stream.tell() + length, file_size))
        _read_record_terminator(stream)
    return stream.tell()


def skip_compressed(file: BinaryIO, first: int, stop: int) -> int:
    """Like ``skip_records``, but for gzip, where members must be decompressed to find their ends."""
    stream = DecompressedStream(file, first)
    while stream.tell() < stop:
        remaining = int(_read_record_header(stream)["content-length"])
        while bytes_read := len(stream.read(min(remaining, _SEARCH_BYTES))):
            remaining -= bytes_read
        _read_record_terminator(stream)
    return stream.tell()


def find_record_boundary(
    stream: BinaryIO, start: int, stop: int, compressed: bool
) -> int | None:
    """Return the first candidate record offset in a range. It may be a false match in a record."""
    pattern, lookbehind = (_GZIP_MEMBER, 0) if compressed else (_BOUNDARY, len(_END))
    for chunk_start in range(max(start - lookbehind, 0), stop, _SEARCH_BYTES):
        stream.seek(chunk_start)
        if match := pattern.search(
            stream.read(_SEARCH_BYTES + lookbehind + len(_VERSIONS[0]))
        ):
            offset = chunk_start + match.start()
            return offset if offset < stop else None
    return None


def is_page(record: WarcRecord) -> bool:
    """Return whether the record is an HTTP response, not a request, metadata or a DNS response."""
    is_http = record.fields.get("content-type", "").startswith("application/http")
    return is_http and record.fields.get("warc-type") == "response"


def parse_request_metadata(record: WarcRecord) -> dict:
    """Parse all page columns except ``html``. Other crawlers provide only URL and fetch time."""
    fields = record.fields
    page = dict.fromkeys(TEXT_FIELDS | NUMBER_FIELDS)
    page["url"] = fields.get("warc-target-uri", "").strip("<>")
    for field_names, parse in ((TEXT_FIELDS, unquote), (NUMBER_FIELDS, int)):
        raw_values = {
            column: fields.get(name.lower()) for column, name in field_names.items()
        }
        page |= {
            column: parse(text)
            for column, text in raw_values.items()
            if text is not None
        }
    timestamp = datetime.fromisoformat(fields["warc-date"])
    page["fetched_at"] = (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
    return page


def decode_body(record: WarcRecord) -> bytes | None:
    """Return the body as UTF-8, decoding chunked encoding and compression where possible."""
    if _NO_BODY.lower() in record.fields:
        return None
    message = io.BytesIO(record.block)
    message.readline()
    http_headers = _read_header_fields(message)
    body = message.read()
    if "chunked" in http_headers.get("transfer-encoding", "").lower():
        with suppress(ValueError):
            body = b"".join(_iter_http_chunks(io.BytesIO(body)))
    if http_headers.get("content-encoding", "").lower() in ("gzip", "deflate"):
        with suppress(zlib.error):
            body = zlib.decompress(body, zlib.MAX_WBITS | 32)
    charset = _CHARSET.search(http_headers.get("content-type", ""))
    if charset and charset[1].lower() != "utf-8":
        with suppress(LookupError):
            body = body.decode(charset[1], "replace").encode()
    return body


def _serialize_record(
    kind: str, timestamp: datetime, fields: Mapping[str, str], block: bytes
) -> bytes:
    required_fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": f"{timestamp.isoformat(timespec='microseconds')}Z",
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", required_fields | fields) + block + _END


def _serialize_header(first_line: str, fields: Mapping) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + _END


def _read_record_header(stream: BinaryIO) -> dict[str, str]:
    start = stream.tell()
    version = stream.read(len(_VERSIONS[0]))
    fields = _read_header_fields(stream) if version in _VERSIONS else {}
    if not re.fullmatch("[0-9]{1,15}", fields.get("content-length", "")):
        raise CorruptArchiveError(f"No record starts at byte {start}.")
    return fields


def _read_record_terminator(stream: BinaryIO) -> None:
    if stream.read(len(_END)) != _END:
        raise CorruptArchiveError(
            f"A record does not end where it says, before byte {stream.tell()}."
        )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse headers up to the first blank line. An indented line continues the previous field."""
    fields, name = {}, ""
    while (
        line := stream.readline(_MAX_LINE_BYTES)
        .rstrip(b"\r\n")
        .decode(errors="replace")
    ):
        if line[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
        else:
            raw_name, _, value = line.partition(":")
            name = raw_name.lower()
            fields[name] = value.strip()
    return fields


def _iter_http_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while size := int(stream.readline().partition(b";")[0], 16):
        yield stream.read(size)
        stream.readline()
