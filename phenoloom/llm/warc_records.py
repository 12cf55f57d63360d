"""Serialize and parse WARC 1.1 (ISO 28500) records of web pages, using one gzip member per record."""

import base64
import gzip
import uuid
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"


class Capture(NamedTuple):
    """Identifies a page's record. ``digest`` is the payload's SHA-1 in hexadecimal."""

    page_id: int | None
    url: str | None
    digest: str

    def record_id(self) -> str:
        """Return a deterministic record ID, so a task can reference a record written by another task."""
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(tuple(self))).urn}>"

    def target(self) -> str | None:
        """Return the URL with everything except visible ASCII percent-encoded, so it is safe in a header."""
        return self.url and quote(self.url, safe=punctuation)


class Record(NamedTuple):
    """A parsed WARC record. A revisit record has no ``payload``, but carries the original's size and digest."""

    page_id: int | None
    url: str | None
    record_type: str
    refers_to: int | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def build_response_record(
    capture: Capture, date: str, payload: bytes, gzip_level: int
) -> bytes:
    """Build a compressed response record containing the payload."""
    return _build_record(
        "response",
        capture,
        date,
        {},
        _format_http_headers(len(payload)) + payload,
        gzip_level,
    )


def build_revisit_record(
    capture: Capture, date: str, original: Capture, payload_bytes: int, gzip_level: int
) -> bytes:
    """Build a compressed revisit record that references an original record with the same payload."""
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(),
        "WARC-Refers-To-Target-URI": original.target(),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_record(
        "revisit",
        capture,
        date,
        revisit_headers,
        _format_http_headers(payload_bytes),
        gzip_level,
    )


def parse_record(gzip_member: bytes | memoryview) -> Record:
    """Parse a record from its gzip member. Corrupt data fails the gzip checksum and raises an error."""
    warc_header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    fields = _fields(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _BLANK_LINE
    )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return Record(
        page_id=page_id,
        url=fields["WARC-Target-URI"] or None,
        record_type=fields["WARC-Type"],
        refers_to=refers_to,
        payload_bytes=int(_fields(http_header)["Content-Length"]),
        payload_digest=base64.b32decode(
            fields["WARC-Payload-Digest"].removeprefix("sha1:")
        ).hex(),
        payload=payload if fields["WARC-Type"] == "response" else None,
    )


def _build_record(
    record_type: str,
    capture: Capture,
    date: str,
    extra_headers: dict,
    block: bytes,
    gzip_level: int,
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": capture.target() or "",
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
        "Page-ID": capture.page_id,
        **extra_headers,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE, gzip_level, mtime=0
    )


def _format_http_headers(payload_bytes: int) -> bytes:
    return _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": payload_bytes},
    )


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE


def _fields(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
