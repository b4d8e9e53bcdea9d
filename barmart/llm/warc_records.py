"""Build and parse WARC 1.1 records: one gzip member each, with headers derived from the content."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = string.punctuation.replace("<", "").replace(">", "")


class CorruptArchiveError(ValueError):
    """Raised when an archive is malformed, fails a digest check or does not match its manifest."""


class Capture(NamedTuple):
    """Identity of a page record. ``place`` is the sort key; ``repeat`` numbers duplicate rows."""

    place: str
    page_id: int | None
    url: str | None
    repeat: int = 0

    @property
    def record_id(self) -> str:
        """A name-based UUID, so that reruns and revisit records derive the same id."""
        return _make_record_id(f"{self.place}/{self.repeat}")

    @property
    def target(self) -> str:
        """The target URI, with whitespace, control and non-ASCII characters percent-encoded."""
        return quote(self.url or "about:blank", _URL_PUNCTUATION)


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, name).urn}>"


def _compute_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    headers = headers | {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([_VERSION, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compresslevel=4, mtime=0)


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the warcinfo record written at the start of each file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(f"{file_name}/{date}"),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: barmart\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture
) -> bytes:
    """Build a response record if ``capture`` is ``original``, else a revisit referring to it."""
    headers = {
        "WARC-Type": "response" if capture == original else "revisit",
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": _compute_digest(payload),
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if capture == original:
        return _build_gzip_member(headers, http_headers + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, http_headers)


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    parts = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in parts}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record in a decompressed stream.

    Header names are lowercased. Each record's framing and block digest are validated.
    """
    while version := stream.readline():
        headers = _parse_headers(iter(lambda: stream.readline().strip(), b""))
        block = stream.read(int(headers.get("content-length", 0)))
        has_valid_framing = (
            version == _VERSION and stream.read(len(_BLANK_LINE)) == _BLANK_LINE
        )
        if not has_valid_framing or headers.get("warc-block-digest") != _compute_digest(
            block
        ):
            raise CorruptArchiveError(
                f"Damaged record {headers.get('warc-record-id')}."
            )
        yield headers, block


def parse_page_record(headers: dict[str, str], block: bytes) -> dict:
    """Parse a response or revisit record into a page row."""
    http_headers, _, payload = block.partition(_BLANK_LINE)
    is_response = headers["warc-type"] == "response"
    if is_response and headers["warc-payload-digest"] != _compute_digest(payload):
        raise CorruptArchiveError(
            f"Wrong payload digest in {headers['warc-record-id']}."
        )
    page_id, refers_to = (
        headers.get(name) for name in ("page-id", "refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": int(
            _parse_headers(http_headers.splitlines()[1:])["content-length"]
        ),
        "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }
