"""Serialize and parse WARC 1.1 (ISO 28500:2017) records, each holding one HTTP response."""

from collections.abc import Iterator
from hashlib import sha256
from string import punctuation
from typing import BinaryIO, NamedTuple
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DOUBLE_CRLF = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


class Capture(NamedTuple):
    """A page and the SHA-256 hex digest of its payload. ``copy`` numbers duplicate rows from 0."""

    page_id: int | None
    url: str | None
    digest: str
    copy: int = 0

    @property
    def record_id(self) -> str:
        """A deterministic id derived from the capture, so a revisit in any file can refer to it."""
        return f"<{uuid5(NAMESPACE_URL, repr(tuple(self))).urn}>"

    @property
    def target(self) -> str:
        """The URL, percent-encoded for use in a header, or a URN if the URL is missing."""
        if self.url:
            return quote(self.url, safe=punctuation)
        return f"urn:page:{'unknown' if self.page_id is None else self.page_id}"


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercase, and a revisit's payload is empty."""

    headers: dict[str, str]
    payload: bytes


def build_response_record(page: Capture, date: str, payload: bytes) -> bytes:
    """Build a response record containing the page's payload."""
    return _serialize_record(
        "response",
        page,
        date,
        _HTTP_HEADER_TEMPLATE % len(payload) + _DOUBLE_CRLF + payload,
        {},
    )


def build_revisit_record(
    page: Capture, date: str, payload_bytes: int, original: Capture
) -> bytes:
    """Build a revisit record that refers to the response of ``original`` for its payload."""
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target,
        "WARC-Refers-To-Date": date,
    }
    return _serialize_record(
        "revisit",
        page,
        date,
        _HTTP_HEADER_TEMPLATE % payload_bytes + _DOUBLE_CRLF,
        revisit_headers,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising ``ValueError`` on a corrupt record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {version[:20]!r}")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        is_http = headers.get("content-type", "").startswith("application/http")
        payload = block.partition(_DOUBLE_CRLF)[2] if is_http else block
        is_block_valid = stream.read(
            len(_DOUBLE_CRLF)
        ) == _DOUBLE_CRLF and _matches_digest(headers.get("warc-block-digest"), block)
        is_revisit = headers.get("warc-type") == "revisit"
        if not (
            is_block_valid
            and (
                is_revisit
                or _matches_digest(headers.get("warc-payload-digest"), payload)
            )
        ):
            raise ValueError(
                f"the WARC record {headers.get('warc-record-id')} is damaged"
            )
        yield Record(headers, payload)


def _matches_digest(expected_digest: str | None, content: bytes) -> bool:
    """Check content against a SHA-256 hex digest. Missing or unsupported digests always pass."""
    algorithm, _, value = (expected_digest or "").partition(":")
    return (algorithm, len(value)) != ("sha256", 64) or value == sha256(
        content
    ).hexdigest()


def _serialize_record(
    record_type: str,
    page: Capture,
    date: str,
    block: bytes,
    extra_headers: dict[str, str],
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": page.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": page.target,
        **extra_headers,
        "WARC-Payload-Digest": f"sha256:{page.digest}",
        "WARC-Block-Digest": f"sha256:{sha256(block).hexdigest()}",
        "Page-ID": page.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _DOUBLE_CRLF + block + _DOUBLE_CRLF
    )
