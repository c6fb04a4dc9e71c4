"""Serialise and parse individual WARC 1.1 records."""

import base64
import hashlib
import re
from typing import NamedTuple
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

# Constants defined by the WARC and HTTP specifications.
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:invalid"


class Record(NamedTuple):
    """A WARC record. Revisits omit `payload` and store only the payload size and digest of the `refers_to` record."""

    record_id: str
    record_type: str
    page_id: int | None
    url: str | None
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes | None


def compute_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32, the conventional format for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def serialise(record: Record, warc_date: str) -> bytes:
    """Serialise a record to WARC bytes.

    Whitespace and control characters in the URL are percent-encoded to prevent header injection.
    """
    block = _HTTP_HEAD.format(record.payload_bytes).encode() + (record.payload or b"")
    headers = {
        "WARC-Type": record.record_type,
        "WARC-Record-ID": f"<{record.record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]",
            lambda match: quote(match[0]),
            record.url or _PLACEHOLDER_URL,
        ),
        "WARC-Payload-Digest": f"sha1:{record.payload_digest}",
        "WARC-Refers-To": record.refers_to and f"<{record.refers_to}>",
        "WARC-Profile": record.refers_to and _REVISIT_PROFILE,
        "Page-ID": record.page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        _VERSION,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return b"".join(("\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE))


def parse(data: bytes) -> Record:
    """Parse a single WARC record. Raises `ValueError` if its length or payload digest does not match the headers."""
    warc_header, _, body = data.partition(_BLANK_LINE)
    version, *lines = warc_header.decode().split("\r\n")
    headers = dict(line.partition(": ")[::2] for line in lines)
    if version != _VERSION or body[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("These bytes are not one whole WARC record.")
    http_header, _, payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    record = Record(
        record_id=headers["WARC-Record-ID"].strip("<>"),
        record_type=headers["WARC-Type"],
        page_id=int(headers["Page-ID"]) if "Page-ID" in headers else None,
        url=(
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        refers_to=headers.get("WARC-Refers-To", "").strip("<>") or None,
        payload_bytes=int(re.search(rb"Content-Length: (\d+)", http_header)[1]),
        payload_digest=headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload=None if headers["WARC-Type"] == REVISIT else payload,
    )
    expected = record.payload_bytes, record.payload_digest
    if (
        record.payload is not None
        and (len(payload), compute_digest(payload)) != expected
    ):
        raise ValueError(
            f"The payload of {record.record_id} is not the one that its header describes."
        )
    return record
