"""Serialize and parse WARC 1.1 records. Two extension fields store the page id and the id of the revisited page."""

import base64
import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

VERSION = b"WARC/1.1\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchiveError(ValueError):
    """Raised when an archive's contents do not match its headers or manifest."""


def build_info_record(file_id: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_id, date),
        "WARC-Date": date,
    }
    block = b"software: gamekin\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        fields | {"Content-Type": "application/warc-fields"}, block
    )


def build_page_record(page: Mapping, duplicate_index: int, date: str) -> bytes:
    """Build a response record, or a revisit record if the page has an ``original``.

    ``duplicate_index`` gives duplicate rows distinct record ids.
    """
    digest = _base32(page["digest"])
    original = page["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['size']}"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], digest, duplicate_index, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, 0, date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_record(
        fields,
        http_headers.encode() + BLANK_LINE + (b"" if original else page["payload"]),
    )


def read_pages(stream: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records from a decompressed archive."""
    while version_line := stream.readline():
        if version_line != VERSION:
            raise DamagedArchiveError(f"A record starts with {version_line[:40]!r}")
        fields = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE or fields[
            "WARC-Block-Digest"
        ] != _labelled_digest(block):
            raise DamagedArchiveError(
                f"The block of {fields['WARC-Record-ID']} does not match its digest"
            )
        if fields["WARC-Type"] in ("response", "revisit"):
            yield _parse_page(fields, block)


def _parse_page(fields: Mapping[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(BLANK_LINE)
    is_response = fields["WARC-Type"] == "response"
    if is_response and fields["WARC-Payload-Digest"] != _labelled_digest(payload):
        raise DamagedArchiveError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        fields.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "record_id": fields["WARC-Record-ID"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(_fields(http_headers.split(b"\r\n")[1:])["Content-Length"])
        ),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def _serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    fields = {
        **fields,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join([VERSION, header.encode(), BLANK_LINE, block, BLANK_LINE])


def _fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps(key_parts)).urn}>"


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL to prevent header injection through spaces and line breaks."""
    return quote(url, safe=punctuation) if url else "about:blank"


def _labelled_digest(data: bytes) -> str:
    return f"sha1:{_base32(hashlib.sha1(data).digest())}"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()
