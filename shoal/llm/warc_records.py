"""Read and write WARC 1.1 response and revisit records (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import string
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from shoal.errors import DataError

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLANK_LINE = b"\r\n\r\n"
READ_BYTES = 16 << 10

_GZIP_WBITS = 31


def serialize_record(capture: Mapping[str, object], compression_level: int) -> bytes:
    """Serialize a capture as a gzip-compressed WARC record.

    A capture whose `payload` is None becomes a revisit record, which keeps the HTTP headers of the full response.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += (
        b"Content-Length: %d" % capture["payload_bytes"]
        + BLANK_LINE
        + (capture["payload"] or b"")
    )
    headers = {
        "WARC-Type": "revisit" if capture["payload"] is None else "response",
        "WARC-Record-ID": _record_id(
            capture["page_id"], capture["url"], capture["date"], capture["digest"]
        ),
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Date": capture["date"],
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(capture["digest"])).decode(),
        "Page-ID": capture["page_id"],
    }
    if capture["payload"] is None:
        page_id = capture["original_id"]
        url = capture["original_url"]
        date = capture["original_date"]
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page_id, url, date, capture["digest"]),
            "WARC-Refers-To-Target-URI": _encode_target_uri(url),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page_id,
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE,
        compression_level,
        _GZIP_WBITS,
    )


def read_records(archive: BinaryIO) -> Iterator[dict[str, object]]:
    """Yield response and revisit records from a stream of gzip members, skipping other record types."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or archive.read(READ_BYTES)):
                raise DataError(f"The archive ends within the record at byte {offset}")
            chunks.append(decompressor.decompress(buffer))
            length = length + len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        if capture := _parse_record(b"".join(chunks)):
            yield {**capture, "offset": offset, "length": length}
        offset += length


def _parse_record(record: bytes) -> dict[str, object] | None:
    headers, body = _split_headers_and_body(record)
    if not record.startswith(b"WARC/") or len(body) != int(
        headers["content-length"]
    ) + len(BLANK_LINE):
        raise DataError("A gzip member does not hold exactly one WARC record")
    if headers["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_headers_and_body(body[: -len(BLANK_LINE)])
    digest_header = headers.get("warc-payload-digest")
    digest = (
        digest_header and base64.b32decode(digest_header.removeprefix("sha1:")).hex()
    )
    if headers["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
    elif (actual_digest := hashlib.sha1(payload).hexdigest()) == (
        digest or actual_digest
    ):
        digest, size = actual_digest, len(payload)
    else:
        raise DataError(
            f"The payload of {headers['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": _parse_optional_int(headers.get("page-id")),
        "url": headers["warc-target-uri"],
        "date": headers["warc-date"],
        "record_type": headers["warc-type"],
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": _parse_optional_int(headers.get("refers-to-page-id")),
        "payload": payload,
    }


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return a message's headers, keyed by lowercase name, and its body. The start line is skipped."""
    header_bytes, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)


def _encode_target_uri(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in a URL to prevent header injection."""
    return quote(url, string.punctuation) or "about:blank"


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic ID from the capture, so a revisit can reference a record written by another task."""
    return f"<urn:sha1:{hashlib.sha1(repr(key_parts).encode()).hexdigest()}>"
