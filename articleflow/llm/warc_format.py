"""Serialize and parse WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa

RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, page_id BIGINT, url STRING, captured_at STRING,"
    " declared_digest STRING, refers_to STRING, payload BINARY"
)
# WARC and gzip format constants.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP_MAGIC, GZIP_WINDOW = b"\x1f\x8b", 31
# Placeholder for pages without a URL, since a record requires a target URI.
NO_URL = "urn:x-page:no-url"


def _record_id(page_id: int, captured_at: datetime) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {captured_at}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return (
        re.sub(r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), url)
        if url
        else NO_URL
    )


def build_gzipped_record(page: dict, captured_at: datetime) -> bytes:
    """Serialize a page as a WARC record in a standalone gzip member, allowing random access by offset.

    ``page`` has ``page_id``, ``url``, ``payload`` and its ``digest``. If ``original`` is another page's id, the
    result is a revisit record that refers to that page and omits the payload.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    block %= len(page["payload"])
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], captured_at),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-Id": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original"] is None:
        block += page["payload"]
    else:
        original_id = _record_id(page["original"], captured_at)
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    record = b"WARC/1.1\r\n%sContent-Length: %d\r\n\r\n%s\r\n\r\n" % (
        header_text.encode(),
        len(block),
        block,
    )
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=GZIP_WINDOW)
    return compressor.compress(record) + compressor.flush()


def format_index_line(
    page: dict, captured_at: datetime, filename: str, offset: int, length: int
) -> bytes:
    """Format a CDXJ line, keyed by the URL with its host reversed so that sorting groups lines by site."""
    url = _encode_target_uri(page["url"])
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    mime = "text/html" if page["original"] is None else "warc/revisit"
    fields = {"url": url, "mime": mime, "digest": page["digest"], "filename": filename}
    entry = json.dumps(fields | {"offset": offset, "length": length})
    return f"{','.join(reversed(host.split('.')))})/{path} {captured_at:%Y%m%d%H%M%S} {entry}\n".encode()


def _decompress_if_gzipped(stream: io.BufferedReader) -> io.BufferedReader:
    is_gzip = stream.peek(len(GZIP_MAGIC)).startswith(GZIP_MAGIC)
    return (
        io.BufferedReader(pa.CompressedInputStream(stream, "gzip"))
        if is_gzip
        else stream
    )


def _parse_target_uri(target: str | None) -> str | None:
    return None if target in (None, NO_URL) else target.strip("<>")


def parse_index(
    stream: io.BufferedReader,
) -> Iterator[tuple[str | None, str, int, int]]:
    """Yield ``(url, filename, offset, length)`` for each entry of a plain or gzipped CDXJ index."""
    for line in _decompress_if_gzipped(stream):
        entry = line.split(b" ", 2)[-1]
        if entry.startswith(b"{") and not line.startswith(b"!"):
            fields = json.loads(entry)
            yield _parse_target_uri(fields.get("url")), fields["filename"], int(
                fields["offset"]
            ), int(fields["length"])


def _read_headers(stream: io.BufferedReader) -> dict[str, str]:
    headers, name = {}, b""
    while line := stream.readline().rstrip(b"\r\n"):
        if line[:1].isspace() and name:
            headers[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            headers[name] = value.strip()
    return {
        name.decode("latin-1").lower(): value.strip().decode(errors="replace")
        for name, value in headers.items()
    }


def parse_records(stream: io.BufferedReader) -> Iterator[dict]:
    """Parse a plain or gzipped WARC stream into ``RECORD_SCHEMA`` rows. An HTTP message's payload is its raw body."""
    stream = _decompress_if_gzipped(stream)
    while line := stream.readline():
        if line.isspace():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        headers = _read_headers(stream)
        block = stream.read(length := int(headers["content-length"]))
        if len(block) < length:
            raise ValueError(f"The record {headers.get('warc-record-id')} is cut off")
        is_http = headers.get("content-type", "").startswith("application/http")
        payload_offset = re.search(rb"\n\r?\n|\Z", block).end() if is_http else 0
        yield {
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "page_id": int(headers["page-id"]) if "page-id" in headers else None,
            "url": _parse_target_uri(headers.get("warc-target-uri")),
            "captured_at": headers.get("warc-date"),
            "declared_digest": headers.get("warc-payload-digest"),
            "refers_to": headers.get("warc-refers-to"),
            "payload": block[payload_offset:],
        }
