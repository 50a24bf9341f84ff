"""Serialization and parsing of individual WARC 1.1 records (ISO 28500)."""

import hashlib
import uuid
import zlib
from urllib.parse import quote

from cohortlens.llm.zip_directory import ArchiveError

RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, record_id string, captured_at string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DEFAULT_URL = "about:blank"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b", 31


def target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header, defaulting to `about:blank` if it is missing."""
    return quote(url, safe=_URL_SAFE_CHARS) if url else _DEFAULT_URL


def format_record(page: dict, captured_at: str) -> bytes:
    """Serialize a page as a WARC record in its own gzip member. Revisits keep the HTTP headers but omit the payload."""
    original_id = page["refers_to"]
    digest = page["payload_digest"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] if original_id is None else b""
    )
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": captured_at,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_id is not None:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["WARC-Refers-To-Page-ID"] = original_id
    return zlib.compress(
        _format_headers("WARC/1.1", fields) + block + _BLANK_LINE,
        level=1,
        wbits=_GZIP_FORMAT,
    )


def parse_record(data: bytes) -> dict:
    """Parse an uncompressed or gzipped WARC record into a dict matching `RECORD_SCHEMA`.

    Size and SHA-256 are computed from the payload. Revisit records have no payload, so both come from the headers.
    """
    try:
        raw = (
            zlib.decompress(data, _GZIP_FORMAT)
            if data.startswith(_GZIP_MAGIC)
            else data
        )
    except zlib.error as error:
        raise ArchiveError(f"a record can't be decompressed: {error}") from error
    fields, body = _split_headers(raw)
    length = _number(fields.get("content-length"))
    if not raw.startswith(b"WARC/") or length is None or len(body) < length:
        raise ArchiveError(
            "the index points at something that is not a whole WARC record"
        )
    block = body[:length]
    http_headers, payload = (
        _split_headers(block)
        if fields.get("content-type", "").startswith("application/http")
        else ({}, block)
    )
    if fields.get("warc-type") == "revisit":
        algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        payload = None
        size = _number(http_headers.get("content-length"))
        digest = declared_digest if algorithm == "sha256" else None
    else:
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    url = fields.get("warc-target-uri")
    return {
        "page_id": _number(fields.get("warc-page-id")),
        "url": None if url == _DEFAULT_URL else url,
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "captured_at": fields.get("warc-date"),
        "refers_to": _number(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _number(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
