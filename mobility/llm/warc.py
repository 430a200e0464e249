"""Derives metadata and plain-text records from archived web responses.

Every response gives two new records of the WARC format: a conversion, with the page's
plain text, and a metadata record, with what its headers and markup say about it. Both refer
to the response by its id, keep its address and date, and hold digests of their source and of
themselves, so each can be traced and checked alone.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

FIELDS = ("record_id", "warc_type", "refers_to", "target_uri", "date", "content_type", "source_digest", "block_digest", "source_headers", "block")
KINDS = "record_id string, warc_type string, refers_to string, target_uri string, date string, content_type string, source_digest string, block_digest string, source_headers map<string,string>, block string"
_UNSEEN = re.compile(r"<!--.*?-->|<(script|style|head|template|noscript)\b.*?</\1\s*>", re.S | re.I)
_BREAKS = re.compile(r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|nav|footer|header|main|aside|blockquote|pre|title|hr|dd|dt)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title[^>]*>(.*?)</title\s*>", re.S | re.I)
_LANGUAGE = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([\w-]+)""", re.I)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[^\r\n]*\r\n")
_CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def plain_text(markup: str) -> str:
    """The visible text of a page, one block element per line, without empty lines."""
    text = _TAG.sub("", _BREAKS.sub("\n", _UNSEEN.sub(" ", markup)))
    lines = (" ".join(x.split()) for x in html.unescape(text).split("\n"))
    return "\n".join(x for x in lines if x)


def split_response(block: bytes) -> tuple[str, dict[str, str], bytes]:
    """(status line, headers in lower case, payload) of an HTTP response; a block without a status line is all payload.

    The values of a repeated header stand in one entry, with line feeds between.
    """
    if not block.startswith(b"HTTP/"):
        return "", {}, block
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, list[str]] = {}
    for name, _, value in (x.partition(":") for x in lines if ":" in x):
        headers.setdefault(name.strip().lower(), []).append(value.strip())
    return status, {name: "\n".join(values) for name, values in headers.items()}, payload


def plain_payload(payload: bytes, headers: dict[str, str]) -> bytes:
    """The payload without chunks and without gzip or deflate compression; what can't be read so stays as it is."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _joined_chunks(payload)
    if re.search("gzip|deflate", headers.get("content-encoding", "").lower()):
        for window in (47, -15):  # with a gzip or zlib header, and without any
            try:
                return zlib.decompressobj(window).decompress(payload)
            except zlib.error:
                continue
    return payload


def _joined_chunks(payload: bytes) -> bytes:
    parts, at = [], 0
    while size := _CHUNK.match(payload, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(payload[size.end() : size.end() + n])
        at = size.end() + n + 2
    return b"".join(parts) if parts and at >= len(payload) else payload


def _decoded(payload: bytes, headers: dict[str, str]) -> str:
    named = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived_id(source: str | None, kind: str) -> str:
    """The same id whenever the same record is derived again, as after a lost task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source}')}>"


def derive(record_id: str | None, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The conversion and the metadata record of one response, as rows of ``FIELDS``."""
    status, headers, payload = split_response(block or b"")
    page = _decoded(plain_payload(payload, headers), headers)
    source = digest(payload)
    title, language = _TITLE.search(page), _LANGUAGE.search(page)
    about = {
        "status": status,
        "title": " ".join(html.unescape(_TAG.sub("", title[1])).split()) if title else "",
        "language": language[1] if language else "",
        "outlinks": list(dict.fromkeys(html.unescape(x) for x in _LINK.findall(page))),
        "conversion": derived_id(record_id, "conversion"),
        "source_headers": headers,
        "source_digest": source,
    }
    blocks = (("conversion", "text/plain; charset=utf-8", plain_text(page)), ("metadata", "application/json", json.dumps(about, ensure_ascii=False)))
    return [(derived_id(record_id, kind), kind, record_id, uri, date, mime, source, digest(text.encode()), list(headers.items()), text) for kind, mime, text in blocks]


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records for each response of (record_id, target_uri, date, block), where block is the HTTP response.

    The new records' refers_to is the response's record_id; source_digest is the digest of its payload, and
    source_headers are its HTTP headers. A null or empty block gives an empty text. Repeated rows give repeated
    records with the same ids. Other columns are ignored.
    """
    arrow = [pa.string()] * 8 + [pa.map_(pa.string(), pa.string()), pa.string()]

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 500):
                part = batch.slice(a, 500)
                rows = [x for row in zip(*(c.to_pylist() for c in part.columns)) for x in derive(*row)]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), arrow)], names=FIELDS)

    return responses.selectExpr("record_id", "target_uri", "date", "cast(block as binary) as block").mapInArrow(derived, KINDS)


def record_text(row) -> str:
    """One derived record as it stands in a WARC file."""
    size = len(row["block"].encode())
    named = (
        ("WARC-Type", row["warc_type"]),
        ("WARC-Record-ID", row["record_id"]),
        ("WARC-Refers-To", row["refers_to"]),
        ("WARC-Target-URI", row["target_uri"]),
        ("WARC-Date", row["date"]),
        ("WARC-Block-Digest", row["block_digest"]),
        ("Content-Type", row["content_type"]),
        ("Content-Length", size),
    )
    return "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named if v is not None) + f"\r\n{row['block']}\r\n\r\n"
