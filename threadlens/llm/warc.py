"""Derived WARC records: metadata and plain text of archived responses.

Each response record yields a metadata record (its status, HTTP headers, title and
links as JSON) and a conversion record (its text). Both carry the response's id in
WARC-Refers-To, with its URI, date and payload digest, so that either leads back to
the archived bytes and, through them, to the other.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from threadlens.llm.pages import page_lines

_CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)

RECORD_COLUMNS = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
                  "refers_to_digest string, content_type string, content_length bigint, block_digest string, "
                  "block string")


def digest(data: bytes) -> str:
    """SHA-1 in the form that WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derived_id(record_id: str, kind: str) -> str:
    """The id of a derived record: always the same for the same source record."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}#{kind}')}>"


def parse_response(block: bytes) -> tuple[int | None, list[list[str]], bytes]:
    """Status, header fields in order and payload of an HTTP response.

    Chunks are joined where the bytes allow it; a compressed payload stays compressed. A
    block without a status line is all payload.
    """
    head, gap, payload = block.partition(b"\r\n\r\n")
    first, *fields = head.split(b"\r\n")
    status = re.match(rb"HTTP/\S+\s+(\d{3})", first)
    if not (gap and status):
        return None, [], block
    headers = [[part.strip().decode("latin-1") for part in field.split(b":", 1)] for field in fields if b":" in field]
    if "chunked" in _named(headers).get("transfer-encoding", ""):
        payload = _unchunked(payload)
    return int(status[1]), headers, payload


def _named(headers: list[list[str]]) -> dict[str, str]:
    return {name.lower(): value.lower() for name, value in headers}


def _uncompressed(payload: bytes, headers: list[list[str]]) -> bytes:
    """A payload with gzip or deflate undone where the bytes allow it."""
    encoding = _named(headers).get("content-encoding", "")
    try:
        if "gzip" in encoding:
            return gzip.decompress(payload)
        if "deflate" in encoding:
            return zlib.decompress(payload)
    except (OSError, EOFError, zlib.error):
        pass
    return payload


def _unchunked(data: bytes) -> bytes:
    parts, rest = [], data
    while rest:
        size, _, rest = rest.partition(b"\r\n")
        try:
            length = int(size.split(b";")[0], 16)
        except ValueError:
            return data
        if not length:
            break
        parts.append(rest[:length])
        rest = rest[length + 2:]
    return b"".join(parts)


def _decoded(payload: bytes, headers: list[list[str]]) -> str:
    declared = " ".join(v for n, v in headers if n.lower() == "content-type").encode() + b" " + payload[:1024]
    charset = _CHARSET.search(declared)
    try:
        return payload.decode(charset[1].decode() if charset else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derive(record_id: str, uri: str | None, block: bytes | None) -> tuple[str, str, str]:
    """Digest of the payload as archived, metadata block and text block of a response."""
    status, headers, payload = parse_response(block or b"")
    page = _decoded(_uncompressed(payload, headers), headers)
    title = _TITLE.search(page)
    links = [urljoin_safe(uri or "", unescape("".join(found))) for found in _LINK.findall(page)]
    metadata = {"refers-to": record_id, "conversion": derived_id(record_id, "conversion"), "status": status,
                "headers": headers, "title": " ".join(unescape(title[1]).split()) if title else None, "links": links}
    return digest(payload), json.dumps(metadata, ensure_ascii=False), "\n".join(line for line, _ in page_lines(page))


def urljoin_safe(base: str, link: str) -> str:
    """``link`` made absolute, or as it stands if it cannot be."""
    try:
        return urljoin(base, link)
    except ValueError:
        return link


def derive_records(responses: DataFrame, id_col: str | None = None) -> DataFrame:
    """Two records, metadata and conversion, for each row of ``responses``.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` and ``block`` (the HTTP
    response as binary). Where it also has a ``payload_digest``, the records refer to that one;
    a missing one is computed. ``id_col`` names a column to carry along. A null or empty block
    gives records with an empty text; a null ``record_id`` is taken as an empty one.
    Repeated rows give repeated records with equal ids. Other columns are ignored.
    """
    carried = [id_col] if id_col else []
    known = F.col("payload_digest") if "payload_digest" in responses.columns else F.lit(None)
    columns = ["record_id", "target_uri", "warc_date", "block", known.cast("string").alias("payload_digest")]
    own = [to_arrow_type(responses.schema[c].dataType) for c in carried]
    names = [*carried, *(c.split()[0] for c in RECORD_COLUMNS.split(", "))]

    def derived(batches):
        for batch in batches:
            for part in (batch.slice(at, 256) for at in range(0, batch.num_rows, 256)):
                rows = []
                for *keep, record, uri, date, block, archived in zip(*(c.to_pylist() for c in part.columns)):
                    record = record or ""
                    source, *blocks = derive(record, uri, block)
                    for kind, content, body in zip(("metadata", "conversion"), ("application/json", "text/plain"), blocks):
                        data = body.encode("utf-8", "replace")
                        rows.append((*keep, derived_id(record, kind), kind, record, uri, date, archived or source, content,
                                     len(data), digest(data), data.decode()))
                types = own + [pa.string()] * 7 + [pa.int64()] + [pa.string()] * 2
                yield pa.record_batch([pa.array(values, t) for values, t in zip(zip(*rows), types)], names)

    schema = ", ".join([f"`{c}` {responses.schema[c].dataType.simpleString()}" for c in carried] + [RECORD_COLUMNS])
    return responses.select(*carried, *columns).mapInArrow(derived, schema)


def write_archive(records: DataFrame, path: str) -> None:
    """Write derived records as WARC files, one for each partition, with every record compressed by itself.

    A reader can so begin at any record.
    """
    def header(name: str, column: str):
        return F.when(F.col(column).isNotNull(), F.concat(F.lit(f"{name}: "), F.col(column).cast("string"), F.lit("\r\n")))

    fields = [("WARC-Type", "warc_type"), ("WARC-Record-ID", "record_id"), ("WARC-Date", "warc_date"),
              ("WARC-Target-URI", "target_uri"), ("WARC-Refers-To", "refers_to"),
              ("WARC-Refers-To-Target-URI", "target_uri"), ("WARC-Refers-To-Date", "warc_date"),
              ("WARC-Refers-To-Payload-Digest", "refers_to_digest"), ("WARC-Block-Digest", "block_digest"),
              ("Content-Type", "content_type"), ("Content-Length", "content_length")]
    record = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(header(*f), F.lit("")) for f in fields], F.lit("\r\n"), "block", F.lit("\r\n\r\n"))

    @F.arrow_udf("binary")
    def compressed(texts: pa.Array) -> pa.Array:
        """Each record without its last byte, a zero, which the file writer adds."""
        def member(data: bytes) -> bytes:
            packed = gzip.compress(data, mtime=0)  # ends with the length, whose last byte is 0 up to 16 MB
            return (packed if not packed[-1] else packed + gzip.compress(b"", mtime=0))[:-1]

        return pa.array(map(member, texts.cast(pa.binary()).to_pylist()), pa.binary())

    (records.select(compressed(record).cast("string").alias("value")).write.option("lineSep", "\0").text(path))
