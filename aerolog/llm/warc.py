"""Metadata and plain-text records derived from the responses of web archives (WARC).

Every ``response`` record gives a ``metadata`` record, which holds the source's own
headers and the server's as JSON, and, if its content is text, a ``conversion``
record with the visible text. Both point to the response (WARC-Refers-To) and to
each other's address and date, carry the digest of the response's content in the
metadata, and a digest of their own block. Their ids follow from the response's id,
so a repeated run gives the same records.

Records of other types, null or unreadable ones and responses without an id give
nothing. A missing body gives an empty text. Repeated rows give repeated records.
``record`` holds whole records: written one after another they are a WARC file.
"""

from __future__ import annotations

import json
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from aerolog.llm.webpages import visible_text

DERIVED = "record_id string, type string, refers_to string, target_uri string, digest string, text string, record binary"
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.IGNORECASE)
# Where the head of a page, which may name its character set, ends.
BODY = re.compile(rb"<body\b", re.IGNORECASE)
# Bytes decompressed at once.
PART = 1 << 16


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(sha1(block).digest()).decode()


def fields(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and (name, value) pairs of a header block; a folded line continues its value."""
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    pairs = (line.partition(":") for line in lines)
    return first, [(name.strip(), value.strip()) for name, colon, value in pairs if colon]


def value_of(headers: list[tuple[str, str]], name: str, default: str = "") -> str:
    return next((v for n, v in headers if n.lower() == name.lower()), default)


def build_record(headers: list[tuple[str, str]], block: bytes) -> bytes:
    """A whole record; the block's length and digest are added."""
    headers = [*headers, ("WARC-Block-Digest", digest(block)), ("Content-Length", str(len(block)))]
    head = "".join(f"{n}: {v}\r\n" for n, v in headers)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def split_record(record: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """Headers and block; a record that breaks off has a shorter block."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = fields(head)[1]
    size = value_of(headers, "Content-Length")
    return headers, rest[:int(size)] if size.isdecimal() else rest.removesuffix(b"\r\n\r\n")


def unpacked(data: bytes) -> Iterator[bytes]:
    """The data in parts, decompressed if it is gzip; a broken-off file gives what it still has."""
    if data[:2] != b"\x1f\x8b":
        yield data
        return
    at, unpack = 0, zlib.decompressobj(31)
    while at < len(data):
        part = data[at:at + PART]
        try:
            yield unpack.decompress(part)
        except zlib.error:
            return
        at += len(part) - len(unpack.unused_data)
        if unpack.eof:
            unpack = zlib.decompressobj(31)


def split_file(data: bytes) -> Iterator[bytes]:
    """The records of a WARC file, compressed or not, one after another.

    Only the record being read is held decompressed.
    """
    parts, held = unpacked(data), bytearray()

    def read_to(size: int) -> bool:
        """Hold at least so much, if there is so much."""
        while len(held) < size and (part := next(parts, None)) is not None:
            held.extend(part)
        return len(held) >= size

    while True:
        while (start := held.find(b"WARC/")) < 0:
            del held[:-4]
            if not read_to(len(held) + 1):
                return
        del held[:start]
        searched = 0
        while (head := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            if not read_to(len(held) + 1):
                break
        size = value_of(fields(bytes(held[:head]))[1], "Content-Length") if head > 0 else ""
        # Without a length or an end, the record takes all that is left.
        end = head + 4 + int(size) if size.isdecimal() else None
        while end is None and read_to(len(held) + 1):
            pass
        if end is not None:
            read_to(end)
        yield bytes(held[:end]) + b"\r\n\r\n"
        del held[:end]


def body_of(headers: list[tuple[str, str]], payload: bytes) -> bytes:
    """The payload without chunks and compression; what can't be decoded stays as it is."""
    if "chunked" in value_of(headers, "Transfer-Encoding").lower():
        parts, at = [], 0
        while size := re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n").match(payload, at):
            at = size.end() + int(size[1], 16)
            parts.append(payload[size.end():at])
        payload = b"".join(parts) if parts else payload
    if value_of(headers, "Content-Encoding").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            return zlib.decompressobj(47).decompress(payload)
        except zlib.error:
            return payload
    return payload


def text_of(headers: list[tuple[str, str]], payload: bytes) -> str | None:
    """The visible text of a text response, or None for other content."""
    kind = value_of(headers, "Content-Type", "text/html").lower()
    if not kind.startswith(("text/", "application/xhtml")):
        return None
    body = body_of(headers, payload)
    named = CHARSET.search(kind.encode()) or CHARSET.search(BODY.split(body, maxsplit=1)[0])
    try:
        text = body.decode(named[1].decode() if named else "utf-8", "replace")
    except (LookupError, ValueError):
        # Unknown names, and codecs that are not for texts or reject some of them.
        text = body.decode("utf-8", "replace")
    # Some codecs give halves of characters, which no text may hold.
    text = text.encode("utf-8", "replace").decode()
    return text if kind.startswith("text/plain") else visible_text(text)


def derive(record: bytes | None) -> list[tuple]:
    """The derived records of one record, in the order of ``DERIVED``."""
    headers, block = split_record(record or b"")
    source, uri = value_of(headers, "WARC-Record-ID"), value_of(headers, "WARC-Target-URI")
    if value_of(headers, "WARC-Type").lower() != "response" or not source:
        return []
    head, _, payload = block.partition(b"\r\n\r\n")
    status, http = fields(head)
    known = value_of(headers, "WARC-Payload-Digest") or digest(payload)
    about = json.dumps({"warc-headers": headers, "http-status": status, "http-headers": http,
                        "payload-digest": known}, ensure_ascii=False)
    made = [("metadata", "application/json", about, None)]
    if (text := text_of(http, payload)) is not None:
        made.append(("conversion", "text/plain; charset=utf-8", text, text))
    out = []
    for kind, content, body, plain in made:
        own = f"<{uuid5(NAMESPACE_URL, f'{source} {kind}').urn}>"
        whole = build_record([
            ("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", source),
            ("WARC-Target-URI", uri), ("WARC-Date", value_of(headers, "WARC-Date")),
            ("Content-Type", content)], body.encode("utf-8", "replace"))
        out.append((own, kind, source, uri, known, plain, whole))
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records (record) of the WARC files under a path; each file is read by one task."""
    def records(batches):
        for b in batches:
            for data in b.column(0).to_pylist():
                for record in split_file(data):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["record"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        records, "record binary")


def derived_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses in ``records`` (record binary)."""
    kinds = [pa.string()] * 6 + [pa.binary()]
    names = [c.split()[0] for c in DERIVED.split(", ")]

    def run(batches):
        for b in batches:
            rows = [r for record in b.column(0).to_pylist() for r in derive(record)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind)
                                              for i, kind in enumerate(kinds)], names)

    return records.select("record").mapInArrow(run, DERIVED)
