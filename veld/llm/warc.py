"""Metadata and plain-text records derived from the responses of web archives.

A record is a row of ``headers`` (name to value, in the order of the file) and
``content``.  Each response gives a metadata record, with what its HTTP and HTML
headers say, and, if it is a text or HTML page, a conversion record with its
plain text.  Both name the response they refer to and keep its address, date
and payload digest.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, MapType, StringType, StructField, StructType

from veld.llm.html_tree import parse

FORMAT = "WARC/1."  # a record starts with it and 0 or 1, the versions that can be read
VERSION = f"{FORMAT}0\r\n"  # that is written
RECORD_END = "\r\n\r\n"
RECORD = StructType([StructField("headers", MapType(StringType(), StringType())), StructField("content", BinaryType())])

#: Response headers that derived records repeat as they are.
KEPT = ("WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest", "WARC-IP-Address", "WARC-Warcinfo-ID")
_NAMESPACE = uuid.UUID("3f0d3f5e-6f1b-5d0e-9a77-0f6a4c1f6c11")
_CHUNK = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)
_TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.I | re.S)
_LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


def _line(markup: str) -> str:
    """Text of a piece of markup without tags, on one line."""
    return " ".join(html.unescape(markup).split())


def digest(content: bytes) -> str:
    """SHA-1 of ``content`` in the notation of web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _fields(lines: str) -> list[tuple[str, str]]:
    """Header lines as pairs; a line that starts with white space continues the one before."""
    pairs = (line.partition(":") for line in re.sub(r"\r?\n[ \t]+", " ", lines).splitlines() if ":" in line)
    return [(name.strip(), value.strip()) for name, _, value in pairs]


def _body(content: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, lower-case headers and body of an HTTP response."""
    head, _, body = content.partition(b"\r\n\r\n")
    status, _, lines = head.decode("latin-1").partition("\r\n")
    return status, {name.lower(): value for name, value in _fields(lines)}, body


def _joined(body: bytes) -> bytes:
    """A body sent in chunks as one; a body that was stored without its chunk sizes stays as it is."""
    parts, at = [], 0
    while chunk := _CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        parts.append(body[chunk.end():at])
        if at == chunk.end():
            break
        at += 2
    return b"".join(parts) if parts else body


def _plain(body: bytes, http: dict[str, str]) -> bytes:
    """A body without its transfer and content encoding.

    What comes before a damaged place is kept.  A body that was stored
    decoded, or has an encoding other than gzip or deflate, stays as it is.
    """
    if "chunked" in http.get("transfer-encoding", "").lower():
        body = _joined(body)
    if re.search("gzip|deflate", http.get("content-encoding", ""), re.I):
        for form in (47, -15):  # with a gzip or zlib header, or without any
            stream, found = zlib.decompressobj(form), []
            try:
                for at in range(0, len(body), 65536):
                    found.append(stream.decompress(body[at:at + 65536]))
            except zlib.error:
                pass
            if any(found):
                return b"".join(found)
    return body


def _decoded(body: bytes, content_type: str) -> tuple[str, str]:
    """Text of a body and its charset, as declared by the server, then by the page, else UTF-8."""
    found = _CHARSET.search(content_type) or _CHARSET.search(body[:2048].decode("latin-1"))
    for charset in (found[1] if found else "utf-8", "utf-8"):
        try:
            return body.decode(charset, "replace"), charset.lower()
        except LookupError:
            continue
    raise AssertionError("utf-8 is always known")


def _derived(source: dict[str, str], kind: str, content_type: str, content: bytes) -> tuple[list[tuple[str, str]], bytes]:
    """A record of ``kind`` about ``source``; its id follows from the source's, so a rerun gives the same one."""
    origin = source.get("WARC-Record-ID", "")
    headers = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'{kind} {origin} {source}')}>"),
               ("WARC-Refers-To", origin), *((name, source[name]) for name in KEPT if source.get(name)),
               ("Content-Type", content_type), ("WARC-Block-Digest", digest(content)), ("Content-Length", str(len(content)))]
    return headers, content


def derive(headers: dict[str, str], content: bytes) -> list[tuple[list[tuple[str, str]], bytes]]:
    """The metadata record of a response and, for text, its conversion record."""
    status, http, body = _body(content)
    content_type = http.get("content-type", "")
    headers = {"WARC-Payload-Digest": digest(body), **{k: v for k, v in headers.items() if v is not None}}
    body = _plain(body, http)
    fields = [("http-status", status), *((f"http-{name}", value) for name, value in http.items())]
    records = []
    if re.match(r"text/|application/xhtml|$", content_type, re.I):
        text, charset = _decoded(body, content_type)
        fields.append(("charset", charset))
        if not re.match(r"text/plain", content_type, re.I):
            title = _TITLE.search(text)
            fields += [("title", _line(title[1]))] if title else []
            fields += [("outlink", _line(m[1] or m[2] or m[3] or "")) for m in _LINK.finditer(text)]
            text = "\n".join(block for _, block in parse(text, whole=True)[1])
        records.append(_derived(headers, "conversion", "text/plain", text.encode("utf-8", "replace")))
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return [_derived(headers, "metadata", "application/warc-fields", lines.encode("utf-8", "replace")), *records]


def derive_records(records: DataFrame) -> DataFrame:
    """Metadata and conversion records of all responses in ``records`` (``headers``, ``content``).

    Records of other types give none.  A response without content has an empty
    text.  Rows repeated whole give the same records again.
    """
    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [record for headers, content in zip(batch.column("headers"), batch.column("content"))
                    for record in derive(dict(headers.as_py() or {}), content.as_py() or b"")]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.map_(pa.string(), pa.string())), pa.array([r[1] for r in rows], pa.binary())],
                names=["headers", "content"])

    return records.where("headers['WARC-Type'] = 'response'").select("headers", "content").mapInArrow(derived, RECORD)


def write_records(records: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``records`` as WARC files, one per partition; ``compression`` may be ``gzip``.

    The text writer puts its line separator after each row, and here that is
    what ends a record.
    """
    lines = F.array_join(F.transform(F.map_entries("headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n")
    head = F.concat(F.lit(VERSION), lines, F.lit("\r\n\r\n"))
    record = F.concat(head.cast("binary"), F.coalesce("content", F.lit(b"")))
    (records.select(record.cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", compression).text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files at ``path``, plain or gzipped, with all their headers.

    Files of version 1.0 and 1.1 can be read; one that starts with another version
    fails.  Files are split at the end of a record and the version of the next, so
    plain files are read in parallel.  A content that holds this very sequence, as
    an archive within an archive does, ends there.
    """
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers, contents = [], []
            for record in batch.column("record").to_pylist():
                version, _, rest = record.removeprefix(FORMAT.encode()).partition(b"\r\n")
                if version not in (b"0", b"1"):
                    if record.startswith(b"WARC/"):
                        raise ValueError(f"only versions 1.0 and 1.1 can be read, not {record[:10]!r}")
                    continue  # the rest of a content that names the format
                head, _, content = rest.partition(b"\r\n\r\n")
                headers.append(fields := list(dict(_fields(head.decode("utf-8", "replace"))).items()))
                length = dict(fields).get("Content-Length", "")
                contents.append(content[:int(length)] if length.isdigit() else content)
            yield pa.RecordBatch.from_arrays([pa.array(headers, pa.map_(pa.string(), pa.string())), pa.array(contents, pa.binary())],
                                             names=["headers", "content"])

    lines = spark.read.option("lineSep", RECORD_END + FORMAT).text(path)
    return lines.select(F.col("value").cast("binary").alias("record")).mapInArrow(parsed, RECORD)


def described(records: DataFrame) -> DataFrame:
    """The main headers of ``records`` as columns, with their content as text."""
    names = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "refers_to": "WARC-Refers-To",
             "target_uri": "WARC-Target-URI", "date": "WARC-Date", "content_type": "Content-Type",
             "payload_digest": "WARC-Payload-Digest", "block_digest": "WARC-Block-Digest"}
    return records.select(*(F.col("headers")[header].alias(name) for name, header in names.items()),
                          F.col("content").cast("string").alias("text"))
