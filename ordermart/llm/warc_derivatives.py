"""Derive linked metadata and plain-text conversion records from WARC responses.

Every response gives a metadata record with its HTTP status, headers, digests and title. If
its body is text, it also gives a conversion record with the plain text. Both name the response
in WARC-Refers-To and keep its target URI and date; the metadata record names the conversion.
Record ids are made from the response's id, so a repeated task makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split()
)
#: Elements whose content is no text for readers.
HIDDEN_TAGS = frozenset("script style template noscript svg".split())
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)[^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.DOTALL)
#: The end of a tag whose last attribute has a value without quotes, to which the slash belongs.
OPEN_VALUE = re.compile(r"=\s*[^\s\"'>]*/>\Z")
TITLE = re.compile(r"<title[^>]*>([^<]*)", re.IGNORECASE)
CHARSET = re.compile(r"charset=[\"']?([\w.:-]+)", re.IGNORECASE)

COLUMNS = ["record_id", "warc_type", "refers_to", "target_uri", "content_type", "block_digest", "content_length", "record"]


def is_empty_element(tag: str, name: str, xhtml: bool) -> bool:
    """Whether a start tag closes itself: any may in XHTML, but in HTML only those of foreign elements like svg."""
    return tag.endswith("/>") and (xhtml or name == "svg" and not OPEN_VALUE.search(tag))


def plain_text(page: str, xhtml: bool = False) -> str:
    """The readable text of an HTML or XHTML page: a line for each block with words, in page order."""
    parts, at = [], 0
    while found := TAG.search(page, at):
        parts.append(page[at : found.start()])
        at, name = found.end(), (found[2] or "").lower()
        if name in BLOCK_TAGS:
            parts.append("\n")
        elif name in HIDDEN_TAGS and not found[1] and not is_empty_element(found[0], name, xhtml):
            end = re.compile(f"</{name}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def digest(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers and body of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("latin-1").split("\r\n")
    return first, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines) if value], body


def whole_body(chunked: bytes) -> bytes:
    """A body that was sent in chunks; raises ValueError if a chunk's size cannot be read."""
    parts, at = [], 0
    while True:
        line, found, _ = chunked[at : at + 1024].partition(b"\r\n")
        size = int(line.partition(b";")[0], 16)
        if not found or size < 0:
            raise ValueError("no chunk size")
        if not size:
            return b"".join(parts)
        at += len(line) + 2
        parts.append(chunked[at : at + size])
        at += size + 2


def unpacked(body: bytes, headers: list[tuple[str, str]]) -> bytes | None:
    """The body without chunks and compression, or None if that cannot be undone."""
    def named(header: str) -> list[str]:
        return [x.strip().lower() for name, value in headers if name.lower() == header for x in value.split(",") if x.strip()]

    try:
        if "chunked" in named("transfer-encoding"):
            body = whole_body(body)
        for coding in reversed(named("content-encoding")):
            if coding in ("gzip", "x-gzip"):
                body = gzip.decompress(body)
            elif coding == "deflate":
                # Some servers leave out the header that the format asks for.
                body = zlib.decompress(body, zlib.MAX_WBITS if body[:1] and body[0] & 15 == 8 else -zlib.MAX_WBITS)
            elif coding != "identity":
                return None
    except (ValueError, EOFError, OSError, zlib.error):
        return None
    return body


def decoded(body: bytes, content_type: str) -> str:
    """The body's text in its declared encoding, or in UTF-8; what cannot be read becomes U+FFFD."""
    named = CHARSET.search(content_type) or CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def new_record(kind: str, source: dict[str, str], content_type: str, block: bytes) -> tuple:
    """A record of `kind` that refers to the response with headers `source`, in the order of COLUMNS."""
    refers_to, uri = source.get("WARC-Record-ID", ""), source.get("WARC-Target-URI")
    record_id = record_name(kind, refers_to)
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": refers_to,
        "WARC-Target-URI": uri,
        "WARC-Date": source.get("WARC-Date"),
        "WARC-Block-Digest": digest(block),
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    record = f"WARC/1.0\r\n{head}\r\n".encode() + block + b"\r\n\r\n"
    return record_id, kind, refers_to, uri, content_type, headers["WARC-Block-Digest"], len(block), record


def record_name(kind: str, refers_to: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {refers_to}')}>"


def derive(source: dict[str, str], block: bytes) -> Iterator[tuple]:
    """The records derived from one response, given its WARC headers and its HTTP message; none for other records."""
    if source.get("WARC-Type", "response") != "response":
        return
    status, headers, body = split_message(block)
    content_type = next((value for name, value in headers if name.lower() == "content-type"), "")
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in headers)]
    fields += [(f"source-{name[5:].lower()}", source[name]) for name in ("WARC-Block-Digest", "WARC-Payload-Digest") if source.get(name)]
    if not source.get("WARC-Payload-Digest"):
        fields.append(("source-payload-digest", digest(body)))
    text, body = None, unpacked(body, headers)
    if body is None:
        content_type = ""
    if content_type.lower().startswith(("text/html", "application/xhtml")):
        page = decoded(body, content_type)
        title = TITLE.search(page)
        fields.append(("title", " ".join(html.unescape(title[1]).split()) if title else ""))
        text = plain_text(page, content_type.lower().startswith("application/xhtml"))
    elif content_type.lower().startswith("text/"):
        text = decoded(body, content_type)
    if text is not None:
        fields.append(("conversion", record_name("conversion", source.get("WARC-Record-ID", ""))))
    yield new_record("metadata", source, "application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields).encode())
    if text is not None:
        yield new_record("conversion", source, "text/plain; charset=utf-8", text.encode())


def derived_records(responses: DataFrame, *, key_column: str, headers_column: str = "headers", block_column: str = "block") -> DataFrame:
    """The metadata and conversion records of all responses, each with the response's key.

    `headers` maps WARC header names to values and `block` holds the HTTP message. `record` is
    the whole new record, ready to be written one after another to a WARC file. Bodies that are no
    text or are packed in an unknown way, and null blocks, give a metadata record alone; records that are no
    responses give none. Digests are those of the body as received. Repeated responses give their records
    again; an empty table gives none. Other columns are not read.
    """
    types = [StringType()] * 6 + [LongType(), BinaryType()]
    fields = [StructField(name, kind) for name, kind in zip(COLUMNS, types, strict=True)]
    schema = StructType([StructField(key_column, responses.schema[key_column].dataType), *fields])
    arrow_types = [pa.string()] * 6 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                made = [
                    (at, *record)
                    for at, (headers, block) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True))
                    for record in derive(dict(headers or ()), block or b"")
                ]
                if not made:
                    continue
                at, *columns = zip(*made, strict=True)
                arrays = [pa.array(values, kind) for values, kind in zip(columns, arrow_types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(at)), *arrays], names=schema.names)

    return responses.select(key_column, headers_column, block_column).mapInArrow(run, schema)
