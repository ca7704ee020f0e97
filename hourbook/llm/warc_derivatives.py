"""Derive linked metadata (WAT) and plain text (WET) records from WARC responses."""

import codecs
import json
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from html import unescape
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.batches import Columns, map_chunks
from hourbook.llm.markup import (
    BREAKING_TAGS,
    parse_attributes,
    normalize_whitespace,
    tokens,
)
from hourbook.llm.warc import (
    Message,
    verify_digest,
    compute_digest,
    format_record,
    parse_content_length,
)

_COLUMNS = {
    "warc_type": "string",
    "record_id": "string",
    "refers_to": "string",
    "target_uri": "string",
    "source_digest": "string",
    "block_digest": "string",
    "problem": "string",
    "record": "binary",
}
# Maps each HTML tag to the attribute that holds its link URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_GZIP_MAGIC = b"\x1f\x8b"
# Byte order marks with their encodings, and the charsets that browsers read as Windows-1252.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_LE: "utf-16",
    codecs.BOM_BE: "utf-16",
}
_WESTERN_ENCODINGS = ("ascii", "iso8859-1")


class UnreadableError(ValueError):
    """Raised when a record or its payload cannot be parsed or decoded."""


def derive_records(
    records_df: DataFrame,
    *,
    carry: Sequence[str] = (),
    most_inflated_bytes: int = 1 << 27,
) -> DataFrame:
    """Derive ``metadata`` and ``conversion`` records from each response in the ``record`` column.

    Both include the response's ID, target URI, date and digests. The metadata record references the
    conversion record and contains all WARC and HTTP headers, digest verification results, the title
    and the links. The conversion record is produced for HTML and other text, with one text block
    per line. IDs are derived from the response and nothing depends on the current time, so task
    retries produce identical bytes.

    Each output row contains the new ``record``, its main headers, and the ``carry`` columns in a
    ``source`` struct. Non-response records are skipped, and the input is not deduplicated. No
    shuffle is required.

    Errors are reported in the ``problem`` column:

    - A null, truncated or malformed record yields one row with only a ``problem``.
    - A payload that cannot be decoded, or decompresses to more than ``most_inflated_bytes``,
      yields only the metadata record.
    - A digest mismatch is flagged, but records are still produced.
    - A truncated compressed payload is flagged, and its partial text is kept.
    """
    source_col = F.struct(*carry) if carry else F.lit(0)
    record_col = F.coalesce(F.col("record").cast("binary"), F.lit(b"")).alias("record")
    input_df = records_df.select(source_col.alias("source"), record_col)
    columns_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _COLUMNS.items()
    )
    derived_df = map_chunks(
        input_df,
        partial(_derive_chunk, most_bytes=most_inflated_bytes),
        f"{input_df.select('source').schema.toNullable().toDDL()}, {columns_ddl}",
        text="record",
        chunk_bytes=1 << 21,
    )
    return derived_df if carry else derived_df.drop("source")


def _derive_chunk(chunk: pa.RecordBatch, most_bytes: int) -> Columns:
    source_indices, rows = [], []
    for index, record in enumerate(chunk["record"].to_pylist()):
        try:
            derived_rows = list(_derive_from_record(record, most_bytes))
        except UnreadableError as error:
            derived_rows = [{"problem": str(error)}]
        rows += derived_rows
        source_indices += [index] * len(derived_rows)
    columns = {name: [row.get(name) for row in rows] for name in _COLUMNS}
    return {
        "source": chunk["source"].take(pa.array(source_indices, pa.int64())),
        **columns,
    }


def _derive_from_record(record: bytes, most_bytes: int) -> Iterator[dict]:
    warc = Message.parse(record)
    warc_headers = warc.by_name()
    content_length = parse_content_length(warc_headers)
    is_warc_record = warc.first_line.startswith("WARC/") and warc_headers.get(
        "warc-record-id"
    )
    if not is_warc_record or content_length is None:
        raise UnreadableError("not a record")
    if len(warc.body) < content_length:
        raise UnreadableError("cut short")
    if warc_headers.get("warc-type", "").lower() != "response":
        return
    block = warc.body[:content_length]
    is_http = block.startswith(b"HTTP/")
    http = Message.parse(block) if is_http else Message("", [], block)
    payload_headers = http.by_name() if is_http else warc_headers
    is_chunked = "chunked" in payload_headers.get("transfer-encoding", "").lower()
    payload = _decode_chunked_body(http.body) if is_chunked else http.body
    expected_digest = warc_headers.get("warc-payload-digest")
    digest_checks = {
        "Block-Digest-Holds": verify_digest(
            warc_headers.get("warc-block-digest"), block
        ),
        "Payload-Digest-Holds": verify_digest(expected_digest, payload)
        or verify_digest(expected_digest, http.body),
    }
    problem = "digest mismatch" if False in digest_checks.values() else None
    try:
        text, html_metadata, is_complete = _read_payload(
            payload, payload_headers, most_bytes
        )
        problem = problem or (None if is_complete else "compressed payload breaks off")
    except UnreadableError as error:
        text, html_metadata, problem = None, None, problem or str(error)
    envelope = {
        "Format": warc.first_line,
        "WARC-Headers": warc.fields,
        "HTTP-Status-Line": http.first_line,
        "HTTP-Headers": http.fields,
        "Payload-Length": len(payload),
        "Payload-Digest": expected_digest or compute_digest(payload),
        **digest_checks,
        "HTML-Metadata": html_metadata,
    }
    blocks = {
        "metadata": ("application/json", json.dumps({"Envelope": envelope}).encode())
    }
    if text is not None:
        blocks["conversion"] = (
            "text/plain; charset=utf-8",
            text.encode(errors="replace"),
        )
    for row in _build_linked_records(warc_headers, envelope["Payload-Digest"], blocks):
        yield {**row, "problem": problem}


def _build_linked_records(
    source_headers: dict[str, str],
    source_digest: str,
    blocks: dict[str, tuple[str, bytes]],
) -> Iterator[dict]:
    refers_to, uri, date = map(
        source_headers.get, ("warc-record-id", "warc-target-uri", "warc-date")
    )
    record_ids = {
        warc_type: f"<{uuid5(NAMESPACE_URL, f'{warc_type} {refers_to}').urn}>"
        for warc_type in blocks
    }
    for warc_type, (media_type, block) in blocks.items():
        digest = compute_digest(block)
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_ids[warc_type]),
            ("WARC-Date", date),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", refers_to),
            (
                "WARC-Concurrent-To",
                record_ids.get("conversion") if warc_type == "metadata" else None,
            ),
            ("WARC-Truncated", source_headers.get("warc-truncated")),
            ("WARC-Source-Block-Digest", source_headers.get("warc-block-digest")),
            ("WARC-Source-Payload-Digest", source_digest),
            ("WARC-Block-Digest", digest),
            ("Content-Type", media_type),
        ]
        yield {
            "warc_type": warc_type,
            "record_id": record_ids[warc_type],
            "refers_to": refers_to,
            "target_uri": uri,
            "source_digest": source_digest,
            "block_digest": digest,
            "record": format_record(headers, block),
        }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if the crawler already did."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_PATTERN.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        chunks.append(body[size_match.end() : offset])
    return b"".join(chunks) if len(chunks) > 1 else body


def _read_payload(
    payload: bytes, headers: dict[str, str], most_bytes: int
) -> tuple[str | None, dict | None, bool]:
    """Return ``(text, html_metadata, is_complete)``, with None for values that do not apply."""
    content_type = headers.get("content-type", "").lower()
    if content_type and not content_type.startswith(("text/", "application/xhtml")):
        return None, None, True
    payload, is_complete = _decompress_payload(
        payload, headers.get("content-encoding", "").lower(), most_bytes
    )
    if "html" in content_type or not content_type and payload.lstrip().startswith(b"<"):
        return *_parse_html(_decode_text(payload, content_type)), is_complete
    return (
        (_decode_text(payload, content_type) if content_type else None),
        None,
        is_complete,
    )


def _decompress_payload(
    payload: bytes, content_encoding: str, most_bytes: int
) -> tuple[bytes, bool]:
    """Return the decompressed payload and whether the compressed stream was complete."""
    if content_encoding in ("", "identity") or not payload:
        return payload, True
    if content_encoding in ("gzip", "x-gzip", "deflate"):
        for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
            try:
                return _inflate_members(payload, wbits, most_bytes)
            except zlib.error:
                continue
    raise UnreadableError("unreadable content encoding")


def _inflate_members(payload: bytes, wbits: int, most_bytes: int) -> tuple[bytes, bool]:
    """Decompress a stream and any concatenated gzip members."""
    decompressed = bytearray()
    while True:
        decompressor = zlib.decompressobj(wbits)
        decompressed += decompressor.decompress(
            payload, most_bytes + 1 - len(decompressed)
        )
        if len(decompressed) > most_bytes:
            raise UnreadableError("inflates beyond the limit")
        if not (payload := decompressor.unused_data).startswith(_GZIP_MAGIC):
            return bytes(decompressed), decompressor.eof


def _decode_text(payload: bytes, content_type: str) -> str:
    """Decode text using the BOM, header charset, in-page charset or UTF-8, in that order."""
    for bom, encoding in _BOM_ENCODINGS.items():
        if payload.startswith(bom):
            return payload.decode(encoding, "replace")
    for charset_match in _CHARSET_PATTERN.finditer(
        b"%b %b" % (content_type.encode(), payload[:1024])
    ):
        try:
            encoding = codecs.lookup(charset_match[1].decode()).name
            return payload.decode(
                "cp1252" if encoding in _WESTERN_ENCODINGS else encoding, "replace"
            )
        except (LookupError, UnicodeError):
            continue
    return payload.decode(errors="replace")


def _parse_html(html: str) -> tuple[str, dict]:
    lines = []
    fragments = []
    title = None
    meta_tags = []
    links = []
    for text, tag, tag_data in tokens(html):
        if text:
            fragments.append(text)
        if tag.lstrip("/") in BREAKING_TAGS:
            if fragments:
                lines.append(normalize_whitespace("".join(fragments)))
                fragments = []
        elif tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(tag_data).get(_LINK_ATTRIBUTES[tag]):
                links.append({"element": tag, "url": url})
        elif tag == "meta":
            meta_tags.append(parse_attributes(tag_data))
        elif tag == "title" and title is None:
            title = normalize_whitespace(unescape(tag_data))
    lines.append(normalize_whitespace("".join(fragments)))
    return "\n".join(filter(None, lines)), {
        "Title": title,
        "Metas": meta_tags,
        "Links": links,
    }
