"""Parse, format, read and write WARC (Web ARChive, ISO 28500) records."""

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.batches import Batches, Columns, map_partitions

RECORD_END = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r?\n[ \t]+")


class Message(NamedTuple):
    """A WARC or HTTP message: a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        header_bytes, body, *_ = *_BLANK_LINE_PATTERN.split(data, maxsplit=1), b""
        try:
            header_text = header_bytes.decode()
        except UnicodeDecodeError:
            header_text = header_bytes.decode("latin-1")
        first_line, *lines = _HEADER_FOLD_PATTERN.sub(" ", header_text).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(first_line.strip(), fields, body)

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_content_length(headers: dict[str, str]) -> int | None:
    """A record's Content-Length, if it is a number."""
    value = headers.get("content-length", "")
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 20 else None
    )


def format_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty headers and adding Content-Length."""
    header_text = "".join(f"{name}: {value}\r\n" for name, value in headers if value)
    return (
        f"WARC/1.1\r\n{header_text}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + RECORD_END
    )


def compute_digest(data: bytes) -> str:
    """Return the base32-encoded SHA-1 digest conventionally used in WARC files."""
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def verify_digest(expected: str | None, data: bytes) -> bool | None:
    """Check data against a hex or base32 digest. Return None if it names no supported algorithm."""
    algorithm, _, value = (expected or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == _encode_base32(actual)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of source ``file`` and binary ``record``.

    Files are streamed and split on record boundaries, so no file is loaded fully into memory and
    uncompressed files can span tasks. A record containing a nested archive is reassembled using
    its Content-Length. If an input split ends inside it, its fragments appear as truncated records.
    """
    fragments_df = spark.read.text(
        path, lineSep=(RECORD_END + _WARC_MAGIC).decode()
    ).select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary"))
    return map_partitions(
        fragments_df, _reassemble_records, "file string, record binary"
    )


def write_warc(records_df: DataFrame, path: str, *, compress: bool = True) -> None:
    """Write each non-null ``record`` to a new directory, with one WARC file per partition."""
    trimmed_df = records_df.filter("record IS NOT NULL").selectExpr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    trimmed_df.write.text(path, "gzip" if compress else "none", RECORD_END.decode())


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=").lower()


def _reassemble_records(batches: Batches) -> Iterator[Columns]:
    files, records, remaining_bytes = [], [], 0
    for batch in batches:
        for file, fragment in zip(
            batch["file"].to_pylist(), batch["value"].to_pylist()
        ):
            if remaining_bytes > 0 and file == files[-1]:
                records[-1] += _WARC_MAGIC + fragment + RECORD_END
                remaining_bytes -= len(RECORD_END + _WARC_MAGIC + fragment)
            else:
                message = Message.parse(fragment + RECORD_END)
                files.append(file)
                records.append(
                    _WARC_MAGIC + fragment.removeprefix(_WARC_MAGIC) + RECORD_END
                )
                content_length = parse_content_length(message.by_name()) or 0
                remaining_bytes = content_length + len(RECORD_END) - len(message.body)
            # The last record in a file already has a terminator, so drop the duplicate.
            if remaining_bytes == -len(RECORD_END):
                records[-1] = records[-1].removesuffix(RECORD_END)
        num_complete = len(records) - (remaining_bytes > 0)
        yield {"file": files[:num_complete], "record": records[:num_complete]}
        files = files[num_complete:]
        records = records[num_complete:]
    yield {"file": files, "record": records}
