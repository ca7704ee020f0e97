"""WARC tests using synthetic records, some of which are deliberately corrupted."""

import base64
import gzip
import hashlib
import json

import pytest

from hourbook.llm.warc import read_warc, write_warc
from hourbook.llm.warc_derivatives import derive_records
from tests.support import collect_sorted_column, session_settings

SAMPLE_HTML = """<html><head><title>Caf&eacute; <news></title><meta name=author content="Ann"></head>
<body><h1>Größe</h1><script>hidden()</script><p>See <a href='/more?a=1&amp;b=2'>more</a>.<p>End"""
EXPECTED_TEXT = "Größe\nSee more.\nEnd"


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(payload, *http_headers, kind="response", digest=None):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + payload
    header_lines = [
        "WARC/1.0",
        f"warc-type: {kind}",
        f"WARC-Record-ID: <urn:test:{len(block)}>",
        "WARC-Date: 2024-05-01T10:00:00Z",
        "WARC-Target-URI: https://site.example/é",
        f"WARC-Payload-Digest: {digest or sha1(payload)}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "X-Note: folded\r\n over two lines",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def make_records_df(spark, records):
    return spark.createDataFrame(
        list(enumerate(records)), "problem int, record binary"
    ).coalesce(2)


def parse_and_validate_record(record):
    """Validate a record's length, terminator and digest, and return its headers and block."""
    raw_headers, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]
    )
    block = body[: int(headers["Content-Length"])]
    assert body == block + b"\r\n\r\n" and headers["WARC-Block-Digest"] == sha1(block)
    return headers, block


def test_derived_records_reference_response_and_preserve_headers(spark):
    cookies = ["Set-Cookie: a=1", "Set-Cookie: b=2"]
    source = response(SAMPLE_HTML.encode(), "Content-Type: text/html", *cookies)
    rows = derive_records(make_records_df(spark, [source, source])).collect()
    assert rows[:2] == rows[2:]
    (metadata_headers, metadata), (conversion_headers, text) = (
        parse_and_validate_record(row.record) for row in rows[:2]
    )
    envelope = json.loads(metadata)["Envelope"]
    source_headers = dict(envelope["WARC-Headers"])

    assert (metadata_headers["WARC-Type"], conversion_headers["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert (
        metadata_headers["WARC-Concurrent-To"]
        == conversion_headers["WARC-Record-ID"]
        != metadata_headers["WARC-Record-ID"]
    )
    for headers in (metadata_headers, conversion_headers):
        assert headers["WARC-Refers-To"] == source_headers["WARC-Record-ID"]
        assert headers["WARC-Target-URI"] == "https://site.example/é"
        assert headers["WARC-Date"] == "2024-05-01T10:00:00Z"
        assert headers["WARC-Source-Payload-Digest"] == sha1(SAMPLE_HTML.encode())
        assert (
            headers["WARC-Source-Block-Digest"] == source_headers["WARC-Block-Digest"]
        )
    assert source_headers["X-Note"] == "folded over two lines"
    assert [": ".join(header) for header in envelope["HTTP-Headers"][1:]] == cookies
    assert envelope["Block-Digest-Holds"] and envelope["Payload-Digest-Holds"]
    assert envelope["HTML-Metadata"] == {
        "Title": "Café <news>",
        "Metas": [{"name": "author", "content": "Ann"}],
        "Links": [{"element": "a", "url": "/more?a=1&b=2"}],
    }
    assert text.decode() == EXPECTED_TEXT


def test_derive_records_handles_valid_and_malformed_records(spark):
    html_header = "Content-Type: text/html"
    gzip_header = "Content-Encoding: gzip"
    compressed = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    long_text = "word " * 1_000_000
    cases = [
        (
            response(chunked, html_header, "Transfer-Encoding: chunked", gzip_header),
            EXPECTED_TEXT,
            None,
        ),
        (
            response(
                SAMPLE_HTML.encode("latin-1"), f"{html_header}; charset=ISO-8859-1"
            ),
            EXPECTED_TEXT,
            None,
        ),
        (
            response(b"<meta charset=cp1252>\x80", f"{html_header}; charset=nonsense"),
            "€",
            None,
        ),
        (
            response(b"\x93quoted\x94", f"{html_header}; charset=latin1"),
            "“quoted”",
            None,
        ),
        (response(SAMPLE_HTML.encode("utf-16"), html_header), EXPECTED_TEXT, None),
        (
            response(SAMPLE_HTML.encode("utf-8-sig"), f"{html_header}; charset=latin1"),
            EXPECTED_TEXT,
            None,
        ),
        (
            response(compressed + gzip.compress(b"ing"), html_header, gzip_header),
            f"{EXPECTED_TEXT}ing",
            None,
        ),
        (
            response(compressed[:-8], html_header, gzip_header),
            EXPECTED_TEXT,
            "compressed payload breaks off",
        ),
        (response(b"", html_header, gzip_header), "", None),
        (
            response(gzip.compress(b"x" * 600) * 2, gzip_header),
            None,
            "inflates beyond the limit",
        ),
        (response(b"a <b>\xff", "Content-Type: text/plain"), "a <b>\ufffd", None),
        (response(long_text.encode(), html_header), long_text.strip(), None),
        (response(b"", html_header), "", None),
        (response(b"x", html_header, digest=sha1(b"y")), "x", "digest mismatch"),
        (response(b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            response(b"\xff\xff", html_header, gzip_header),
            None,
            "unreadable content encoding",
        ),
        (
            response(gzip.compress(b"x" * 2000), gzip_header),
            None,
            "inflates beyond the limit",
        ),
    ]
    malformed = {None: "not a record", b"": "not a record", b"\xff": "not a record"}
    malformed[response(b"long enough")[:-9]] = "cut short"
    records = [
        *(record for record, _, _ in cases),
        *malformed,
        response(b"", kind="request"),
    ]
    derived_df = derive_records(
        make_records_df(spark, records), carry=["problem"], most_inflated_bytes=1000
    )
    rows_by_key = {
        (row.source.problem, row.warc_type): row for row in derived_df.collect()
    }
    for index, (_, text, problem) in enumerate(cases):
        assert rows_by_key.pop((index, "metadata")).problem == problem
        if text is not None:
            assert (
                parse_and_validate_record(
                    rows_by_key.pop((index, "conversion")).record
                )[1].decode()
                == text
            )
    assert {key: (row.problem, row.record) for key, row in rows_by_key.items()} == {
        (n, None): (problem, None)
        for n, problem in enumerate(malformed.values(), len(cases))
    }


@pytest.mark.parametrize("compress", [False, True])
def test_warc_write_read_round_trip(spark, tmp_path, compress):
    nested_archive = response(response(b"one") + response(b"two") + response(b"three"))
    records = [
        response(bytes(range(256))),
        nested_archive,
        response(b"\r\n\r\n"),
        nested_archive,
    ]
    write_warc(
        make_records_df(spark, [*records, None]),
        str(tmp_path / "out"),
        compress=compress,
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_sorted_column(
            read_warc(spark, str(tmp_path / "out")), "record"
        ) == sorted(records)


def test_reads_split_uncompressed_files_and_multi_member_gzip(spark, tmp_path):
    records = [response(b"x" * size) for size in range(40)]
    (tmp_path / "a.warc").write_bytes(b"".join(records))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert collect_sorted_column(
            read_warc(spark, str(tmp_path)), "record"
        ) == sorted(records * 2)


def test_empty_input_returns_no_rows(spark):
    assert derive_records(make_records_df(spark, [])).isEmpty()
