"""Tests for derived WARC records and archive I/O. All responses are synthetic, some deliberately corrupt."""

import base64
import gzip
import hashlib
import json
import time
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flowgauge.llm.warc import payloads
from flowgauge.llm.warc.derivatives import derive_records
from flowgauge.llm.warc.payloads import parse_payload
from flowgauge.llm.warc.reading import read_archives
from flowgauge.llm.warc.records import write_archives

SAMPLE_HTML = (
    '<!DOCTYPE html><html lang=de><head><title>A &amp; B</title><meta name="robots" content="a>b">'
    '<script src="/s.js">var p = "</p>";</script><style>p {}</style></head><body><!-- <p>ad -->'
    "<h1>Grüße</h1><p>1 < 2, <b>bo</b>ld\n  text<br><a href='/x?a=1&amp;b=2'>link</a>"
)
EXPECTED_TEXT = "Grüße\n1 < 2, bold text\nlink"


def compute_sha1_digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_response_record(
    name, body, *http_headers, kind="response", stated_payload=None
):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    header = (
        f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2020-02-02T02:02:02Z\r\nWARC-Target-URI: http://example.org/é/{name}\r\n"
        f"WARC-Block-Digest: {compute_sha1_digest(block)}\r\nContent-Length: {len(block)}\r\n"
        f"WARC-Payload-Digest: {compute_sha1_digest(stated_payload or body)}\r\n\r\n"
    )
    return header.encode() + block


def parse_warc_record(record):
    header, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    assert (int(fields["Content-Length"]), fields["WARC-Block-Digest"]) == (
        len(block),
        compute_sha1_digest(block),
    )
    return fields, block


def table(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


def test_derived_records_reference_source_response_and_preserve_headers(spark):
    body = SAMPLE_HTML.encode("latin-1")
    http_headers = (
        "Content-Type: text/html;\r\n charset=ISO-8859-1",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2:3",
    )
    rows = sorted(
        derive_records(
            table(spark, [build_response_record("a", body, *http_headers)])
        ).collect()
    )
    (conversion_fields, text), (metadata_fields, metadata) = (
        parse_warc_record(row.record) for row in rows
    )
    for fields, row in zip((conversion_fields, metadata_fields), rows):
        assert fields["WARC-Refers-To"] == row.refers_to == "<urn:test:a>"
        assert fields["WARC-Target-URI"] == "http://example.org/é/a"
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            row.record_type,
            row.record_id,
        )
        assert (row.source_payload_digest, row.source_intact) == (
            compute_sha1_digest(body),
            True,
        )
    assert (
        metadata_fields["WARC-Concurrent-To"] == rows[0].record_id != rows[1].record_id
    )
    assert text.decode() == EXPECTED_TEXT

    metadata = json.loads(metadata)
    header_values = [field["value"] for field in metadata["http_fields"]]
    assert header_values == ["text/html; charset=ISO-8859-1", "a=1", "b=2:3"]
    assert {
        "name": "WARC-Payload-Digest",
        "value": compute_sha1_digest(body),
    } in metadata["warc_fields"]
    assert metadata["page"] == {
        "title": "A & B",
        "language": "de",
        "metas": [{"name": "robots", "content": "a>b"}],
        "links": [
            {"element": "script", "url": "/s.js"},
            {"element": "a", "url": "/x?a=1&b=2"},
        ],
    }


def test_handles_malformed_and_edge_case_records(spark):
    gzipped = gzip.compress(SAMPLE_HTML.encode())
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    records = [
        *(
            None,
            b"",
            b"\xff\xfe junk",
            build_response_record("request", b"x", kind="request"),
        ),
        *[build_response_record("empty", b"")] * 2,
        build_response_record(
            "coded", chunked, "Transfer-Encoding: chunked", "Content-Encoding: gzip"
        ),
        build_response_record("image", bytes(range(256)), "Content-Type: image/png"),
        build_response_record("forged", b"new", stated_payload=b"old"),
        build_response_record("cut", b"abcdef")[:-2],
        build_response_record("long", b"<p>word" * 200_000),
        b"WARC/1.1\nWARC-Type: response\nContent-Type: text/plain\nContent-Length: 6\n\n<a>\n\nb",
    ]
    source_df = table(spark, records).withColumns(
        {"page": F.lit(1), "problem": F.lit(2)}
    )
    rows = derive_records(source_df, carry=["page", "problem"]).collect()
    assert {row.page for row in rows} == {1}
    assert len({row.record_id for row in rows}) == len(rows) - 2
    conversions = (row for row in rows if row.record_type == "conversion")
    texts = (
        (row.refers_to, parse_warc_record(row.record)[1], row.source_intact)
        for row in conversions
    )
    assert Counter(texts) == {
        ("<urn:test:empty>", b"", True): 2,
        ("<urn:test:coded>", EXPECTED_TEXT.encode(), True): 1,
        ("<urn:test:forged>", b"new", False): 1,
        ("<urn:test:cut>", b"abcd", False): 1,
        ("<urn:test:long>", b"\n".join([b"word"] * 200_000), True): 1,
        (None, b"<a>\n\nb", True): 1,
    }
    assert [row[1:4:2] for row in rows if row.problem] == [
        ("metadata", "<urn:test:image>")
    ]
    assert derive_records(table(spark, [])).isEmpty()


def test_archives_round_trip_and_report_truncated_records(spark, tmp_path):
    inner = build_response_record("inner", bytes(range(256)))
    records = [
        inner,
        build_response_record("outer", b"\r\n\r\n" + inner),
        build_response_record("page", SAMPLE_HTML.encode()),
    ]
    write_archives(table(spark, [*records, None]), str(tmp_path / "crawl"))
    (tmp_path / "crawl" / "cut.warc").write_bytes(inner + b"\r\n\r\n" + inner[:-1])
    actual = (
        read_archives(spark, str(tmp_path / "crawl"))
        .select("record", "damage")
        .collect()
    )
    expected = [(record, None) for record in [*records, inner]] + [
        (None, "a record is cut off")
    ]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize(
    "opening", ["<", "<a ", "<!--", "<script>", '<a b="', "<a b= ", "&#1", "9"]
)
def test_parses_unclosed_markup_in_linear_time(opening):
    start_time = time.process_time()
    assert "text" in parse_payload(b"&#" + opening.encode() * 100_000, "text/html", "")
    assert time.process_time() - start_time < 3


def test_undecodable_payloads_report_error_reason(monkeypatch):
    monkeypatch.setattr(payloads, "MOST_INFLATED_BYTES", 1000)
    decompression_bomb = zlib.compress(b"a" * 10**6)
    assert parse_payload(decompression_bomb, "", "deflate") == {
        "problem": "too large when inflated"
    }
    assert parse_payload(b"abc", "", "br") == {"problem": "unknown encoding br"}
    assert parse_payload(b"a\xff", "text/plain; charset=base64", "") == {"text": "a�"}
