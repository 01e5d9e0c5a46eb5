"""Round-trip tests for WARC archives. All pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re

import pytest
from pyspark.sql.functions import lit

from platemart.llm.warc import (
    archived_pages,
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)
from platemart.llm.warc_records import read_records
from tests.llm.support import table_rows, with_extra_columns
from tests.support import row_multiset, make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (1, "http://a.example/", "<p>same</p>"),
    (9, "http://b.example/x y\r\nPage-ID: 0", "<p>same</p>"),
    (9, "http://b.example/x y\r\nPage-ID: 0", "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (2, None, None),
    (3, "", ""),
    (4, "http://d.example/é", EMBEDDED_WARC_HEADER),
    (5, "http://e.example/", "long " * 1_000_000),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.mark.parametrize(
    ("min_payload_bytes", "revisits"), [(0, {1: 9, 2: 3}), (1, {1: 9}), (12, {})]
)
def test_all_payloads_round_trip(spark, tmp_path, min_payload_bytes, revisits):
    pages_df = with_extra_columns(
        make_df(spark, PAGES_SCHEMA, PAGES), "id", "digest", "payload", "original"
    )
    write_archives(
        pages_df, str(tmp_path), min_payload_bytes=min_payload_bytes, file_bytes=500
    )
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in PAGES]
    assert row_multiset(
        records_df.select(
            "page_id", "payload", "payload_digest", "record_type", "refers_to"
        )
    ) == row_multiset(
        (
            page_id,
            payload,
            digest(payload),
            "revisit" if page_id in revisits else "response",
            revisits.get(page_id),
        )
        for page_id, payload in payloads
    )


def test_heavily_duplicated_payload_is_stored_once_and_referenced_by_revisits(
    spark, tmp_path, no_broadcast
):
    pages = [
        (n, f"http://a.example/{n}", "Not found" if n % 4 else str(n))
        for n in range(400)
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, pages).withColumn(
        "seen", lit("2024-05-01T02:00:00+02:00")
    )
    write_archives(pages_df, str(tmp_path), captured_at="seen")
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        content.count(b"Not found") == 1
        and content.count(b"WARC-Refers-To-Date: 2024-05-01T00:00:00Z") == 299
    )
    record_ids = {
        headers.get("page-id"): headers["warc-record-id"]
        for headers, _ in read_records(io.BytesIO(content))
    }
    assert len(set(record_ids.values())) == 401
    assert set(re.findall(r"WARC-Refers-To: (\S+)", content.decode())) == {
        record_ids["399"]
    }
    resolved_df = resolve_revisits(read_archives(spark, str(tmp_path), payloads=False))
    assert row_multiset(
        resolved_df.filter("record_type = 'revisit'").select(
            "refers_to", "payload_bytes"
        )
    ) == {(399, 9): 299}


def test_reads_third_party_archive_and_keeps_unresolved_revisit(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-type: request\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI:\r\n dns:a.example\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Payload-Digest: sha1:abc\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    records_df = resolve_revisits(read_archives(spark, str(tmp_path))).select(
        "url", "payload_digest", "payload"
    )
    assert row_multiset(records_df) == row_multiset(
        [("dns:a.example", digest(b"ok"), b"ok"), (None, "ABC", None)]
    )
    with pytest.raises(ValueError, match="No archive has the payload"):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path / "merged"))


def test_merging_crawls_preserves_capture_dates_and_http_headers(spark, tmp_path):
    http_head = b"HTTP/1.1 404 Not Found\r\n\r\n"
    crawls = {
        "2024-05-01T00:00:00Z": ["kept", "kept", "gone"],
        "2024-06-01T00:00:00Z": ["kept", "new"],
    }
    captures = {
        date: [(n, f"urn:{n}", html, date, http_head) for n, html in enumerate(bodies)]
        for date, bodies in crawls.items()
    }
    for date, rows in captures.items():
        pages_df = make_df(spark, f"{PAGES_SCHEMA}, seen string, head binary", rows)
        write_archives(
            pages_df,
            str(tmp_path / "crawls" / date[:10]),
            captured_at="seen",
            http_head="head",
        )
    deduplicate_archives(spark, str(tmp_path / "crawls"), str(tmp_path / "merged"))
    merged_rows = resolve_revisits(
        read_archives(spark, str(tmp_path / "merged"))
    ).collect()
    assert sorted(
        row.payload for row in merged_rows if row.record_type == "response"
    ) == [b"gone", b"kept", b"new"]
    expected = row_multiset(row[1:] for rows in captures.values() for row in rows)
    assert (
        row_multiset(
            (row.url, row.payload.decode(), row.date, row.http_head)
            for row in merged_rows
        )
        == expected
    )


@pytest.mark.parametrize(
    "content",
    [b"junk\r\n", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"WARC/1.1\r\nWA"],
)
def test_rejects_malformed_or_truncated_archive(content):
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(content)))


def test_empty_input_writes_no_records_and_existing_output_is_rejected(spark, tmp_path):
    write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, PAGES_SCHEMA, []), str(tmp_path))


def test_query_returns_record_metadata_per_page(spark, sample_data):
    payloads = {
        row["page_id"]: row["html"].encode()
        for row in table_rows(sample_data / "sf0.001", "pages")
    }
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    expected = []
    for page_id, payload in payloads.items():
        type_and_reference = (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_reference))
    assert row_multiset(
        archived_pages(spark, str(sample_data / "sf0.001"))
    ) == row_multiset(expected)
