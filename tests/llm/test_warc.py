"""Tests for reading and writing WARC files. All pages and archives, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import documents, generate_text, assert_rows_equal
from tillhouse.llm import warc
from tillhouse.llm.jobs import archived_pages
from tillhouse.llm.warc import (
    assemble_captures,
    get_header_field,
    read_records,
    write_archives,
)
from tillhouse.llm.warc_records import record_batches

FAKE_WARC_HEADER_TEXT = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" + "x" * 100
PAGES = [
    *(
        (page_id, f"http://copy.example/{page_id}", FAKE_WARC_HEADER_TEXT)
        for page_id in range(10, 50)
    ),
    (1, "http://a.example/a b\r\nWARC-Type: fake", "é" * 50),
    (2, None, "é" * 50),
    (3, "http://a.example/", "y" * 99),
    (4, "http://a.example/", "y" * 99),
    (5, "", None),
    (6, "http://a.example/", ""),
    (7, "http://a.example/long", generate_text(1, 50_000)),
    (8, "http://a.example/twice", "repeated"),
    (8, "http://a.example/twice", "repeated"),
    (8, "http://a.example/twice", "another text"),
    (None, "http://a.example/no-id", FAKE_WARC_HEADER_TEXT),
]


def record(record_type: str, record_id: str, block: bytes = b"", *fields: str) -> bytes:
    header_lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_round_trip_preserves_payload_bytes_requests_and_metadata(
    shuffling_spark, tmp_path
):
    archive_dir = str(tmp_path / "archives")
    write_archives(
        documents(shuffling_spark, PAGES, "page_id bigint, url string, html string"),
        archive_dir,
        datetime(2020, 1, 2),
    )
    captures_df = assemble_captures(read_records(shuffling_spark, archive_dir))
    id_cols = (
        get_header_field(col(f"{name}.head"), "page-id").cast("bigint")
        for name in ("metadata", "original")
    )
    actual = captures_df.select(
        *id_cols,
        "record_type",
        "payload",
        "payload_digest",
        "target_uri",
        "request.head",
        "date",
    ).collect()

    expected = set()
    for page_id, _, html in PAGES:
        original_id = 10 if (page_id or 0) > 10 else 1 if page_id == 2 else None
        payload = (html or "").encode()
        expected.add(
            (
                page_id,
                original_id,
                "revisit" if original_id else "response",
                payload,
                hashlib.sha256(payload).hexdigest(),
            )
        )
    assert_rows_equal([row[:5] for row in actual], expected)
    assert all(
        row.head.startswith(f"GET {row.target_uri} HTTP/1.1")
        and row.date == "2020-01-02T00:00:00Z"
        for row in actual
    )
    assert {"about:blank", "http://a.example/a%20b%0D%0AWARC-Type:%20fake"} < {
        row.target_uri for row in actual
    }
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "archives").glob("part-*")
    )
    assert (
        archive_bytes.startswith(b"WARC/1.1\r\n")
        and archive_bytes.count(FAKE_WARC_HEADER_TEXT.encode()) == 2
    )


def split_gzip_members(archive: bytes) -> list[bytes]:
    members = []
    while archive:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(archive))
        assert decompressor.eof
        archive = decompressor.unused_data
    return members


def test_writes_one_gzip_member_per_record_and_bounds_file_size(spark, tmp_path):
    pages = [(page_id, "u", generate_text(page_id, 300)) for page_id in range(60)] + [
        (60, "u", large_html := "x" * 2**24)
    ]
    pages = documents(spark, pages, "page_id bigint, url string, html string")
    write_archives(pages, str(tmp_path / "archives"), file_bytes=20_000)
    files = [
        split_gzip_members(file.read_bytes())
        for file in (tmp_path / "archives").glob("*.warc.gz")
    ]
    records = [member for members in files for member in members if member]
    assert (
        len(records) == 3 * 61
        and sum(large_html.encode() in raw_record for raw_record in records) == 1
    )
    assert all(
        raw_record.rindex(b"WARC/1.1\r\n") == 0 and raw_record.endswith(b"\r\n\r\n")
        for raw_record in records
    )
    assert all(
        sum(map(len, members)) - max(map(len, members)) <= 20_000 for members in files
    )


def test_joins_third_party_records_across_files_in_both_directions(spark, tmp_path):
    members = [
        record("warcinfo", "info"),
        record(
            "response",
            "a",
            b"\xff\x00",
            "WARC-Concurrent-To: <other>",
            "WARC-Concurrent-To:\r\n <ask a>",
        ),
        record("revisit", "b", b"", "WARC-Refers-To: <a>"),
        record("revisit", "c", b"", "WARC-Refers-To: <lost>"),
        record("metadata", "note 2", b"", "WARC-Concurrent-To: <a>"),
    ]
    (tmp_path / "one.warc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    uncompressed = (
        record("request", "ask a")
        + record("request", "orphan")
        + record("metadata", "note 1", b"", "WARC-Concurrent-To: <a>")
    )
    (tmp_path / "two.warc").write_bytes(
        uncompressed + record("response", "cut", b"0123456789")[:-9]
    )
    (tmp_path / "three.warc").write_bytes(b"not an archive")

    records_df = read_records(spark, str(tmp_path))
    assert records_df.where("record_type = 'damaged'").count() == 2
    actual_df = assemble_captures(records_df).select(
        "record_id", "request.record_id", "metadata.record_id", "payload"
    )
    intact = [
        ("<a>", "<ask a>", "<note 1>", b"\xff\x00"),
        ("<b>", None, None, b"\xff\x00"),
        ("<c>", None, None, None),
    ]
    assert_rows_equal(actual_df, [*intact, *[(None, None, None, None)] * 2])


@pytest.mark.parametrize("streamed", [True, False])
def test_truncated_file_yields_intact_captures_and_reports_corruption(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc, "_can_stream", lambda _: streamed)
    archive = gzip.compress(
        b"".join(
            record("response", str(n), generate_text(n, 40).encode() + b"END")
            for n in range(300)
        )
    )
    (tmp_path / "cut in half.warc.gz").write_bytes(
        truncated := archive[: len(archive) // 2]
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    (corrupt_row,) = captures_df.where("record_type = 'damaged'").collect()
    assert (
        corrupt_row.target_uri.endswith("half.warc.gz")
        and "ended before" in corrupt_row.head
    )
    assert (
        captures_df.count() - 1
        == zlib.decompressobj(31).decompress(truncated).count(b"END")
        > 100
    )


def test_record_batches_streams_file_with_bounded_memory(tmp_path):
    (tmp_path / "large.warc").write_bytes(
        record("response", "a", random.Random(0).randbytes(100_000)) * 400
    )
    path_batches = [pa.record_batch({"path": [(tmp_path / "large.warc").as_uri()]})]
    list(record_batches(path_batches[:0], with_payload=False))
    tracemalloc.start()
    num_records, (_, peak_bytes) = (
        sum(map(len, record_batches(path_batches, with_payload=False))),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert num_records == 400 and peak_bytes < 4_000_000


def test_job_reports_revisits_with_original_response_payload(spark, tmp_path):
    pages = [
        (7, "u", FAKE_WARC_HEADER_TEXT),
        (3, "u", FAKE_WARC_HEADER_TEXT),
        (4, "u", "short"),
        (5, "u", "short"),
    ]
    documents(spark, pages, "page_id bigint, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    digests = {
        html: (len(html.encode()), hashlib.sha256(html.encode()).hexdigest())
        for _, _, html in pages
    }
    expected = [
        (n, *digests[html], *(("revisit", 3) if n == 7 else ("response", None)))
        for n, _, html in pages
    ]
    assert_rows_equal(archived_pages(spark, str(tmp_path)).drop("host"), expected)
