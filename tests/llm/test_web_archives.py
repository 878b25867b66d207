"""Web archive tests using round trips and handwritten WARC records. All pages and corruption are synthetic."""

import gzip
import hashlib
from datetime import UTC, datetime

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import octet_length

from cohortlift.llm import web_archives
from cohortlift.llm.web_archives import (
    archived_pages,
    decode_chunks,
    encode_chunks,
    read_archives,
    write_archives,
)
from tests.builders import values
from tests.comparison import assert_tables_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    PAGES_SCHEMA,
    generate_text,
    table,
    with_conflicting_columns,
)

TEXT_WITH_FRAMING_MARKERS = "0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=x\r\nhello\r\nA\r\n, archive!\r\n0\r\nEnd: 1\r\n\r\n"
)


def record(block, **fields):
    header_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    return (
        f"WARC/1.0\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def segments(record_id, block=CHUNKED_RESPONSE, total=None):
    """Split a response into 11 or more segments, so numeric and lexicographic segment order differ."""
    parts = [block[start : start + 8] for start in range(0, len(block), 8)]
    records = [record(parts[0], Type="response", Record_ID=record_id, Segment_Number=1)]
    for number, part in enumerate(parts[1:], start=2):
        final_fields = (
            {"Segment_Total_Length": total or len(block)}
            if number == len(parts)
            else {}
        )
        records.append(
            record(
                part,
                Type="continuation",
                Segment_Origin_ID=record_id,
                Segment_Number=number,
                **final_fields,
            )
        )
    return records


@settings(deadline=None, derandomize=True)
@given(st.binary(max_size=300), st.integers(1, 40))
def test_chunked_encoding_round_trips_unless_truncated(payload, chunk_bytes):
    encoded = encode_chunks(payload, chunk_bytes)
    assert decode_chunks(encoded) == payload
    assert decode_chunks(encoded[:-5]) is None


def test_pages_round_trip_when_segments_span_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "FILE_BYTES", 2000)
    htmls = [*EDGE_CASE_TEXTS, TEXT_WITH_FRAMING_MARKERS * 9, "é😀" * 2000]
    pages = table(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, f"http://a.test/{page_id} é\r\n", html)
            for page_id, html in enumerate(htmls)
        ],
    )
    write_archives(
        pages, f"{tmp_path}/crawl", datetime(2025, 1, 2, tzinfo=UTC), segment_bytes=101
    )
    assert values(
        read_archives(spark, f"{tmp_path}/crawl"), "page_id", "url", "payload", "error"
    ) == [
        (
            page_id,
            f"http://a.test/{page_id}%20%C3%A9%0D%0A",
            (html or "").encode(),
            None,
        )
        for page_id, html in enumerate(htmls)
    ]
    file_contents = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("crawl/*.gz")
    ]
    assert any(
        content.startswith(b"WARC/1.1\r\nWARC-Type: continuation\r\n")
        for content in file_contents
    )
    assert all(
        b"WARC-Date: 2025-01-02T00:00:00Z\r\n" in content for content in file_contents
    )


def test_reassembles_segments_in_order_and_reports_corrupt_records(spark, tmp_path):
    valid = segments("sound")
    missing_middle = segments("gap")
    missing_first = segments("headless")
    bad_chunks = record(
        CHUNKED_RESPONSE.replace(b"A\r\n", b"9\r\n"),
        Type="response",
        Record_ID="broken",
    )
    truncated = record(CHUNKED_RESPONSE, Type="response", Record_ID="cut off")[:-20]
    uncompressed = [
        *reversed(valid[4:]),
        valid[5],
        *missing_middle[:3],
        *missing_middle[4:],
        *missing_first[1:],
        *segments("endless")[:-1],
        truncated,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(uncompressed))
    gzip_members = [
        *valid[:4],
        *segments("wrong length", total=5),
        bad_chunks,
        record(b"by: hand", Type="warcinfo", Record_ID="info"),
    ]
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_members)))
    assert {
        row.record_id: row.error or row.payload
        for row in read_archives(spark, str(tmp_path)).collect()
    } == {
        "sound": b"hello, archive!",
        "info": b"by: hand",
        "broken": "broken chunks",
        **dict.fromkeys(
            ["gap", "headless", "endless", "wrong length", "cut off"],
            "incomplete record",
        ),
    }


def test_reports_corrupt_files_and_keeps_records_before_the_corruption(spark, tmp_path):
    valid_record = record(CHUNKED_RESPONSE, Type="response", Record_ID="sound")
    compressed = gzip.compress(valid_record)
    corrupt_files = {
        "cut.warc.gz": compressed + compressed[:15],
        "scrambled.warc.gz": compressed + compressed[:10] + b"\xff" * 30,
        "trailing.warc.gz": compressed + b"not gzip",
        "trailing.warc": valid_record + b"not a record",
        "length.warc": valid_record + b"WARC/1.1\r\nContent-Length: many\r\n\r\n",
        "number.warc": valid_record + record(b"", Segment_Number=10**30),
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [row.payload for row in rows if not row.error] == [b"hello, archive!"] * len(
        corrupt_files
    )
    errors = [
        (row.record_id.rpartition("/")[2], row.error) for row in rows if row.error
    ]
    assert sorted(errors) == [
        (name, web_archives.DAMAGED_FILE_ERROR) for name in sorted(corrupt_files)
    ]


def test_segmented_record_duplicated_across_files_yields_one_row_per_copy(
    spark, tmp_path
):
    payload = bytes(range(256))
    content = b"".join(segments("popular", HTTP_HEADERS + encode_chunks(payload)))
    for file_index in range(8):
        (tmp_path / f"{file_index}.warc").write_bytes(content * 250)
    copy_counts = (
        read_archives(spark, str(tmp_path))
        .groupBy("record_id", "payload", "error")
        .count()
    )
    assert values(copy_counts) == [("popular", payload, None, 2000)]


def test_files_are_not_reread_after_parsing(spark, tmp_path):
    archive = tmp_path / "a.warc"
    archive.write_bytes(
        b"".join(
            [
                record(CHUNKED_RESPONSE, Type="response", Record_ID="whole"),
                *segments("cut"),
            ]
        )
    )
    records = read_archives(
        spark, str(tmp_path), ["record_id", octet_length("payload").alias("size")]
    )
    archive.write_bytes(b"")
    assert values(records, "record_id", "size") == [("cut", 15), ("whole", 15)]


PAGES_TO_ARCHIVE = [
    (page_id, None, html)
    for page_id, html in enumerate(
        ["é" * 500, "x" * 999, generate_text(0, 200_000), *EDGE_CASE_TEXTS] * 3
    )
]


@pytest.mark.parametrize("rows", [PAGES_TO_ARCHIVE, []], ids=["copies", "no pages"])
def test_query_matches_reference_sql(spark, tmp_path, rows):
    with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").select(
            "page_id", "html"
        ).create_view("pages")
        expected = connection.sql(web_archives.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert expected["record_type"].to_pylist().count("revisit") == (4 if rows else 0)
    assert_tables_equal(archived_pages(spark, str(tmp_path)), expected)


def test_query_matches_brute_force_payload_deduplication(spark, tmp_path):
    table(spark, PAGES_SCHEMA, PAGES_TO_ARCHIVE).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES_TO_ARCHIVE}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = (
            max(other_id for other_id in payloads if payloads[other_id] == payload)
            if len(payload) >= 1000
            else page_id
        )
        type_and_reference = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert values(archived_pages(spark, str(tmp_path))) == expected


def test_duplicate_rows_and_null_ids_each_get_a_record(spark, tmp_path):
    html = generate_text(0, 9000)
    rows = [(page_id, "http://a.test/", html) for page_id in (None, 0, 0, 5, 5)]
    table(spark, PAGES_SCHEMA, rows).write.parquet(f"{tmp_path}/pages.parquet")
    actual = values(
        archived_pages(spark, str(tmp_path)),
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
    )
    assert actual == [
        *((page_id, "revisit", 5, len(html)) for page_id in (None, 0, 0)),
        *[(5, "response", None, len(html))] * 2,
    ]
