"""Write crawled pages to WARC 1.1 archives and read them back.

Each page is stored as an HTTP response with chunked transfer encoding. Duplicate payloads are stored once, and the
other pages get ``revisit`` records. Large records are split into segments: the first keeps the record's type and the
rest are ``continuation`` records, which may be written to other files.

The reader parses each file once, groups segments by origin ID, sorts them by segment number, validates that none is
missing and that their total length matches the declared length, and decodes the transfer encoding. Unsegmented records
are not shuffled.
"""

import gzip
import hashlib
import io
import re
import sys
import uuid
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortlift.llm.batches import SLICE_BYTES, slice_batches
from cohortlift.operators.joins import broadcast_or_salt, skew_aware_join, mark_hot_keys
from cohortlift.session import build_session, materialize, resolve_output_dir

SEGMENT_BYTES = 16 * 1024
CHUNK_BYTES = 4 * 1024
MIN_REVISIT_BYTES = 1000
# Cap the uncompressed file size, because a read task loads one whole file into memory at a time.
FILE_BYTES = 64 * 1024 * 1024
DAMAGED_FILE_ERROR = "damaged file"

# DuckDB reference query that computes the expected output of ``archived_pages`` directly from the source pages.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
ranked AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM ranked
"""

_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VISIBLE_ASCII = bytes(range(0x21, 0x7F)).decode()
_CHUNKED_ENCODING_PATTERN = re.compile(
    rb"^transfer-encoding:.*\bchunked\b", re.IGNORECASE | re.MULTILINE
)
_CHUNK_HEADER_PATTERN = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")

_METADATA_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("url", pa.string()),
    ("page_id", pa.int64()),
    ("refers_to", pa.string()),
]
_SEGMENT_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("number", pa.int64()),
        ("total_length", pa.int64()),
        ("block", pa.binary()),
    ]
)
_RECORD_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("payload", pa.binary()), ("error", pa.string())]
)
_SEGMENT_OR_RECORD_SCHEMA = pa.unify_schemas([_SEGMENT_SCHEMA, _RECORD_SCHEMA])


def encode_chunks(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    """Encode a payload with HTTP chunked transfer encoding."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def decode_chunks(body: bytes) -> bytes | None:
    """Decode a chunked body, ignoring extensions and trailers. Return None if it is malformed or truncated."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER_PATTERN.match(body, position):
        end = header.end() + int(header[1], 16)
        if end == header.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[header.end() : end])
        position = end + 2
    return None


def _record_id(*key_parts: object) -> str:
    """Return a deterministic record ID, so that a retried task writes the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header_lines = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value is not None]
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
    )


def _format_partition(
    date: str, segment_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "payload"):
        records = []
        for page_id, url, payload, original in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            digest = hashlib.sha1(payload).hexdigest()
            record_id = _record_id(page_id, url, digest)
            common_fields = {
                "WARC-Date": date,
                "WARC-Target-URI": url and quote(url, _VISIBLE_ASCII),
            }
            fields = {
                "WARC-Type": "revisit" if original else "response",
                "WARC-Record-ID": record_id,
                **common_fields,
                "WARC-Payload-Digest": f"sha1:{digest}",
                "WARC-Profile": original and _REVISIT_PROFILE,
                "WARC-Refers-To": original
                and _record_id(original["page_id"], original["url"], digest),
                "Page-ID": page_id,
                "Content-Type": "application/http; msgtype=response",
            }
            block = _HTTP_HEADER if original else _HTTP_HEADER + encode_chunks(payload)
            if len(block) > segment_bytes:
                fields["WARC-Segment-Number"] = 1
            records.append(_format_record(fields, block[:segment_bytes]))
            for segment_number, start in enumerate(
                range(segment_bytes, len(block), segment_bytes), start=2
            ):
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": _record_id(record_id, segment_number),
                    **common_fields,
                    "WARC-Segment-Origin-ID": record_id,
                    "WARC-Segment-Number": segment_number,
                    "WARC-Segment-Total-Length": (
                        len(block) if start + segment_bytes >= len(block) else None
                    ),
                }
                records.append(
                    _format_record(fields, block[start : start + segment_bytes])
                )
        yield pa.record_batch({"record": pa.array(records, pa.binary())})


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html`` to gzipped files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is the response and the
    others are revisits. Rows tied for the largest id, such as duplicates, are all responses, and null ids rank lowest.
    Null html is written as an empty payload, and a null id or URL omits that header field. URL characters that are not
    valid in a header are percent-encoded. Large pages are split into segments of ``segment_bytes``. Other columns are
    ignored, and empty input produces an empty archive.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    duplicate_digests = (
        pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            count("*").alias("pages"), F.max(struct("page_id", "url")).alias("original")
        )
        .where(col("pages") > 1)
        .select(
            "digest",
            col("original.page_id").alias("original_id"),
            col("original.url").alias("original_url"),
        )
    )
    is_revisit = col("original_id").isNotNull() & ~col("page_id").eqNullSafe(
        col("original_id")
    )
    original = when(
        is_revisit,
        struct(col("original_id").alias("page_id"), col("original_url").alias("url")),
    )
    date = (crawled_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = (
        broadcast_or_salt(pages, duplicate_digests, ["digest"])
        .select("page_id", "url", "payload", original.alias("original"))
        .mapInArrow(partial(_format_partition, date, segment_bytes), "record binary")
    )
    # The text sink writes bytes unchanged, and its line separator can be set to the two CRLFs that terminate a record.
    # This produces valid WARC files through the standard commit protocol, on any file system.
    (
        records.select(col("record").cast("string"))
        .write.option("maxRecordsPerFile", max(FILE_BYTES // segment_bytes, 1))
        .option("zlib.compress.level", "BEST_SPEED")
        .text(folder, compression="gzip", lineSep=_BLANK_LINE.decode())
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its block. Truncated blocks are yielded as is."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t":
                fields[name] = f"{fields.get(name, '')} {line.strip()}".strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def _parse_file(path: str, content: bytes) -> Iterator[dict[str, object]]:
    """Yield a file's records, keying continuations by origin ID. If the file is corrupt, end with an error row."""
    stream = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for fields, block in parse_records(stream):
            page_id, segment_number, total_length, content_length = (
                np.int64(fields[name]) if name in fields else None
                for name in (
                    "page-id",
                    "warc-segment-number",
                    "warc-segment-total-length",
                    "content-length",
                )
            )
            yield {
                "record_id": fields.get(
                    "warc-segment-origin-id", fields.get("warc-record-id")
                ),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
                "page_id": page_id,
                "refers_to": fields.get("warc-refers-to"),
                "number": segment_number,
                "total_length": total_length,
                "block": block if len(block) == content_length else None,
            }
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error):
        yield {
            "record_id": path,
            "record_type": DAMAGED_FILE_ERROR,
            "number": None,
            "block": None,
        }


def _decode_block(kind: str | None, block: bytes | None) -> dict[str, object]:
    """Return the ``payload`` of a record's complete block, or an ``error`` if it cannot be decoded."""
    if block is None:
        return {
            "error": (
                DAMAGED_FILE_ERROR
                if kind == DAMAGED_FILE_ERROR
                else "incomplete record"
            )
        }
    payload = block
    if kind in ("response", "revisit") and block.startswith(b"HTTP/"):
        headers, _, payload = block.partition(_BLANK_LINE)
        if kind == "response" and _CHUNKED_ENCODING_PATTERN.search(headers):
            payload = decode_chunks(payload)
    return {"error": "broken chunks"} if payload is None else {"payload": payload}


def _parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse a partition's files, decoding unsegmented records and passing segments through unchanged."""
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for row in _parse_file(path.as_py(), content.as_py()):
                buffered_bytes += len(row["block"] or b"") + 512
                if row["number"] is None:
                    row |= _decode_block(row["record_type"], row.pop("block"))
                rows.append(row)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_OR_RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _SEGMENT_OR_RECORD_SCHEMA)


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "block"):
        rows = [
            row | _decode_block(row["record_type"], row["block"])
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def read_archives(
    spark: SparkSession, folder: str, columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Read a directory of plain or gzipped WARC files, reassembling segmented records.

    Each row has ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to`` (a record ID), ``payload`` and
    ``error``. A revisit's own payload is empty. A record that is truncated, is missing a segment, or has the wrong
    total length or malformed chunks is returned with a null payload and an error. Duplicate records are preserved.

    A corrupt file does not fail the job. It yields the records before the corruption, plus one row whose
    ``record_id`` is the file path and whose type and error are ``DAMAGED_FILE_ERROR``.

    The files are parsed eagerly and materialised to the shared directory. To avoid materialising the payloads, pass
    the required column names or aliased expressions as ``columns``.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    columns = columns or _RECORD_SCHEMA.names
    is_segment = col("number").isNotNull()
    parsed = materialize(
        files.mapInArrow(
            _parse_partition, from_arrow_schema(_SEGMENT_OR_RECORD_SCHEMA)
        ).select(
            when(~is_segment, struct(*columns)).alias("record"),
            when(is_segment, struct(*_SEGMENT_SCHEMA.names)).alias("segment"),
        )
    )
    unsegmented, segments = (
        parsed.dropna(subset=kind).select(f"{kind}.*") for kind in ("record", "segment")
    )
    return unsegmented.union(_reassemble_segments(segments).select(*columns))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into records and decode them."""
    metadata = struct("number", "record_type", "url", "page_id", "refers_to")
    # collect_set deduplicates segments before the shuffle, so each group holds one copy of a duplicated record.
    segment = struct("number", col("block").cast("string").alias("block"))
    grouped = segments.groupBy("record_id").agg(
        F.min(metadata).alias("first"),
        sort_array(collect_set(segment)).alias("segments"),
        F.max("total_length").alias("total_length"),
        greatest(count_if(col("number") == 1), lit(1)).alias("copies"),
    )
    is_contiguous = col("segments.number") == sequence(
        lit(1).cast("long"), size("segments")
    )
    block = array_join("segments.block", "").cast("binary")
    reassembled = (
        grouped.withColumn("block", when(is_contiguous, block))
        .withColumn(
            "block", when(octet_length("block") == col("total_length"), col("block"))
        )
        .select(
            "record_id",
            "first.*",
            "block",
            explode(sequence(lit(1), "copies")).alias("copy"),
        )
    )
    return reassembled.mapInArrow(_decode_partition, from_arrow_schema(_RECORD_SCHEMA))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Archive all pages, then read back each page's record type and the size and digest of its resolved payload."""
    folder = resolve_output_dir(spark, folder)
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    summary_columns = [
        "page_id",
        "record_type",
        coalesce("refers_to", "record_id").alias("response"),
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    records = materialize(read_archives(spark, folder, summary_columns))
    responses = records.where(col("record_type") == "response")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.where(col("record_type") == "revisit").select(
        "page_id", "record_type", "response"
    )
    revisits = mark_hot_keys(revisits, "response")
    return responses.unionByName(
        skew_aware_join(revisits, originals, ["response"]), allowMissingColumns=True
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def main(archive_dir: str, output_path: str) -> None:
    """Read a directory of WARC archives and write the reassembled records to a new Parquet table."""
    read_archives(build_session(), archive_dir).write.parquet(output_path)


if __name__ == "__main__":
    main(*sys.argv[1:])
