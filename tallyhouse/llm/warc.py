"""Write web pages as WARC archives, and read archives back record by record.

Each task streams whole files through ``pyarrow.fs``, so a directory can be on any file system that
both Spark and Arrow can access. See :mod:`tallyhouse.llm.warc_records` for the record format.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.errors import InvalidOption
from tallyhouse.llm.tables import broadcast_if_small, deduplicate_by_id, stage
from tallyhouse.llm.warc_records import CorruptRecord, decode, digest, encode
from tallyhouse.sources import files

WARC_SUFFIX = ".warc.gz"
BATCH_BYTES, BATCH_RECORDS = 8 << 20, 4096

# Standard WARC profile for a revisit record whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to the new directory ``folder``.

    Identical payloads of at least ``revisit_from`` bytes are deduplicated: the page with the lowest
    id becomes a response record, and the rest become revisit records that reference it and contain
    only the HTTP headers. Returns each archive's ``path``, ``records`` and ``bytes``, which are
    also saved under ``_manifest``. An archive is renamed to its final path only once it is
    complete, so task retries are safe.

    A null ``html`` becomes an empty payload. A null or empty ``url`` is written as ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. Rows with a null ``page_id`` are
    dropped and the rest are deduplicated by it. Other columns are ignored, and empty input produces
    no archives.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, folder):
        raise InvalidOption(f"Archives go into a new folder, but {folder} exists.")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), payload, "url"), "page_id"
    )
    revisits_df = broadcast_if_small(
        _find_revisits(pages.where(octet_length("payload") >= revisit_from))
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is not None:
            path = f"{folder}/pages-{TaskContext.get().partitionId():06d}{WARC_SUFFIX}"
            num_records, num_bytes = _publish(
                path,
                (
                    _encode_page_record(row, warc_date)
                    for row in chain([first_row], rows)
                ),
            )
            yield pa.record_batch(
                {"path": [path], "records": [num_records], "bytes": [num_bytes]}
            )

    schema = "path string, records long, bytes long"
    manifest_df = pages.join(revisits_df, "page_id", "left").mapInArrow(
        write_partition, schema
    )
    manifest_df.write.parquet(f"{folder}/_manifest/archives")
    return spark.read.schema(schema).parquet(f"{folder}/_manifest/archives")


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all records from the ``.warc.gz`` files in ``folder``, validating framing and digests.

    Returns the archive's ``path``, the ``offset`` of the record's gzip member, its ``headers`` and
    ``http_headers`` keyed by lowercase name, and its ``payload``. A corrupt record fails the job
    unless ``strict`` is false, in which case it yields a row with ``error`` set and reading
    continues.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from _to_record_batches(_read_archive_rows(path, strict))

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(folder)
    )
    return files_df.select("path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`; null otherwise."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each page with a duplicate payload to its ``original``. Only digests are shuffled."""
    hashed_df = stage(
        pages.select("page_id", unhex(sha2("payload", 256)).alias("hash"))
    )
    groups_df = hashed_df.groupBy("hash").agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    duplicates_df = hashed_df.join(stage(groups_df.where("n > 1")), "hash").where(
        "page_id != original"
    )
    return stage(duplicates_df.select("page_id", "original"))


def _encode_page_record(page: Mapping, warc_date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(page["url"] or "about:blank"),
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original_id is None:
        return encode(headers, http_head + payload)
    revisit_headers = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<urn:page:{original_id}>",
    }
    return encode(headers | revisit_headers, http_head)


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path for Arrow. Hadoop leaves paths unescaped and uses ``s3a:`` for S3."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@"))


def _publish(path: str, members: Iterable[bytes]) -> tuple[int, int]:
    """Write gzip members to a temporary file and rename it. Return the record and byte counts."""
    fs, target_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(target_path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}.draft"
    num_records = 0
    num_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for member in members:
            num_records, num_bytes = num_records + 1, num_bytes + archive.write(member)
    fs.move(temp_path, target_path)
    return num_records, num_bytes


def _read_archive_rows(path: str, strict: bool) -> Iterator[dict]:
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as archive:
        for record in decode(archive):
            if strict and record.error:
                raise CorruptRecord(f"{path}, at byte {record.offset}: {record.error}")
            yield {"path": path, **vars(record)}


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, num_bytes = [], 0
    for row in rows:
        buffer.append(row)
        num_bytes += len(row["payload"] or b"")
        if num_bytes >= BATCH_BYTES or len(buffer) >= BATCH_RECORDS:
            yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
            buffer, num_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
