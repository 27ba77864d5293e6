"""Tests for WARC archives: lossless round trips and deliberately corrupted records."""

import base64
import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import jobs, warc, warc_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    write_data_dir,
    random_text,
    make_dirty,
)

# A page body that looks like a WARC record boundary.
FAKE_RECORD_BODY = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
BODIES = [
    *EDGE_CASE_TEXTS,
    FAKE_RECORD_BODY,
    random_text(0, 300_000),
    "<p>same</p>",
    "<p>same</p>",
    "<p>same</p>",
]
URLS = [
    None,
    "",
    "https://example.org/a b\r\nWARC-Type: forged",
    "https://example.org/é",
]


def make_pages(spark, bodies=BODIES):
    rows = [(i - 2, URLS[i % len(URLS)], body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def member(content, **headers):
    return warc_records.encode({"WARC-Type": "resource", **headers}, content)


def decode_members(*members):
    return list(warc_records.decode(io.BytesIO(b"".join(members))))


def replace_in_record(record, old, new):
    return gzip.compress(gzip.decompress(record).replace(old, new))


def test_job_deduplicates_identical_payloads(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, pages=make_dirty(make_pages(spark), "page_id"))
    expected, first_id_by_payload = {}, {}
    for page_id, body in enumerate(BODIES, -2):
        payload = (body or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[page_id] = (page_id, len(payload), digest, *type_and_ref)
    assert collect_by_id(jobs.archive_pages(spark, data_dir), "page_id") == expected


def test_payloads_round_trip_and_offsets_point_to_gzip_members(spark, tmp_path):
    archive_dir = f"{tmp_path}/new 100% folder"
    manifest = warc.write_archives(
        make_pages(spark), archive_dir, revisit_from=12
    ).collect()
    assert sum(archive.records for archive in manifest) == len(BODIES)
    records = warc.read_archives(spark, archive_dir).collect()
    assert sorted(row.payload for row in records) == sorted(
        (b or "").encode() for b in BODIES
    )
    assert {row.headers["warc-type"] for row in records} == {"response"}
    assert {row.headers["warc-target-uri"] for row in records} == {
        "about:blank",
        "https://example.org/a%20b%0D%0AWARC-Type:%20forged",
        "https://example.org/é",
    }
    for row in records:
        bytes_from_offset = Path(row.path.removeprefix("file:")).read_bytes()[
            row.offset :
        ]
        assert (
            row.headers["warc-record-id"].encode()
            in gzip.decompress(bytes_from_offset)[:100]
        )
    with pytest.raises(InvalidOption):
        warc.write_archives(make_pages(spark), archive_dir)


def test_empty_input(spark, tmp_path):
    assert (
        jobs.archive_pages(
            spark, write_data_dir(tmp_path, pages=make_pages(spark, []))
        ).collect()
        == []
    )


def test_decodes_records_spanning_read_boundaries(monkeypatch):
    monkeypatch.setattr(warc_records, "READ_BYTES", 7)
    payloads = [random.Random(size).randbytes(size) for size in range(60)] + [
        b"0" * 50_000
    ]
    assert [
        record.payload for record in decode_members(*map(member, payloads))
    ] == payloads


def test_decodes_record_from_third_party_writer():
    raw_record = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nX-Note: one\r\n two\r\nX-Note: three\r\n"
        b"WARC-Block-Digest: SHA-256:"
        + hashlib.sha256(b"hi").hexdigest().encode()
        + b"\r\n"
        b"CONTENT-LENGTH: 2\r\n\r\nhi\r\n\r\n"
    )
    (record,) = decode_members(gzip.compress(raw_record))
    assert (record.payload, record.error) == (b"hi", None)
    assert record.headers["x-note"] == "one two, three"


@pytest.mark.parametrize(
    ("damaged", "complaint"),
    [
        (replace_in_record(member(b"hello"), b"hello", b"jello"), "warc-block-digest"),
        (
            member(b"hello", **{"WARC-Payload-Digest": "sha1:AAAA"}),
            "warc-payload-digest",
        ),
        (
            replace_in_record(member(b"hello"), b"Length: 5", b"Length: 4"),
            "Content-Length",
        ),
        (
            replace_in_record(
                member(b"hello"), b"Length: 5", b"Length: 99999999999999"
            ),
            "Content-Length",
        ),
        (
            replace_in_record(member(b"hello"), b"Length: 5", b"Length: -5"),
            "Content-Length",
        ),
        (gzip.compress(b"plain text"), "version"),
        (member(b"hello")[:-8] + bytes(8), "check"),
        (member(b"hello")[:40], ""),
        (b"no gzip \x1f\x8b\x08 at all", "header"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_is_reported_once_and_decoding_continues(damaged, complaint):
    before, corrupt, after = decode_members(
        member(b"before"), damaged, member(b"after")
    )
    assert (before.payload, before.error) == (b"before", None)
    assert (after.payload, after.error) == (b"after", None)
    assert corrupt.offset == len(member(b"before")) and complaint in corrupt.error


def test_truncated_archive_fails_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        member(b"whole") + member(b"cut short")[:-12]
    )
    rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.error for row in rows] == [None, "the archive ends inside a record"]
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_archives(spark, str(tmp_path)).collect()
