"""Tests for WARC write/read round trips and corruption reporting."""

import base64
import gzip
import hashlib
import random
from pathlib import Path

import pytest

from signupsieve.llm import queries, warc
from signupsieve.llm.warc import read_warc, resolve_revisits, write_warc
from tests.llm.corpora import PAGES_SCHEMA
from tests.support import assert_matches_reference

# Synthetic pages. One payload mimics a WARC record, and one is larger than the read buffer.
NESTED_WARC_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n" * 3
LARGE_PAYLOAD = random.Random(0).randbytes(3_000_000).hex()
ROWS = [
    (7, "http://a.test/é", NESTED_WARC_PAYLOAD),
    (-2, "http://a.test/x y\r\nWARC-Type: revisit", NESTED_WARC_PAYLOAD),
    (-2, None, NESTED_WARC_PAYLOAD),
    (None, "http://a.test/", NESTED_WARC_PAYLOAD),
    (3, "", None),
    (4, None, ""),
    (10, None, "é" * 49 + "x"),
    (11, None, "é" * 49 + "x"),
    (12, None, "é" * 50),
    (13, None, "é" * 50),
    (14, None, LARGE_PAYLOAD),
]


def make_warc_record(body, **header_overrides):
    """Build a gzipped WARC record with a base32 SHA-1 digest, as third-party tools write it."""
    block = b"HTTP/1.0 200 OK\r\n\r\n" + body
    fields = {
        "WARC-Type": "response",
        "WARC-Target-URI": "\r\n http://folded.test/",
        "content-type": "application/http;msgtype=response",
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(body).digest()).decode(),
        "Content-Length": len(block),
    } | {name.replace("_", "-"): value for name, value in header_overrides.items()}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.0\r\n{header}\r\n".encode() + block + b"\r\n\r\n", mtime=0
    )


def test_round_trip_preserves_pages_and_deduplicates_payloads(
    spark, either_join, tmp_path
):
    archive_dir = str(tmp_path / "with space")
    archives = write_warc(
        spark.createDataFrame(ROWS, PAGES_SCHEMA), archive_dir
    ).collect()
    assert sum(archive.records for archive in archives) == len(ROWS)

    records = resolve_revisits(read_warc(spark, archive_dir)).collect()
    payloads = {page_id: (html or "").encode() for page_id, _, html in ROWS}
    assert len(records) == len(ROWS)
    for row in records:
        payload = payloads[row.page_id]
        assert (row.problem, row.payload, row.payload_bytes) == (
            None,
            payload,
            len(payload),
        )
        assert row.payload_digest == hashlib.sha256(payload).hexdigest()
        assert row.refers_to == {7: -2, 13: 12}.get(row.page_id)
        assert row.record_type == ("response" if row.refers_to is None else "revisit")
    assert "http://a.test/x%20y%0D%0AWARC-Type:%20revisit" in {
        row.url for row in records
    }

    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in Path(archive_dir).iterdir()
    )
    assert decompressed.count(b"\r\nWARC-Record-ID: ") == len(ROWS)


@pytest.mark.parametrize("is_streamed", [True, False])
def test_reader_reports_corrupt_records_and_continues(
    spark, tmp_path, monkeypatch, is_streamed
):
    monkeypatch.setattr(warc, "_arrow_reaches", lambda uri: is_streamed)
    # Deliberately corrupted gzip members, each paired with its expected error (None if valid).
    members = [
        (make_warc_record(b"first"), None),
        (
            make_warc_record(b"x", WARC_Payload_Digest="sha1:" + "A" * 32),
            "warc-payload-digest does not",
        ),
        (
            make_warc_record(b"x", WARC_Block_Digest="md5:" + "0" * 32),
            "warc-block-digest does not",
        ),
        (make_warc_record(b"x", Content_Length=3), "content-length"),
        (make_warc_record(b"x")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"plain text"), "no WARC record"),
        (b"stray bytes" * 2000, "incorrect header check"),
        (make_warc_record(bytes(20_000)), "more than 10000 bytes"),
        (make_warc_record(b"last"), None),
        (make_warc_record(b"cut off")[:-20], "ends inside"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(member for member, _ in members))
    (tmp_path / "empty.warc.gz").touch()
    rows = (
        read_warc(spark, str(tmp_path), max_record_bytes=10_000)
        .orderBy("offset")
        .collect()
    )

    offset = 0
    for row, (member, error) in zip(rows, members, strict=True):
        assert row.offset == offset and (
            error in row.problem if error else not row.problem
        )
        offset += len(member)
    valid_records = [(row.url, row.payload) for row in rows if not row.problem]
    assert valid_records == [
        ("http://folded.test/", b"first"),
        ("http://folded.test/", b"last"),
    ]


def test_ignores_partial_task_output_and_refuses_overwrite(spark, tmp_path):
    write_warc(spark.createDataFrame(ROWS[:1], PAGES_SCHEMA), str(tmp_path))
    (tmp_path / "_unfinished").write_bytes(make_warc_record(b"half")[:30])
    assert [row.page_id for row in read_warc(spark, str(tmp_path)).collect()] == [7]
    with pytest.raises(FileExistsError):
        write_warc(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))


def test_job_lists_every_page(spark, sample_data):
    assert_matches_reference(
        queries.archived_pages(spark, sample_data), sample_data, "archived_pages"
    )


def test_job_fails_on_corrupt_archive(spark, small_data, tmp_path):
    pages = queries.archived_pages(spark, small_data, archive_dir=str(tmp_path))
    archive = next(tmp_path.iterdir())
    archive.write_bytes(archive.read_bytes()[:-8] + bytes(8))
    with pytest.raises(Exception, match="incorrect data check"):
        pages.collect()
