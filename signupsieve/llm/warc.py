"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Each task streams whole archives one record at a time, so its memory usage is bounded by the
largest record rather than by the file size.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, length, lit, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signupsieve.llm.frames import join_lookup
from signupsieve.operators.hot_keys import skew_aware_join
from signupsieve.sources.files import Folder
from signupsieve.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
MAX_RECORD_BYTES = 1 << 30
RECORD_SCHEMA = """archive STRING, offset BIGINT, record_type STRING, record_id STRING, url STRING,
    captured_at STRING, page_id BIGINT, refers_to BIGINT, payload_bytes BIGINT,
    payload_digest STRING, payload BINARY, problem STRING"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 8 << 10
_BATCH_BYTES = 8 << 20
_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"


def _serialize_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    original_id = page["refers_to"]
    block = _HTTP_HEAD % page["payload_bytes"] + _BLANK_LINE + (page["payload"] or b"")
    headers = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_HEADER_CHARS.sub(
            lambda match: quote(match[0]), page["url"] or ""
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
        "Page-ID": page_id,
    }
    if original_id is not None:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(original_id, digest)
        headers["Refers-To-Page-ID"] = original_id
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with references. Only digests are shuffled to find duplicates."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        length(payload).alias("payload_bytes"),
        sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = (
        hashed_pages.where(col("payload_bytes") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where(col("first") < col("last"))
    )
    return (
        join_lookup(hashed_pages, duplicate_digests.drop("last"), "digest")
        .withColumn("refers_to", when(col("first") < col("page_id"), col("first")))
        .withColumn("payload", when(col("refers_to").isNull(), col("payload")))
        .drop("first")
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = _EPOCH,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record per page and an archive per partition; return each archive's record count.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads of
    at least ``min_revisit_bytes``, those with the smallest ID become response records and the rest
    become revisit records. A page without an ID is always a response, and duplicate rows are not
    dropped. Spaces and control characters in a URL are percent-encoded.

    Each archive is written to a temporary file and renamed once complete, so a retried task
    overwrites its own output. The folder must be on a file system that Arrow can write to.

    Raises:
        FileExistsError: If the folder is not empty.
    """
    output_dir = Folder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    uri = output_dir.uri()
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch, record_count = next(batches, None), 0
        if batch is None:
            return
        fs, path = _resolve_filesystem(uri)
        fs.create_dir(path)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_name = f"_{uuid.uuid4().hex}"
        with fs.open_output_stream(f"{path}/{temp_name}", None, _READ_BYTES) as archive:
            while batch is not None:
                for page in batch.to_pylist():
                    record = _serialize_record(page, date)
                    archive.write(
                        zlib.compress(record, compression_level, _GZIP_FORMAT)
                    )
                batch, record_count = next(batches, None), record_count + batch.num_rows
        fs.move(f"{path}/{temp_name}", f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{uri}/{name}"], "records": [record_count]})

    records = _deduplicate_payloads(pages, min_revisit_bytes)
    return materialize(
        records.mapInArrow(write_partition, "archive STRING, records BIGINT"),
        "archives",
    )


class _GzipMemberReader:
    """Read the gzip members of a file through a sliding buffer."""

    def __init__(self, file: pa.NativeFile, max_bytes: int):
        self.size = file.size()
        self._file, self._max_bytes = file, max_bytes
        self._window, self._window_start = b"", 0

    def _chunk(self, offset: int) -> bytes:
        end = min(offset + _INFLATE_BYTES, self.size)
        if offset < self._window_start or end > self._window_start + len(self._window):
            self._window, self._window_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._window[offset - self._window_start : end - self._window_start]

    def inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress the member at ``offset``; return its content and the next member's offset."""
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        content = bytearray()
        while not decompressor.eof:
            chunk = self._chunk(offset)
            if not chunk:
                raise ValueError("the archive ends inside the record")
            content += decompressor.decompress(chunk)
            offset += len(chunk)
            if len(content) > self._max_bytes:
                raise ValueError(f"the record has more than {self._max_bytes} bytes")
        return bytes(content), offset - len(decompressor.unused_data)

    def next_start(self, offset: int) -> int:
        """Find the first gzip magic bytes at or after ``offset``; return the file size if none."""
        while len(chunk := self._chunk(offset)) >= len(_GZIP_MAGIC):
            if _GZIP_MAGIC in chunk:
                return offset + chunk.index(_GZIP_MAGIC)
            offset += len(chunk) - len(_GZIP_MAGIC) + 1
        return self.size


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    raw_headers, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
    )
    lines = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def _verify_digest(
    headers: dict[str, str], name: str, content: bytes | None
) -> str | None:
    """Return a header's hex or base32 digest as hex, verifying it against ``content`` if given."""
    if name not in headers:
        return None
    algorithm, _, expected = headers[name].partition(":")
    actual = hashlib.new(
        algorithm.lower().replace("sha-", "sha"), content or b""
    ).hexdigest()
    expected = expected.rstrip("=")
    if len(expected) != len(actual):
        expected = base64.b32decode(
            expected + "=" * (-len(expected) % 8), casefold=True
        ).hex()
    if content is not None and expected.lower() != actual:
        raise ValueError(f"{name} does not match")
    return expected.lower()


def _parse_int_field(headers: dict[str, str], name: str) -> int | None:
    return (
        pa.scalar(int(headers[name]), pa.int64()).as_py() if name in headers else None
    )


def _parse_record(record: bytes) -> dict:
    if not record.startswith(b"WARC/"):
        raise ValueError("the member is no WARC record")
    headers, body = _split_headers(record)
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or len(block) != _parse_int_field(
        headers, "content-length"
    ):
        raise ValueError("content-length does not frame the record")
    _verify_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_headers(block) if is_http else ({}, block)
    payload_bytes = len(payload)
    if headers.get("warc-type") == "revisit":
        payload = None
        payload_bytes = _parse_int_field(http_headers, "content-length")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri") or None,
        "captured_at": headers.get("warc-date"),
        "page_id": _parse_int_field(headers, "page-id"),
        "refers_to": _parse_int_field(headers, "refers-to-page-id"),
        "payload_bytes": payload_bytes,
        "payload_digest": _verify_digest(headers, "warc-payload-digest", payload),
        "payload": payload,
    }


def _iter_records(members: _GzipMemberReader) -> Iterator[dict]:
    offset = 0
    while offset < members.size:
        next_offset = None
        try:
            content, next_offset = members.inflate(offset)
            record = _parse_record(content)
        except (ValueError, OverflowError, zlib.error) as error:
            record = {"problem": str(error)}
        yield record | {"offset": offset}
        offset = next_offset or members.next_start(offset + 1)


def _arrow_reaches(uri: str) -> bool:
    try:
        _resolve_filesystem(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    keep_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files recursively into one ``RECORD_SCHEMA`` row per record.

    Framing, the gzip checksum and both digests are verified. A record that fails validation or
    exceeds ``max_record_bytes`` yields a row with only ``archive``, ``offset`` and ``problem``, and
    reading resumes at the next member. A revisit record has the length and digest of the full
    payload, but no payload.

    Files are streamed. Spark loads them whole only if Arrow cannot open their file system.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    payload_override = {} if keep_payloads else {"payload": None}

    def open_archive(archive: pa.StructScalar) -> pa.NativeFile:
        if "content" in archive:
            return pa.BufferReader(archive["content"].as_buffer())
        fs, path = _resolve_filesystem(archive["path"].as_py())
        return fs.open_input_file(path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_struct_array()):
            constant_fields = {"archive": archive["path"].as_py(), **payload_override}
            rows, buffered_bytes = [], 0
            with open_archive(archive) as file:
                for record in _iter_records(_GzipMemberReader(file, max_record_bytes)):
                    rows.append(record | constant_fields)
                    buffered_bytes += 1024 + len(rows[-1].get("payload") or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    content_cols = [] if _arrow_reaches(Folder(spark, folder).uri()) else ["content"]
    archives = files_df.select(col("_metadata.file_path").alias("path"), *content_cols)
    return archives.mapInArrow(read_partition, RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from a response with the same digest; null if none matches."""
    records = materialize(records, "records")
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    payloads = (
        records.where(col("record_type") == "response")
        .groupBy("payload_digest")
        .agg(any_value("payload").alias("payload"))
    )
    resolved = skew_aware_join(revisits, payloads, "payload_digest")
    return records.where(~is_revisit).unionByName(resolved)
