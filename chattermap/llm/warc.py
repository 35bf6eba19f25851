"""Write web pages to Zstandard-compressed WARC archives and stream them back file by file."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chattermap.functions.rows import aggregate
from chattermap.llm import warc_format, workers
from chattermap.llm.columns import null_to_empty
from chattermap.llm.warc_format import WarcError
from chattermap.plans.joins import join_lookup

SUFFIX = ".warc.zst"
ARCHIVE_BYTES = 2**30
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")

_MANIFEST_SCHEMA = pa.schema({"file": pa.string(), "n_records": pa.int64()})
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "error": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    payload: bytes
    sha1: bytes
    refers_to: int | None


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to a new folder and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated. The rows with the
    smallest ``page_id`` (including ties) become response records, and the rest become revisit
    records with no payload. Pages with a null ID are never referenced. Each task rolls over to a
    new file after ``archive_bytes`` of uncompressed records.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null URL becomes
    ``about:blank``, and spaces and control characters in URLs are percent-encoded. Other columns
    are ignored. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    workers.prepare_workers(spark)
    folder = workers.output_folder(spark, folder)
    payload = null_to_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("sha1"),
    )
    dedup_candidates = hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    first_ids = aggregate(
        dedup_candidates, ["sha1"], first="min(page_id)", n="count(*)"
    )
    records = join_lookup(
        hashed_pages, first_ids.where("n > 1").drop("n"), "sha1", "left"
    ).selectExpr(
        *hashed_pages.columns, "IF(page_id <=> first, NULL, first) AS refers_to"
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_fn = partial(
        _write_partition, folder=folder, date=date, archive_bytes=archive_bytes
    )
    manifest_path = f"{folder}/manifest"
    records.mapInArrow(write_fn, from_arrow_schema(_MANIFEST_SCHEMA)).write.parquet(
        manifest_path
    )
    return spark.read.parquet(manifest_path)


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the archives in a folder or matching a glob. See ``read_from_manifest`` for details."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    return _read_files(files.select("path"), strict)


def read_from_manifest(manifest: DataFrame, strict: bool = True) -> DataFrame:
    """Read each ``file`` in a manifest, returning one row per record with its frame ``offset``.

    Response records include a ``payload``, while revisit records hold the original ``page_id`` in
    ``refers_to``. For both, ``payload_bytes`` and ``payload_digest`` describe the full payload.

    If ``strict`` is true, a record with invalid headers, lengths or digests fails the job.
    Otherwise it produces a row with ``error`` set. A frame that cannot be decoded is handled the
    same way, and the rest of its file is skipped.
    """
    files = manifest.select("file")
    return _read_files(files.repartition(max(files.count(), 1)), strict)


def _read_files(files: DataFrame, strict: bool) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for (path,) in workers.iter_rows(batches)
            for row in _read_file(path, strict)
        )
        for chunk in workers.chunk_by_weight(rows, _row_bytes, workers.BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(list(chunk), _RECORDS_SCHEMA)

    workers.prepare_workers(files.sparkSession)
    return files.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _format_page_record(_Page(*row), date) for row in workers.iter_rows(batches)
    )
    for file_index, chunk in enumerate(
        workers.chunk_by_weight(records, len, archive_bytes)
    ):
        path = f"{folder}/part-{TaskContext.get().partitionId():05d}-{file_index:04d}{SUFFIX}"
        with workers.new_file(path) as stream:
            n_records = warc_format.write_archive(stream, chunk)
        yield workers.rows_to_batch([(path, n_records)], _MANIFEST_SCHEMA)


def _format_page_record(page: _Page, date: str) -> bytes:
    digest = warc_format.base32_digest(page.sha1)
    is_revisit = page.refers_to is not None
    # Derive the response ID from the date, page ID and digest so that revisits can reference it.
    response_page_id = page.refers_to if is_revisit else page.page_id
    response_id = uuid.uuid5(uuid.NAMESPACE_OID, f"{date}/{response_page_id}/{digest}")
    url = _UNSAFE_IN_HEADER.sub(
        lambda match: quote(match[0]), page.url or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(uuid.uuid4() if is_revisit else response_id).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{response_id.urn}>" if is_revisit else None,
        "Page-ID": page.page_id,
        "Refers-To-Page-ID": page.refers_to,
        "Content-Type": "application/http; msgtype=response",
    }
    http_head = _HTTP_HEADER_TEMPLATE.format(len(page.payload)).encode()
    return warc_format.format_record(
        headers, http_head if is_revisit else http_head + page.payload
    )


def _read_file(path: str, strict: bool) -> Iterator[dict]:
    with workers.open_stream(path) as stream:
        reader = warc_format.FrameReader(stream)
        for fields in _parse_frames(reader):
            if strict and "error" in fields:
                raise WarcError(f"{path}, offset {reader.offset}: {fields['error']}")
            yield {"file": path, "offset": reader.offset, **fields}


def _parse_frames(reader: warc_format.FrameReader) -> Iterator[dict]:
    try:
        for content in reader:
            try:
                yield _record_to_row(warc_format.parse_record(content))
            except WarcError as record_error:
                yield {"error": str(record_error)}
    except WarcError as frame_error:
        yield {"error": str(frame_error)}


def _record_to_row(record: warc_format.Record) -> dict:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if payload and headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = warc_format.split_message(payload)
    digest = warc_format.parse_digest_header(headers, "warc-payload-digest")
    if headers["warc-type"] == "revisit":
        payload = None
        size = _number(http_headers, "content-length")
    else:
        expected_digest = digest
        digest = warc_format.digest_of(payload)
        size = len(payload)
        if expected_digest not in (None, digest):
            raise WarcError("the payload does not match its digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "page_id": _number(headers, "page-id"),
        "refers_to": _number(headers, "refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _number(headers: dict[str, str], name: str) -> int | None:
    value = headers.get(name)
    if value is None:
        return None
    if not re.fullmatch("-?[0-9]{1,19}", value) or not -(2**63) <= int(value) < 2**63:
        raise WarcError(f"the header {name} is no number")
    return int(value)


def _row_bytes(row: dict) -> int:
    return sum(len(value) for value in row.values() if isinstance(value, (str, bytes)))
