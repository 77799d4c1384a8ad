"""Read and write WARC archives, deduplicating repeated payloads with revisit records.

Tasks stream archives through PyArrow file systems, so an archive need not fit in memory. Folders must be URIs that
PyArrow supports, such as ``file:``, ``hdfs:`` or ``s3:``.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.llm.frames import broadcast_or_salted_join, settle
from modelyard.llm.warc_records import (
    Record,
    format_record,
    payload_digest,
    read_records,
)

_CAPTURE_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in (
                "record_id",
                "record_type",
                "url",
                "date",
                "refers_to",
                "payload_digest",
            )
        ),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_HEADER_CHARS = re.compile(r"[\x00-\x20\x7F]")
_BATCH_BYTES = 8 * 2**20


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime = datetime.fromtimestamp(0, UTC),
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**30,
) -> DataFrame:
    """Write a record for each row of ``page_id``, ``url`` and ``html``, and return each ``archive`` with its ``size``.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the smallest id is written as a
    response and the others as revisits of it. The record date is the ``fetched_at`` timestamp, falling back to
    ``crawled_at``. Archives roll over on reaching ``archive_bytes``. They are written to a new subfolder and get their
    final names only when complete. Use the returned list, which excludes files orphaned by failed tasks.

    Null html and URLs are treated as empty. Whitespace and control characters in URLs are percent-encoded. A page with
    a null id is always a response and never the target of a revisit. Duplicate rows are each written. Long pages are
    not truncated, other columns are ignored, and empty input produces no archives.
    """
    fetched_at = (
        F.col("fetched_at")
        if dict(pages.dtypes).get("fetched_at") == "timestamp"
        else F.lit(None)
    )
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        F.unix_seconds(F.coalesce(fetched_at, F.lit(crawled_at))).alias("time"),
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))

    dedup_candidates = rows.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    first_page = F.min(F.struct("page_id", "time", "url")).alias("first")
    payload_groups = dedup_candidates.groupBy("content").agg(
        first_page, F.count("*").alias("n")
    )
    rows = broadcast_or_salted_join(
        rows, settle(payload_groups.where("n > 1").drop("n")), "content", "left"
    )
    original = F.when(F.col("page_id") > F.col("first.page_id"), F.col("first"))
    records = rows.select(
        "page_id", "url", "time", "payload", original.alias("original")
    )
    write_partition = partial(
        _write, f"{folder.rstrip('/')}/crawl-{uuid.uuid4().hex}", archive_bytes
    )
    return settle(records.mapInArrow(write_partition, "archive string, size long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the files listed in the ``archive`` column, returning one row per response or revisit record.

    Rows contain ``record_id``, ``record_type``, ``url``, ``captured_at``, ``refers_to`` (the original record's id), and
    the record's location: ``archive``, ``offset`` and ``length``. ``payload_bytes`` and ``payload_digest`` describe the
    full payload, even for revisits. ``payload`` is null for revisits, and for all rows if ``payloads`` is false. A
    SHA-1 mismatch or any other corruption fails the job. Null paths are skipped, and each file is read once.
    """
    paths = archives.select("archive").dropna().distinct()
    partitioned_paths = paths.repartition(max(paths.count(), 1))
    captures = partitioned_paths.mapInArrow(
        partial(_read_archive_batches, payloads), from_arrow_schema(_CAPTURE_SCHEMA)
    )
    return captures.withColumn("date", F.try_to_timestamp("date")).withColumnRenamed(
        "date", "captured_at"
    )


def fetch_record(archive: str, offset: int) -> Record:
    """Read the single record at the archive and byte offset given by an index entry."""
    filesystem, path = fs.FileSystem.from_uri(archive)
    with filesystem.open_input_file(path) as stream:
        stream.seek(offset)
        return next(read_records(stream))


def _write(
    folder: str, archive_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = fs.FileSystem.from_uri(folder)
    pages = (
        page
        for batch in batches
        for i in range(0, len(batch), 256)
        for page in batch[i : i + 256].to_pylist()
    )
    records = (_build_record(**page) for page in pages)
    for first_record in records:
        name = f"{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{name}.open", compression=None, buffer_size=2**20
        ) as archive:
            for record in chain([first_record], records):
                archive.write(record)
                if (size := archive.tell()) >= archive_bytes:
                    break
        filesystem.move(f"{path}/{name}.open", f"{path}/{name}")
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "size": [size]})


def _build_record(
    page_id: int | None, url: str, time: int, payload: bytes, original: dict | None
) -> bytes:
    record_id, target_uri, date = _record_header_values(page_id, url, time)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        reference_headers = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        headers |= zip(
            reference_headers, _record_header_values(**original), strict=True
        )
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    return format_record(headers, http if original else http + payload)


def _record_header_values(
    page_id: int | None, url: str, time: int
) -> tuple[str, str, str]:
    """Format a page's record id, target URI and date as WARC header values."""
    record_id = (
        f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"
    )
    target_uri = _INVALID_HEADER_CHARS.sub(lambda match: quote(match[0]), url)
    return (
        record_id,
        target_uri,
        datetime.fromtimestamp(time, UTC).isoformat().replace("+00:00", "Z"),
    )


def _read_archive_batches(
    payloads: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        filesystem, path = fs.FileSystem.from_uri(archive)
        with filesystem.open_input_file(path) as stream:
            rows, buffered_bytes = [], 0
            for record in read_records(stream):
                if record.headers.get("warc-type") in ("response", "revisit"):
                    rows.append(_record_to_capture(record, archive, payloads))
                    buffered_bytes += record.length + len(record.payload)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _CAPTURE_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _CAPTURE_SCHEMA)


def _record_to_capture(record: Record, archive: str, with_payload: bool) -> dict:
    headers = record.headers
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if is_response := headers["warc-type"] == "response":
        size = len(record.payload)
        digest = payload_digest(record.payload)
        if algorithm == "sha1" and declared_digest != digest:
            raise ValueError(
                f"The payload at byte {record.offset} of {archive} does not match its digest."
            )
    else:
        content_length = record.http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = declared_digest
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": record.payload if with_payload and is_response else None,
        "archive": archive,
        "offset": record.offset,
        "length": record.length,
    }
