"""Write web pages to WARC archives, and read archives of any size in byte-range splits.

Tasks open the files through `pyarrow.fs`, so they must be on a file system that it supports: a
shared mount, HDFS, S3 or GCS. Paths use the same format as in Spark.
"""

from __future__ import annotations

import functools
import itertools
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from affinery.llm.warc_records import (
    NO_URL,
    WarcReader,
    WarcRecord,
    encode_record,
    split_headers,
)
from affinery.operators.joins import LookupTable
from affinery.sources.checkpoints import materialize_with_metrics, scratch_scope
from affinery.sources.files import FileSystemClient

RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
TASK_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 5_000

# Hadoop URI schemes that have a different name in Arrow.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row to a new `folder` and return a file manifest.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id gets a response record and
    the others get revisit records. Duplicate rows each get a record of the same type, and null ids
    sort last. A missing URL is written as `about:blank`, and whitespace in URLs is percent-encoded.

    Each task writes one hidden temporary file and renames it on completion, so a retried task
    overwrites its own output. Returns `(path, n_records, n_bytes)`.
    """
    folder = FileSystemClient(pages.sparkSession, folder).qualified(folder)
    fs, root = _resolve_filesystem(folder)
    if fs.get_file_info(root).type != FileType.NotFound:
        raise FileExistsError(folder)
    fs.create_dir(root)

    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_scope(pages.sparkSession) as scratch:
        originals = LookupTable(
            records.where(F.col("payload_bytes") >= min_revisit_bytes)
            .groupBy("payload_digest")
            .agg(F.min("page_id").alias("original"), F.count("*").alias("n_pages"))
            .where("n_pages > 1"),
            demand="n_pages",
        )
        return scratch.keep(
            originals.join_to(records, ["payload_digest"], "left")
            .select(
                *records.columns, F.nullif("original", "page_id").alias("refers_to")
            )
            .mapInArrow(
                functools.partial(_write_file, folder, timestamp, level),
                "path string, n_records long, n_bytes long",
            )
        )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 16 * 2**20
) -> DataFrame:
    """Read the `.warc.gz` files at `path` into a DataFrame with RECORD_SCHEMA.

    Files are divided into splits of `split_bytes` without an index. A task scans its split for the
    gzip magic bytes, validates each candidate by decoding it, and reads the records that start
    inside the split.

    `payload` is the HTTP body, or the whole block for non-HTTP records. For a revisit record it is
    null and `payload_bytes` is the size of the original payload. A corrupt file raises an error.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").where(
        "length > 0"
    )
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    splits, metrics = materialize_with_metrics(
        files.select("path", F.explode(starts).alias("start")), n_splits=F.count("*")
    )
    # Pack small splits into the same task, while keeping a few tasks per core.
    n_tasks_by_size = metrics["n_splits"] * split_bytes // TASK_BYTES
    n_tasks = max(n_tasks_by_size, 4 * spark.sparkContext.defaultParallelism)
    return splits.repartition(
        max(min(n_tasks, metrics["n_splits"]), 1), "path", "start"
    ).mapInArrow(
        functools.partial(_read_splits, split_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a fully qualified, unescaped Spark location."""
    if location.startswith("file:"):
        return LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(_arrow_uri(location))


def _arrow_uri(location: str) -> str:
    scheme, _, rest = location.partition(":")
    return f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"


@contextmanager
def _open_atomic(folder: str, filename: str) -> Iterator[pa.NativeFile]:
    """Open a hidden temporary file, renamed to `filename` on success and deleted if writing fails."""
    fs, root = _resolve_filesystem(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}.unfinished"
    file = fs.open_output_stream(temp_path, compression=None, buffer_size=BATCH_BYTES)
    try:
        with file:
            yield file
    except Exception:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{root}/{filename}")


def _write_file(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    n_records = 0
    with _open_atomic(folder, filename) as file:
        for batch in itertools.chain([first_batch], batches):
            n_records += len(batch)
            for page in batch.to_pylist():
                file.write(encode_record(page, date, level))
        n_bytes = file.tell()
    manifest_row = {
        "path": f"{folder}/{filename}",
        "n_records": n_records,
        "n_bytes": n_bytes,
    }
    yield pa.RecordBatch.from_pylist([manifest_row])


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = _resolve_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            for record in WarcReader(file, path).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_record_to_row(split["path"], record))
                n_bytes += len(record.block)
                if n_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_headers(record.block) if is_http else ({}, record.block)
    )
    is_revisit = headers["warc-type"] == "revisit"
    url = headers.get("warc-target-uri")
    return {
        "path": path,
        "offset": record.start,
        "record_type": headers["warc-type"],
        "headers": list(headers.items()),
        "url": None if url == NO_URL else url,
        "page_id": _parse_int(headers.get("page-id", "")),
        "refers_to": _parse_int(headers.get("refers-to-page-id", "")),
        "payload_bytes": (
            _parse_int(http_headers.get("content-length", ""))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _parse_int(value: str) -> int | None:
    return int(value) if value.removeprefix("-").isdecimal() else None
