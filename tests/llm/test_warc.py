"""Tests for WARC round trips, format compliance and reads with arbitrary split sizes."""

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from affinery.llm.warc import _arrow_uri, _open_atomic, read_warc, write_warc
from affinery.llm.warc_records import WarcReader
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, table
from tests.support import Stopped, before_storing, to_sorted_tuples, rows

PAGE_SCHEMA = "page_id long, url string, html string"
LONG_HTML = "<p>" + "é" * 48 + "!"


def make_gzip_member(block, level=6):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_blocks_by_split(data, split_bytes):
    offsets = range(0, len(data), split_bytes)
    splits = (
        WarcReader(pa.BufferReader(data), "test").records(offset, offset + split_bytes)
        for offset in offsets
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize(
    ("for_spark", "for_arrow"),
    [
        ("s3a://crawls/may/part-0.warc.gz", "s3://crawls/may/part-0.warc.gz"),
        (
            "hdfs://host:8020/new folder/100%#1",
            "hdfs://host:8020/new%20folder/100%25%231",
        ),
    ],
)
def test_converts_spark_paths_to_arrow_uris(for_spark, for_arrow):
    assert _arrow_uri(for_spark) == for_arrow


def test_round_trip_stores_long_duplicates_as_revisits_of_min_id(
    spark, tmp_path, either_join
):
    # Synthetic edge cases: a payload that looks like a WARC record, and a URL that attempts
    # header injection.
    fake_record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        fake_record,
        generate_text(1, 200_000),
        LONG_HTML[:-1],
        LONG_HTML[:-1],
    ]
    pages = [
        (100 + i, f"https://example.org/{i}", text) for i, text in enumerate(texts)
    ]
    duplicates = [
        (9, "u", LONG_HTML),
        (-3, None, LONG_HTML),
        (-3, None, LONG_HTML),
        (None, "a\r\nPage-ID: 1", LONG_HTML),
    ]
    output_dir = str(tmp_path / "new folder")
    files_df = write_warc(table(spark, pages + duplicates, PAGE_SCHEMA), output_dir)
    assert files_df.agg(F.sum("n_records")).first()[0] == len(pages + duplicates)

    payloads = [
        (page_id, url, (html or "").encode())
        for page_id, url, html in pages + duplicates[1:3]
    ]
    expected = [(*page, len(page[2]), "response", None) for page in payloads]
    expected += [(9, "u", None, 100, "revisit", -3)]
    expected += [(None, "a%0D%0APage-ID:%201", None, 100, "revisit", -3)]
    columns = ["page_id", "url", "payload", "payload_bytes", "record_type", "refers_to"]
    for split_bytes in (3_000, 2**30):
        assert rows(
            read_warc(spark, output_dir, split_bytes).select(columns)
        ) == to_sorted_tuples(expected)


def test_archive_is_valid_gzip_with_standard_headers(spark, tmp_path):
    pages_df = table(spark, [(1, "u", LONG_HTML), (2, "v", LONG_HTML)], PAGE_SCHEMA, 1)
    output_dir = tmp_path / "warc"
    write_warc(pages_df, str(output_dir), date=datetime(2025, 4, 1, tzinfo=UTC))
    [archive_path] = output_dir.iterdir()
    assert gzip.decompress(archive_path.read_bytes()).count(b"WARC/1.1\r\n") == 2
    records_df = read_warc(spark, str(archive_path)).sort("page_id")
    response, revisit = (row.headers for row in records_df.collect())
    assert (
        revisit["warc-refers-to"]
        == response["warc-record-id"]
        != revisit["warc-record-id"]
    )
    assert (
        revisit["warc-payload-digest"]
        == f"sha256:{hashlib.sha256(LONG_HTML.encode()).hexdigest()}"
    )
    assert response["warc-date"] == "2025-04-01T00:00:00Z"
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path / "warc")).count() == 0
    )
    assert read_warc(spark, str(tmp_path / "warc")).count() == 0


def test_task_retry_after_write_does_not_duplicate_records(spark, tmp_path):
    @F.udf("boolean")
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return True

    pages_df = table(
        spark, [(i, "u", generate_text(i % 20)) for i in range(30)], PAGE_SCHEMA
    )
    with before_storing(
        spark, lambda df: df.where(fail_first_attempt.asNondeterministic()())
    ):
        write_warc(pages_df, str(tmp_path / "warc"))
    records_df = read_warc(spark, str(tmp_path / "warc"))
    assert rows(records_df.select("page_id")) == rows(pages_df.select("page_id"))


def test_failed_atomic_write_removes_temp_file_and_preserves_committed_file(tmp_path):
    with _open_atomic(f"file:{tmp_path}", "part") as file:
        file.write(b"whole")
    with pytest.raises(Stopped), _open_atomic(f"file:{tmp_path}", "part") as file:
        file.write(b"half")
        raise Stopped
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "part": b"whole"
    }


def test_reads_each_record_exactly_once_for_any_split_size():
    blocks = [
        b"",
        b"one",
        random.Random(1).randbytes(300),
        b"\x1f\x8b\x08" * 9,
        b"last",
    ]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    for split_bytes in range(1, len(data) + 2, 3):
        assert read_blocks_by_split(data, split_bytes) == blocks


@pytest.mark.parametrize("n_inner", [3, 1500])
def test_archive_nested_in_payload_is_not_parsed_as_records(n_inner):
    nested_archive = b"".join(make_gzip_member(b"inner %d" % i) for i in range(n_inner))
    blocks = [b"first", nested_archive, b"last"]
    data = b"".join(make_gzip_member(block, level=0) for block in blocks)
    assert read_blocks_by_split(data, len(data) // 7) == blocks


@pytest.mark.parametrize("split_bytes", [50, 333, 10**6])
@pytest.mark.parametrize("damage", ["flipped", "cut short"])
def test_corrupt_archive_raises_instead_of_skipping_records(split_bytes, damage):
    members = [make_gzip_member(b"record %d" % i) for i in range(20)]
    # Simulate a gzip member with a bad checksum, or a truncated file.
    if damage == "flipped":
        members[11] = members[11][:-8] + bytes(8)
    else:
        members[-1] = members[-1][:-5]
    with pytest.raises(ValueError, match="no valid WARC record"):
        read_blocks_by_split(b"".join(members), split_bytes)
