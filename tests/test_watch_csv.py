"""Tests for reading and restoring CSV exports."""

import gzip
from datetime import datetime

import pytest

from affinery.sources.watch_csv import (
    read_events_csv,
    read_watch_csv,
    restore_csv_files,
)
from tests.support import rows


def write(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(folder)


def test_parses_quotes_blanks_and_ragged_records(spark, tmp_path):
    # Synthetic records with missing fields, extra fields or unusual quoting.
    lines = [
        '007,"a ""q"", b"',
        '7,""',
        "",
        "8,",
        '9," "',
        "10,x,extra",
        "11",
        '12,"a\\"',
        "#13,é",
    ]
    path = write(tmp_path, "a.csv", "u,c", *lines)
    assert dict(rows(read_events_csv(spark, path, "u string, c string"))) == {
        "007": 'a "q", b',
        "7": None,
        "8": None,
        "9": " ",
        "10": "x",
        "11": None,
        "12": "a\\",
        "#13": "é",
    }


def test_one_mismatched_value_in_any_file_widens_inferred_type(spark, tmp_path):
    header = "small,large,huge,real,time,flag,day,mixed,blank"
    write(tmp_path, "a.csv", header, "007,1,1,1,2025-01-31 23:59:00,TRUE,2025-01-31,1,")
    path = write(tmp_path, "b.csv", header, f"7,{2**31},{2**64},1.5,,false,,n/a,")
    types = ["int", "bigint", "double", "double", "timestamp", "boolean"] + [
        "string"
    ] * 3
    assert read_events_csv(spark, path).dtypes == list(
        zip(header.split(","), types, strict=True)
    )


def test_columns_are_resolved_by_header_and_malformed_values_become_null(
    spark, tmp_path
):
    header = "OS,category_name,watch_seconds,hash_watcher_id,played_at,note"
    lines = ["x,Kids,n/a,007,2025-03-09 02:30:00,1", "y,Art,5,8,soon"]
    path = write(tmp_path, "a.csv", header, *lines)
    events_df = read_watch_csv(spark, path)
    assert events_df.columns == header.lower().split(",")
    assert rows(events_df) == [
        ("x", "Kids", None, "007", datetime(2025, 3, 9, 2, 30), "1"),
        ("y", "Art", 5, "8", None, None),
    ]


@pytest.mark.parametrize("infer_types", [False, True])
def test_header_missing_key_column_raises(spark, tmp_path, infer_types):
    path = write(tmp_path, "a.csv", "hash_watcher_id,genre", "u1,Kids")
    with pytest.raises(ValueError, match="category_name"):
        read_watch_csv(spark, path, infer_types=infer_types)


def test_files_with_different_headers_are_not_read_by_position(spark, tmp_path):
    write(tmp_path, "a.csv", "hash_watcher_id,category_name", "u1,Kids")
    path = write(tmp_path, "b.csv", "category_name,hash_watcher_id", "Kids,u2")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_watch_csv(spark, path).collect()


def test_empty_folder_returns_no_records(spark, tmp_path):
    assert read_watch_csv(spark, str(tmp_path)).count() == 0


def test_restores_archived_lines_verbatim_as_part_files_with_headers(spark, tmp_path):
    records = [f' {i},"x ""{i}"", \\ é" ' for i in range(10)] + [""]
    archive = [
        ("a b.csv", i, line) for i, line in enumerate(["u,c", *records], start=1)
    ]
    archive.append(("_bare.csv", 1, "u,c"))
    lines_df = spark.createDataFrame(
        archive[::-1], "file_name string, line_no long, line_text string"
    )
    folder = tmp_path / "files"
    restore_csv_files(lines_df, str(folder), lines_per_part=5)

    files = sorted(folder.glob("file_name=a*/*/*.txt"))
    parts = [file.read_text(encoding="utf-8").splitlines() for file in files]
    assert [part[0] for part in parts] == ["u,c"] * 3
    assert [line for part in parts for line in part[1:]] == records
    assert read_events_csv(spark, str(folder)).count() == 10


def test_repeated_header_is_read_as_data_and_widens_types(spark, tmp_path):
    events_df = read_events_csv(
        spark, write(tmp_path, "a.csv", "x,y.z", "1,2", "x,y.z", "3,4")
    )
    assert events_df.dtypes == [("x", "string"), ("y.z", "string")]
    assert events_df.count() == 3


def test_java_literals_are_not_parsed_as_numbers(spark, tmp_path):
    header = "hash_watcher_id,category_name,playback_speed,volume"
    path = write(
        tmp_path, "a.csv", header, "a,Kids,2f,1e3", "b,Kids,1.5d,.5", "c,Kids,1.25,-2."
    )
    inferred_types = read_events_csv(spark, path).dtypes
    assert inferred_types[2:] == [("playback_speed", "string"), ("volume", "double")]
    speeds_df = read_watch_csv(spark, path).select("hash_watcher_id", "playback_speed")
    assert rows(speeds_df) == [("a", None), ("b", None), ("c", 1.25)]


@pytest.mark.parametrize("name", ["0 first.csv", "second.csv.gz"])
def test_error_reports_key_column_missing_from_one_file(spark, tmp_path, name):
    path = write(tmp_path, "a.csv", "hash_watcher_id,category_name", *["u1,Kids"] * 50)
    invalid_csv = b"hash_watcher_id,genre\nu2,Art\n"
    (tmp_path / name).write_bytes(
        gzip.compress(invalid_csv) if name.endswith(".gz") else invalid_csv
    )
    with pytest.raises(ValueError, match="category_name"):
        read_watch_csv(spark, path)
