"""Tests for versioned tables with atomic commits."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from affinery.sources import versioned
from affinery.sources.files import FileSystemClient
from affinery.sources.versioned import VersionedTable
from tests.support import rows


@pytest.fixture
def frame(spark):
    return lambda **values: spark.createDataFrame(
        list(values.items()), "key string, value int"
    )


def test_reading_table_without_commits_raises(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path, frame):
    table = VersionedTable(spark, str(tmp_path))
    table.append(frame(a=1))
    table.append(frame(b=2), tag="day-2025.04.01")
    snapshot_df = table.read()
    table.replace(frame(c=3))

    reopened = VersionedTable(spark, str(tmp_path))
    assert rows(reopened.read()) == [("c", 3)]
    assert rows(snapshot_df) == [("a", 1), ("b", 2)]
    assert reopened.has("day-2025.04.01")
    assert not reopened.has("day-2025")
    assert [Path(folder).is_dir() for folder in reopened.superseded_folders()] == [
        True,
        True,
    ]


def test_compaction_preserves_rows_and_tags(spark, tmp_path, frame):
    table = VersionedTable(spark, str(tmp_path))
    table.append(frame(a=1), "first")
    table.append(frame(a=1), "second")
    table.compact()
    assert rows(table.read()) == [("a", 1), ("a", 1)]
    assert table.has("first")
    assert len(table.superseded_folders()) == 2


def test_failed_write_is_not_visible_to_readers(spark, tmp_path, frame):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(frame(a=1))
    failing_df = frame(a=2, b=3).where(
        F.assert_true(F.col("key") == "a", "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df, tag="second")
    reopened = VersionedTable(spark, str(tmp_path))
    assert rows(reopened.read()) == [("a", 1)]
    assert not reopened.has("second")


@pytest.mark.parametrize("max_pending", [2, 32])
def test_upserts_insert_update_and_delete(
    spark, tmp_path, frame, monkeypatch, max_pending
):
    monkeypatch.setattr(versioned, "MAX_PENDING_UPSERTS", max_pending)
    table = VersionedTable(spark, str(tmp_path), ["key"])
    is_deleted = F.col("value").isNull()
    table.upsert(frame(a=1, b=1, c=1, d=1))
    table.upsert(frame(a=2, b=None, c=None, e=2), "first", delete_where=is_deleted)
    table.upsert(frame())
    table.upsert(frame(a=3, c=3))
    reopened = VersionedTable(spark, str(tmp_path), ["key"])
    assert dict(rows(reopened.read())) == {"a": 3, "c": 3, "d": 1, "e": 2}
    assert reopened.has("first")
    assert bool(reopened.superseded_folders()) == (max_pending == 2)


def test_rejects_invalid_write_modes_and_tags(spark, tmp_path, frame):
    with pytest.raises(ValueError, match="keys"):
        VersionedTable(spark, str(tmp_path)).upsert(frame(a=1))
    with pytest.raises(ValueError, match="upsert"):
        VersionedTable(spark, str(tmp_path), ["key"]).append(frame(a=1))
    with pytest.raises(ValueError, match="tag"):
        VersionedTable(spark, str(tmp_path)).replace(frame(a=1), tag="a/b")


@pytest.mark.parametrize("keys", [[], ["id"]], ids=["appends", "upserts"])
def test_concurrent_compaction_does_not_lose_or_duplicate_rows(spark, tmp_path, keys):
    def open_table():
        return VersionedTable(spark, str(tmp_path), keys)

    write = open_table().upsert if keys else open_table().append
    write(spark.range(0, 1))
    write(spark.range(1, 2))
    stale_table = open_table()
    open_table().compact()
    open_table().compact()
    write(spark.range(2, 3))
    stale_table.compact()
    assert rows(open_table().read()) == [(0,), (1,), (2,)]
    assert len(open_table().superseded_folders()) == 2


def test_ignores_unrelated_files_in_commit_log(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    (tmp_path / "commits" / "notes.txt").touch()
    assert rows(VersionedTable(spark, str(tmp_path)).read()) == [(0,)]


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    first_writer, second_writer = (
        VersionedTable(spark, str(tmp_path)) for _ in range(2)
    )
    first_writer.append(spark.range(2), "batch-0")
    with pytest.raises(FileExistsError, match="version 1"):
        second_writer.append(spark.range(2), "batch-0")
    second_writer.refresh()
    assert second_writer.has("batch-0")
    assert rows(second_writer.read()) == [(0,), (1,)]


def test_upserted_table_rejects_mismatched_keys(spark, tmp_path, frame):
    table = VersionedTable(spark, str(tmp_path), ["key", "value"])
    table.upsert(frame(a=1))
    table.upsert(frame(a=2))
    with pytest.raises(ValueError, match="its keys"):
        VersionedTable(spark, str(tmp_path), ["key"]).compact()


def test_opening_table_does_not_scan_full_commit_log(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    commit_text = (tmp_path / "commits" / "1.commit").read_text()
    for version in range(2, 5001):
        (tmp_path / "commits" / f"{version}.commit").write_text(commit_text)
    with patch.object(
        FileSystemClient, "exists", autospec=True, side_effect=FileSystemClient.exists
    ) as mock_exists:
        table = VersionedTable(spark, str(tmp_path))
        assert (table.version, rows(table.read())) == (5000, [(0,)])
    assert mock_exists.call_count < 50
