"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.sources.files import FileSystemClient

# Number of upserts that can accumulate before they are compacted into a new snapshot.
MAX_PENDING_UPSERTS = 32

# Number of recent commits to search when looking up a tag.
REMEMBERED_TAGS = 64


class Commit(NamedTuple):
    """Metadata for a committed write, as stored in its marker file."""

    kind: str
    folder: str
    tag: str
    keys: list[str]


class VersionedTable:
    """A single-writer, multi-reader table stored at `path`.

    Each write goes to a new directory under `data/` and is committed once a marker file under
    `commits/` references it. Markers are named by version only, so a second writer of the same
    version fails. Data is never overwritten, and an interrupted write leaves the table unchanged.
    A `tag` identifies the input of a write and acts as an idempotency key, letting a restarted job
    skip committed input. An instance sees its own commits and those that existed when it was
    created or last refreshed.

    Use `append` for tables without `keys` and `upsert` for tables with `keys`.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._files = FileSystemClient(spark, path)
        self.version = 0
        self._known_commits: dict[str, Commit] = {}
        self._own_folders: list[str] = []
        self.refresh()

    def refresh(self) -> None:
        """Advance to the latest commit, using exponential search to avoid a directory listing."""
        step = 1
        while step:
            if self._files.exists(self._marker(self.version + step)):
                self.version, step = self.version + step, 2 * step
            else:
                step //= 2

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version > 0

    def has(self, tag: str) -> bool:
        """Return whether any of the last REMEMBERED_TAGS commits has this tag."""
        versions = range(self.version, 0, -1)[:REMEMBERED_TAGS]
        return any(
            self._commit_at(self._marker(version)).tag == tag for version in versions
        )

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        return self.stored_rows()

    def stored_rows(self) -> DataFrame:
        """Return the current rows in their storage schema, with pending upserts merged in."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        commits = self._live_commits()
        upserts = [commit for commit in commits if commit.kind == "upsert"]
        base = self.spark.read.parquet(
            *(self._folder(c) for c in commits if c.kind != "upsert")
        )
        if not upserts:
            return base
        if set(upserts[0].keys) != set(self.keys):
            raise ValueError(
                f"Open the table at {self.path} with its keys, {upserts[0].keys}"
            )
        changes = self.spark.read.parquet(*map(self._folder, upserts))
        latest = changes.groupBy(*self.keys).agg(
            F.max_by(F.struct("*"), "_version").alias("row")
        )
        upserted = (
            latest.where(~F.col("row._deleted")).select("row.*").select(base.columns)
        )
        return upserted.unionByName(base.join(changes, self.keys, "left_anti"))

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Replace the table's contents with `rows`."""
        self._commit(rows, "replace", tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append `rows` to a table without keys."""
        if self.keys:
            raise ValueError(
                f"The table at {self.path} has keys; upsert into it instead"
            )
        self._commit(rows, "append", tag)

    def upsert(
        self, rows: DataFrame, tag: str = "", delete_where: Column | None = None
    ) -> None:
        """Insert or update one row per key, or delete the key where `delete_where` is true.

        Only the given rows are written; `read` merges them with existing data (merge-on-read).
        """
        if not self.keys:
            raise ValueError(f"Open the table at {self.path} with its keys")
        is_deleted = (
            F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if not self.exists():
            self.replace(rows.where(~is_deleted), tag)
            return
        version = F.lit(self.version + 1).cast("long")
        self._commit(
            rows.withColumns({"_version": version, "_deleted": is_deleted}),
            "upsert",
            tag,
        )
        self.compact(max_folders=MAX_PENDING_UPSERTS)

    def compact(self, max_folders: int = 1) -> None:
        """Compact into a single snapshot if a read would scan more than `max_folders` directories.

        The snapshot reuses the version it was read at instead of creating a new one, so another
        job can compact the table concurrently with the writer.
        """
        if len(self._live_commits()) > max_folders:
            self._commit(self.stored_rows(), "compact", "")

    def superseded_folders(self) -> list[str]:
        """List data directories referenced only by older versions, for use by a retention job."""
        live_commits = self._live_commits()
        versions = range(1, self.version + 1)
        markers = (
            self._marker(v, is_copy) for v in versions for is_copy in (False, True)
        )
        commits = filter(None, map(self._commit_at, markers))
        folders = (
            self._folder(commit) for commit in commits if commit not in live_commits
        )
        return [folder for folder in folders if self._files.exists(folder)]

    def remove_own_history(self) -> None:
        """Delete directories written by this instance that the current version does not use."""
        live_folders = set(map(self._folder, self._live_commits()))
        for folder in self._own_folders:
            if folder not in live_folders:
                self._files.remove(folder)

    def _commit(self, rows: DataFrame, kind: str, tag: str) -> None:
        if not re.fullmatch(r"[\w.-]*", tag):
            raise ValueError(
                f"A tag may hold letters, digits, '_', '.' and '-', got {tag!r}"
            )
        commit = Commit(kind, uuid.uuid4().hex, tag, self.keys)
        is_copy = kind == "compact"
        version = self.version if is_copy else self.version + 1
        self._own_folders.append(self._folder(commit))
        rows.write.parquet(self._folder(commit))
        committed = self._files.create_once(
            self._marker(version, is_copy), json.dumps(commit)
        )
        if not (committed or is_copy):
            raise FileExistsError(
                f"Another writer has committed version {version} of {self.path}"
            )
        self.version = version

    def _live_commits(self) -> list[Commit]:
        """Return commits, newest first, back to and including the latest full snapshot."""
        commits = []
        for version in range(self.version, 0, -1):
            compaction = self._commit_at(self._marker(version, is_copy=True))
            commits.append(compaction or self._commit_at(self._marker(version)))
            if commits[-1].kind in ("replace", "compact"):
                break
        return commits

    def _commit_at(self, marker: str) -> Commit | None:
        if marker not in self._known_commits and self._files.exists(marker):
            self._known_commits[marker] = Commit(
                *json.loads(self._files.first_line(marker))
            )
        return self._known_commits.get(marker)

    def _marker(self, version: int, is_copy: bool = False) -> str:
        return f"{self.path}/commits/{version}.{'compact' if is_copy else 'commit'}"

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/data/{commit.folder}"
