"""Materialize intermediate results in the cluster's shared checkpoint directory.

Checkpoints survive executor loss and truncate lineage, so a failure late in a job does not trigger
recomputation from the raw log, and query plans do not grow across iterations.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from affinery.sources.files import FileSystemClient

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass
class ScratchScope:
    """Tracks the intermediate tables created within a `scratch_scope` block."""

    outer: ScratchScope | None
    paths: list[str] = field(default_factory=list)

    @contextmanager
    def keeping(self) -> Iterator[None]:
        """Assign tables created in this block to the parent scope so they outlive this one."""
        token = _active_scope.set(self.outer)
        try:
            yield
        finally:
            _active_scope.reset(token)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows` in the parent scope so the result survives this scope's cleanup."""
        with self.keeping():
            return materialize_columns(rows)


_active_scope: ContextVar[ScratchScope | None] = ContextVar("scratch", default=None)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[ScratchScope]:
    """Track intermediate tables created by this thread in the block and delete them on exit.

    Write or `keep` any results before exiting. Within the block, Spark also deletes each step's
    shuffle files once its output is materialized, limiting shuffle disk usage to a single step.
    """
    scope = ScratchScope(_active_scope.get())
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    token = _active_scope.set(scope)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield scope
    finally:
        _active_scope.reset(token)
        if previous_cleanup != "true":
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_cleanup)
        if scope.paths:
            fs = FileSystemClient(spark, scope.paths[0])
            for path in scope.paths:
                fs.remove(path)


def ensure_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="affinery-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    path = f"{ensure_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    if scope := _active_scope.get():
        scope.paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    ensure_checkpoint_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if scope := _active_scope.get():
        scope.paths.append(
            checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed


def materialize_columns(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `rows` as Parquet, for large DataFrames that are read multiple times.

    Parquet allows column pruning and dictionary-encodes repeated values. For small tables,
    `materialize` is faster.
    """
    path = scratch_path(rows.sparkSession, "columns")
    # By default, Parquet buffers 100 rows before checking the page size, regardless of how wide
    # the rows are.
    rows.write.option("parquet.page.size.row.check.min", 1).parquet(
        path, compression=compression
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    /,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` with `materialize_fn` and compute aggregate `metrics` in the same pass.

    Metrics are observed in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize_fn(rows.observe(observation, *metric_exprs)), observation.get
