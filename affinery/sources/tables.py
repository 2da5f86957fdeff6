"""Batch and streaming Parquet readers, and helpers for building small metric tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Limit the input per micro-batch so that a backlog is processed in resumable increments.
MAX_BYTES_PER_BATCH = 64 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes: int | None = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a Parquet table's existing and new files, up to `max_bytes` per micro-batch."""
    return (
        spark.readStream.schema(read_table(spark, data_dir, name).schema).options(
            **batch_size_options(max_bytes)
        )
        # The file source only accepts a single file as a glob pattern, hence the braces.
        .parquet(f"{data_dir}/{{{name}.parquet}}")
    )


def batch_size_options(max_bytes: int | None) -> dict[str, int]:
    """Return file source options that limit micro-batch size. No limit if `max_bytes` is unset."""
    return {"maxBytesPerTrigger": max_bytes} if max_bytes else {}


def require_columns(columns: Sequence[str], required: Iterable[str]) -> None:
    """Raise a ValueError listing any missing `required` columns. Matching is case-insensitive."""
    present = {name.lower() for name in columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"Missing key column: {', '.join(missing)}")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literal expressions, avoiding the need for a Python worker."""
    structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(structs.cast(f"array<struct<{schema}>>"))
    )
