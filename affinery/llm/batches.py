"""Utilities for running vectorized code over a DataFrame's Arrow batches in size-limited chunks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from affinery.llm.arrays import RaggedArray, split_into_runs, slice_by_weight

# Bytes of text per chunk. Small chunks keep arrays in the CPU cache; large chunks amortize work
# done once per distinct word. An oversized text gets its own chunk and is never split.
SMALL_CHUNK_BYTES = 2**20
LARGE_CHUNK_BYTES = 4 * 2**20

# A task holds several off-heap copies of an Arrow batch, so Spark's 64 MB default is too large.
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20


def byte_lengths(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_text_size(texts: pa.Array, step_bytes: int) -> Iterator[slice]:
    """Return similarly sized slices of at most `step_bytes`, unless a single text exceeds it."""
    sizes = byte_lengths(texts)
    total = int(sizes.sum(dtype=np.int64))
    target_bytes = total // max(math.ceil(total / step_bytes), 1) + int(
        sizes.max(initial=0)
    )
    return slice_by_weight(sizes, min(step_bytes, target_bytes))


def split_batches(
    batches: Iterator[pa.RecordBatch], step_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for chunk in slice_by_text_size(batch["text"], step_bytes):
            yield batch[chunk]


def map_texts(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` with an Arrow batch size suited to text data."""
    _limit_arrow_batch_size(rows)
    return rows.mapInArrow(func, schema)


def apply_text_kernel(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    step_bytes: int = SMALL_CHUNK_BYTES,
) -> Column:
    """Apply an array-to-array `kernel` to chunks of the `text` column as an Arrow UDF."""
    _limit_arrow_batch_size(docs)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_text_size(texts, step_bytes):
                yield kernel(texts[chunk])

    # Mark the UDF nondeterministic so Catalyst cannot copy it into a later filter and run it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()("text")


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    """Lower the session's Arrow batch size limit unless it is explicitly configured."""
    if rows.sparkSession.conf.get(BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(BATCH_BYTES_KEY, BATCH_BYTES)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine named arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def pack_by_shard(shards: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's values as binary into one row per shard, preserving input order.

    Per-row overhead dominates when shuffling fixed-width numbers, so packing reduces the cost.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    groups = split_into_runs(shards[order].astype(np.int64))
    packed_columns = {
        name: groups.with_values(values[order]).to_binary().cast(pa.binary())
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": groups.values[groups.starts], **packed_columns})


def unpack_values(
    packed: pa.Array | pa.ChunkedArray, dtype: type[np.generic]
) -> np.ndarray:
    """Unpack a binary column into a flat array of `dtype`."""
    return RaggedArray.from_binary(packed, dtype).values


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, step_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch by `text` size without splitting any group. Input must be sorted by `key`."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        groups = split_into_runs(batch[key].to_numpy())
        group_sizes = groups.with_values(byte_lengths(batch["text"])).sums()
        for chunk in slice_by_weight(group_sizes[:-1], step_bytes):
            yield batch[groups.offsets[chunk.start] : groups.offsets[chunk.stop]]
        carryover = [batch[groups.offsets[-2] :]]
    yield from carryover
