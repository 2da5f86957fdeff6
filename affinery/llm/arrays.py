"""Ragged arrays backed by flat NumPy buffers, and hashing utilities for them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

# Constants from the public-domain SplitMix64 generator.
HASH_BASE = 0x9E3779B97F4A7C15
MIX_MULTIPLIER_1 = 0xBF58476D1CE4E5B9
MIX_MULTIPLIER_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def concatenate(cls, arrays: list[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays."""
        values, lengths = zip(*((array.values, array.lengths) for array in arrays))
        return cls.of_lengths(np.concatenate(values), np.concatenate(lengths))

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8
    ) -> RaggedArray:
        """Reinterpret an Arrow string or binary column as `dtype`. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
        return cls(values, (offsets - offsets[0]) // np.dtype(dtype).itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each row."""
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.starts, self.lengths)

    def with_values(self, values: np.ndarray) -> RaggedArray:
        """Return a ragged array with the given values and the same row offsets."""
        return RaggedArray(values, self.offsets)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Select rows by index, in the given order."""
        lengths = self.lengths[indices]
        return RaggedArray.of_lengths(
            self.values[concat_ranges(self.starts[indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for empty rows."""
        is_nonempty = self.lengths > 0
        nonempty_sums = np.add.reduceat(self.values, self.starts[is_nonempty])
        sums = np.zeros(len(self), nonempty_sums.dtype)
        sums[is_nonempty] = nonempty_sums
        return sums

    def distinct(self) -> tuple[np.ndarray, RaggedArray]:
        """Dictionary-encode the rows and return `(indices, distinct_rows)`."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.indices.to_numpy(), RaggedArray.from_binary(
            encoded.dictionary, self.values.dtype
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each row that is stable across processes."""
        rows = self.to_binary().to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, rows), np.uint64, len(rows))

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array containing each row's raw bytes."""
        values = np.ascontiguousarray(self.values)
        byte_width = values.itemsize * int(np.prod(values.shape[1:]))
        buffers = [
            None,
            pa.py_buffer(self.offsets * byte_width),
            pa.py_buffer(values.reshape(-1)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_list(self) -> pa.ListArray:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_into_runs(*columns: np.ndarray) -> RaggedArray:
    """Split the first column into runs, starting a new run wherever any column changes value."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return RaggedArray(columns[0], np.flatnonzero(is_boundary))


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to `limit`. Oversized elements get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on every input bit."""
    keys = keys.astype(np.uint64)
    for shift, multiplier in ((30, MIX_MULTIPLIER_1), (27, MIX_MULTIPLIER_2)):
        keys ^= keys >> shift
        keys *= multiplier
    keys ^= keys >> 31
    return keys


def window_starts(rows: RaggedArray, width: int) -> RaggedArray:
    """Return the start offsets in `rows.values` of each row's sliding windows of size `width`."""
    counts = np.maximum(rows.lengths - width + 1, 0)
    return RaggedArray.of_lengths(concat_ranges(rows.starts, counts), counts)


def window_hashes(rows: RaggedArray, width: int) -> RaggedArray:
    """Compute a 64-bit polynomial hash of every sliding window of size `width` in each row."""
    starts = window_starts(rows, width)
    hashes = _polynomial_hashes(rows.values.astype(np.uint64, copy=False), width).take(
        starts.values
    )
    hashes *= HASH_BASE
    hashes += width * MIX_MULTIPLIER_1 * HASH_BASE**width % 2**64
    return starts.with_values(hashes)


def window_coverage(starts: RaggedArray, width: int) -> np.ndarray:
    """Count the positions per row covered by windows of size `width`, given ascending `starts`."""
    newly_covered = np.minimum(np.diff(starts.values, prepend=0), width)
    newly_covered[starts.starts[starts.lengths > 0]] = width
    return starts.with_values(newly_covered).sums()


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode rows as zero-based integer codes, one per distinct row in order of appearance."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(matrix).reshape(-1))
    rows = pa.Array.from_buffers(row_type, len(matrix), [None, data])
    return rows.dictionary_encode().indices.to_numpy()


def _polynomial_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each window as a polynomial in HASH_BASE. Even widths combine two half-window hashes."""
    if width == 1:
        return values
    suffix_width = 1 if width % 2 else width // 2
    prefix_hashes = _polynomial_hashes(values, width - suffix_width)
    suffix_hashes = (values if width % 2 else prefix_hashes)[width - suffix_width :]
    hashes = prefix_hashes[: len(suffix_hashes)] * pow(HASH_BASE, suffix_width, 2**64)
    hashes += suffix_hashes
    return hashes
