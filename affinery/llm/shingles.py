"""Text shingling: MinHash signatures, LSH band keys and exact set intersection sizes."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from affinery.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    factorize_rows,
    lengths_to_offsets,
    split_into_runs,
    mix64,
    slice_by_weight,
    window_hashes,
    window_starts,
)
from affinery.llm.text import to_code_points, tokenize_by_whitespace

# Pads texts shorter than one shingle. Never collides with a code point or word ID.
PADDING_VALUE = 2**32 - 1

# Number of shingles permuted per chunk, small enough to fit in the CPU cache.
SIGNATURE_CHUNK_SIZE = 2**15
OVERLAP_CHUNK_WORDS = 2**17


@dataclass(frozen=True)
class Shingling:
    """Represents a text as its set of shingles: n-grams of `width` words or characters.

    A text shorter than `width` yields a single shingle, and an empty text yields none. Words are
    split on ASCII whitespace, and only ASCII letters in them are lowercased.
    """

    unit: Literal["word", "character"]
    width: int

    def signatures(self, texts: pa.Array, n_hashes: int, seed: int) -> np.ndarray:
        """Compute MinHash signatures using `n_hashes` permutations, one row per text."""
        symbols = self._hashed_symbols(texts)
        multipliers = (
            mix64(np.arange(1, n_hashes + 1) + (seed << 32)).astype(np.uint32) | 1
        )
        min_hashes = np.zeros((n_hashes, len(symbols)), np.uint32)
        non_empty = np.flatnonzero(symbols.lengths)
        offsets = np.append(symbols.starts[non_empty], len(symbols.values))
        for chunk_slice in slice_by_weight(np.diff(offsets), SIGNATURE_CHUNK_SIZE):
            bounds = offsets[chunk_slice.start : chunk_slice.stop + 1]
            chunk = RaggedArray(
                symbols.values[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            shingles = window_hashes(chunk, self.width)
            hashes = mix64(shingles.values).astype(np.uint32) | 1
            starts = shingles.starts
            permuted = np.empty_like(hashes)
            chunk_mins = np.empty((n_hashes, len(chunk)), np.uint32)
            for multiplier, row in zip(multipliers, chunk_mins):
                np.minimum.reduceat(
                    np.multiply(hashes, multiplier, out=permuted), starts, out=row
                )
            min_hashes[:, non_empty[chunk_slice]] = chunk_mins
        return min_hashes.T

    def sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingle set as collision-free IDs, comparable only within one call."""
        symbols = (
            tokenize_by_whitespace(texts).ids
            if self._by_word
            else to_code_points(texts)
        )
        symbols = self._filled(symbols.with_values(symbols.values.astype(np.uint32)))
        starts = window_starts(symbols, self.width)
        if not len(starts.values):
            return starts
        shingle_ids = factorize_rows(
            sliding_window_view(symbols.values, self.width)[starts.values]
        )
        key_runs = split_into_runs(np.sort(starts.owners() << 32 | shingle_ids))
        unique_keys = key_runs.values[key_runs.starts]
        text_ids = unique_keys >> 32
        shingle_ids = unique_keys & (2**32 - 1)
        return RaggedArray.of_lengths(
            shingle_ids, np.bincount(text_ids, minlength=len(starts))
        )

    def hashed_sets(self, texts: pa.Array) -> RaggedArray:
        """Return each text's shingle set as 64-bit hashes that are stable across calls."""
        shingles = window_hashes(self._hashed_symbols(texts), self.width)
        hashes = shingles.values.view(np.int64)
        text_ids = shingles.owners()
        runs = split_into_runs(hashes[np.lexsort((hashes, text_ids))], text_ids)
        return RaggedArray(
            runs.values[runs.starts], np.searchsorted(runs.starts, shingles.offsets)
        )

    @property
    def _by_word(self) -> bool:
        return self.unit == "word"

    def _hashed_symbols(self, texts: pa.Array) -> RaggedArray:
        return self._filled(
            tokenize_by_whitespace(texts).hashes()
            if self._by_word
            else to_code_points(texts)
        )

    def _filled(self, symbols: RaggedArray) -> RaggedArray:
        pad_lengths = np.where(
            symbols.lengths > 0, np.maximum(self.width - symbols.lengths, 0), 0
        )
        if not pad_lengths.any():
            return symbols
        values = np.insert(
            symbols.values, np.repeat(symbols.offsets[1:], pad_lengths), PADDING_VALUE
        )
        return RaggedArray.of_lengths(values, symbols.lengths + pad_lengths)


@dataclass(frozen=True)
class Banding:
    """LSH banding: two texts are candidates if all `rows` hashes match in any of the `bands`."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, texts: pa.Array, shingling: Shingling) -> np.ndarray:
        """Compute LSH bucket keys, with one row per text and one column per band."""
        signatures = shingling.signatures(texts, self.bands * self.rows, seed=0)
        keys = np.tile(mix64(np.arange(1, self.bands + 1)), (len(texts), 1))
        for row in range(self.rows):
            keys = (keys + signatures[:, row :: self.rows]) * HASH_BASE
        return mix64(keys).view(np.int64)


def intersection_sizes(
    sets: RaggedArray, group_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the exact size of `sets[left[i]] & sets[right[i]]` for pairs within the same group.

    `group_ids` numbers consecutive runs of sets. Each set is encoded as a bitmap over the shingles
    that occur more than once in its group, so intersecting a pair takes a few bitwise operations
    instead of a scan of both sets.
    """
    set_ids = sets.owners()
    codes, unique_keys = pd.factorize(group_ids[set_ids] << 32 | sets.values)
    is_shared = np.bincount(codes) > 1
    n_shared = np.bincount(
        unique_keys[is_shared] >> 32, minlength=group_ids.max(initial=0) + 1
    )
    code_to_bit = (
        np.cumsum(is_shared) - 1 - lengths_to_offsets(n_shared)[unique_keys >> 32]
    )

    widths = n_shared[group_ids] // 64 + 1
    offsets = lengths_to_offsets(widths)
    in_bitmap = is_shared[codes]
    bitmaps = np.zeros(offsets[-1], np.uint64)
    bits = code_to_bit[codes[in_bitmap]]
    masks = np.uint64(1) << (bits & 63).astype(np.uint64)
    np.add.at(bitmaps, offsets[set_ids[in_bitmap]] + (bits >> 6), masks)

    sizes = np.zeros(len(left), np.int64)
    pair_widths = widths[left]
    for width in np.unique(widths):
        windows = sliding_window_view(bitmaps, width)
        pairs = np.flatnonzero(pair_widths == width)
        for chunk in np.array_split(
            pairs, len(pairs) * width // OVERLAP_CHUNK_WORDS + 1
        ):
            intersection = (
                windows[offsets[left[chunk]]] & windows[offsets[right[chunk]]]
            )
            sizes[chunk] = np.bitwise_count(intersection).sum(axis=1)
    return sizes
