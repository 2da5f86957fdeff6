"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

The longest match length is found by binary search using rolling hashes, and only matches of that
length are verified. Matches are never extended token by token, which would take O(m * n) time on
repetitive inputs of lengths m and n.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike

from affinery.llm.arrays import HASH_BASE, lengths_to_offsets

HASH_BASE_INVERSE = pow(HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A match of `length` tokens, with its start positions in the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class TokenSequence:
    """A token sequence with prefix hashes and a mask of the tokens already covered by a tile."""

    def __init__(self, values: ArrayLike) -> None:
        self.values = np.asarray(values, np.uint64)
        self.is_marked = np.zeros(len(self.values), bool)
        powers = np.full_like(self.values, HASH_BASE).cumprod()
        self._running = np.append(np.uint64(0), (self.values * powers).cumsum())
        self._inverse_powers = np.full_like(self.values, HASH_BASE_INVERSE).cumprod()

    def stretches(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and Karp-Rabin hash of each window of `length` unmarked tokens."""
        n_marked = lengths_to_offsets(self.is_marked)
        starts = np.flatnonzero(n_marked[length:] == n_marked[:-length])
        sums = self._running[starts + length] - self._running[starts]
        return starts, sums * self._inverse_powers[starts]


def greedy_tiles(pattern: ArrayLike, text: ArrayLike, min_match: int) -> list[Tile]:
    """Repeatedly tile the longest match of at least `min_match` unmarked tokens until none remain.

    Ties are broken by earliest position in the pattern, then by earliest position in the text.
    """
    pattern = TokenSequence(pattern)
    text = TokenSequence(text)
    tiles = []
    max_length = min(len(pattern.values), len(text.values))
    while length := _longest_match_length(
        pattern, text, range(max_length, min_match - 1, -1)
    ):
        tiles += _mark_matches(pattern, text, length)
        max_length = min(length - 1, np.count_nonzero(~pattern.is_marked))
    return tiles


def _longest_match_length(
    pattern: TokenSequence, text: TokenSequence, lengths: range
) -> int | None:
    """Return the largest of `lengths` (descending) where unmarked windows share a hash, or None."""

    def has_match(length: int) -> bool:
        return _isin(text.stretches(length)[1], pattern.stretches(length)[1]).any()

    # Fast path: a full-length match is the common case and needs no binary search.
    if lengths and has_match(lengths[0]):
        return lengths[0]
    index = bisect.bisect_left(lengths, True, lo=1, key=has_match)
    return lengths[index] if index < len(lengths) else None


def _mark_matches(
    pattern: TokenSequence, text: TokenSequence, length: int
) -> Iterator[Tile]:
    """Mark and yield tiles of the given length, comparing tokens to rule out hash collisions."""
    (pattern_starts, pattern_hashes), (text_starts, text_hashes) = pattern.stretches(
        length
    ), text.stretches(length)
    is_shared = _isin(pattern_hashes, text_hashes)
    for pattern_start, window_hash in zip(
        pattern_starts[is_shared].tolist(), pattern_hashes[is_shared]
    ):
        pattern_slice = slice(pattern_start, pattern_start + length)
        if pattern.is_marked[pattern_slice].any():
            continue
        for text_start in map(int, text_starts[text_hashes == window_hash]):
            text_slice = slice(text_start, text_start + length)
            if np.array_equal(pattern.values[pattern_slice], text.values[text_slice]):
                pattern.is_marked[pattern_slice] = text.is_marked[text_slice] = True
                is_disjoint = abs(text_starts - text_start) >= length
                text_starts = text_starts[is_disjoint]
                text_hashes = text_hashes[is_disjoint]
                yield Tile(pattern_start, text_start, length)
                break


def _isin(hashes: np.ndarray, lookup_hashes: np.ndarray) -> np.ndarray:
    """Test membership like `np.isin`, skipping its deduplication, which dominates the runtime."""
    if not len(lookup_hashes):
        return np.zeros(len(hashes), bool)
    sorted_hashes = np.sort(lookup_hashes)
    return (
        sorted_hashes.take(np.searchsorted(sorted_hashes, hashes), mode="clip")
        == hashes
    )
