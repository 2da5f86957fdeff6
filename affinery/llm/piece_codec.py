"""Vectorised SentencePiece BPE encoding and decoding.

The distinct words of a batch are stored in one flat array of symbols. Each round finds every word's
best pair with a segmented minimum, merges left to right in all words at once, and compacts the
array, removing finished words. The ids match those of the sentencepiece library exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    split_into_runs,
    slice_by_weight,
)
from affinery.llm.batches import LARGE_CHUNK_BYTES, struct_array, apply_text_kernel
from affinery.llm.frames import with_struct_fields
from affinery.llm.pieces import Vocabulary, load_vocabulary, pretokenize, utf8_lengths
from affinery.llm.text import decode_utf8, sanitize_utf8

DECODE_CHUNK_IDS = 2**20
LONG_WORD_SYMBOLS = 64


class PieceCodec:
    """Encodes and decodes batches of texts using the merge table of a BPE vocabulary.

    `stop` is a sentinel id, one past the last piece, that terminates each word in the symbol array.
    It is also the merge result of a pair that cannot merge, and ranks after every piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        if not vocabulary.is_bpe:
            raise ValueError("Merging needs a BPE model")
        ids = vocabulary.ids
        self.stop = len(vocabulary.scores)
        self.end_id = vocabulary.end_id
        self.byte_ids = vocabulary.byte_ids
        self.surfaces = vocabulary.surfaces
        _, ranks = np.unique(-vocabulary.scores, return_inverse=True)
        self.ranks = np.append(ranks, self.stop).astype(np.int32)

        merges = {
            ids[text[:split]] * (self.stop + 1) + ids[text[split:]]: piece_id
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self.pairs = pd.Index(np.fromiter(merges, np.int64))
        self.results = np.array([*merges.values(), self.stop], np.int32)
        bigrams = {
            ids[a] * (self.stop + 1) + ids[b] for text in ids for a, b in pairwise(text)
        }
        self.adjacent_letters = pd.Index(np.fromiter(bigrams, np.int64))

        char_ids = {
            ord(text): piece_id for text, piece_id in ids.items() if len(text) == 1
        }
        self.letter_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self.letter_ids[list(char_ids)] = list(char_ids.values())
        self.opens_word = np.zeros(self.stop, bool)
        self.opens_word[
            [piece_id for text, piece_id in ids.items() if text[0] == " "]
        ] = True
        self.space_block = self._space_block(ids)

    def encode(self, texts: pa.Array, add_end: bool = True) -> RaggedArray:
        """Encode each text as a row of piece ids."""
        words = pretokenize(texts, self.space_block)
        pieces = self._merge_in_parts(self._symbols(words.vocabulary)).take(
            words.ids.values
        )
        ids = RaggedArray(pieces.values, pieces.offsets[words.ids.offsets])
        return _append_to_rows(ids, self.end_id) if add_end else ids

    def decode(self, ids: RaggedArray) -> pa.StringArray:
        """Decode each row of ids to text, removing the dummy prefix space added by encoding."""
        if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= self.stop:
            raise ValueError(f"Piece ids must lie between 0 and {self.stop - 1}")
        pieces = RaggedArray.from_binary(self.surfaces.to_binary().take(ids.values))
        # A UTF-8 sequence cannot span a control id, so sanitise each segment separately.
        splits = np.union1d(ids.offsets, np.flatnonzero(pieces.lengths == 0))
        segments = sanitize_utf8(
            RaggedArray(pieces.values, pieces.offsets[splits]).to_binary()
        )
        cleaned = RaggedArray.from_binary(segments)
        texts = RaggedArray(
            cleaned.values, cleaned.offsets[np.searchsorted(splits, ids.offsets)]
        )

        has_prefix = texts.lengths > 0
        first_nonempty = (
            np.searchsorted(pieces.offsets, pieces.offsets[ids.starts], "right") - 1
        )
        has_prefix[has_prefix] = self.opens_word[ids.values[first_nonempty[has_prefix]]]
        data = np.delete(texts.values, texts.starts[has_prefix])
        return sanitize_utf8(
            RaggedArray.of_lengths(data, texts.lengths - has_prefix).to_binary()
        )

    def _symbols(self, words: RaggedArray) -> RaggedArray:
        """Convert UTF-8 words to character ids, with byte fallback for unknown characters."""
        code_points = decode_utf8(words).values
        char_ids = self.letter_ids.take(code_points, mode="clip")
        byte_lengths = utf8_lengths(code_points)
        symbols = self.byte_ids[words.values]
        keep_mask = np.repeat(char_ids < 0, byte_lengths)
        known_offsets = lengths_to_offsets(byte_lengths)[:-1][char_ids >= 0]
        symbols[known_offsets], keep_mask[known_offsets] = char_ids[char_ids >= 0], True
        return words.with_values(symbols).where(keep_mask)

    def _merge_in_parts(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges after splitting long words, such as encoded data, into segments.

        Words are split only between characters that are not adjacent in any piece.
        """
        indices = np.flatnonzero(
            np.repeat(words.lengths > LONG_WORD_SYMBOLS, words.lengths)
        )
        pairs = self._pair(words.values[indices - 1], words.values[indices])
        splits = np.union1d(
            words.offsets, indices[self.adjacent_letters.get_indexer(pairs) < 0]
        )
        merged = self._merge(RaggedArray(words.values, splits))
        return RaggedArray(
            merged.values, merged.offsets[np.searchsorted(splits, words.offsets)]
        )

    def _merge(self, words: RaggedArray) -> RaggedArray:
        """Apply BPE merges in rounds until no word has a mergeable pair."""
        if not len(words):
            return words
        active = _append_to_rows(words, self.stop)
        word_ids = np.arange(len(words))
        results = self._result(active.values, np.roll(active.values, -1))
        finished = []
        while len(active):
            lengths = active.lengths
            ranks = self.ranks.take(results)
            word_ranks = np.minimum.reduceat(ranks, active.starts)
            is_done = word_ranks == self.stop
            min_ranks = np.repeat(word_ranks, lengths)
            keep = min_ranks != self.stop
            finished.append((word_ids[is_done], lengths[is_done], active.values[~keep]))

            pos, rows = self._sites(
                active, results, np.flatnonzero((ranks == min_ranks) & keep)
            )
            active.values[pos], results[pos], keep[pos + 1] = results[pos], -1, False
            lengths -= np.bincount(rows, minlength=len(active))
            symbols = active.values[keep]
            results = results[keep]
            word_ids = word_ids[~is_done]
            active = RaggedArray.of_lengths(symbols, lengths[~is_done])

            pos = np.flatnonzero(results < 0)
            results[pos] = self._result(symbols[pos], symbols[pos + 1])
            results[pos - 1] = self._result(symbols[pos - 1], symbols[pos])

        word_ids, lengths, symbols = map(np.concatenate, zip(*finished))
        merged = RaggedArray.of_lengths(symbols[symbols != self.stop], lengths - 1)
        return merged.take(np.argsort(word_ids))

    def _sites(
        self, words: RaggedArray, results: np.ndarray, best_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and row indices of the best-ranked pairs to merge in this round.

        This matches merging one pair at a time: go left to right, skip pairs that overlap the
        previous merge, and stop once a merge creates a pair of equal or better rank. Batching the
        merges avoids one round per pair in long words.
        """
        overlapping = split_into_runs(best_positions - np.arange(len(best_positions)))
        positions = best_positions[overlapping.positions() & 1 == 0]
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        non_final = np.flatnonzero(rows[:-1] == rows[1:])
        current = positions[non_final]
        previous = positions[non_final - 1]
        left = np.where(
            previous + 2 == current, results[previous], words.values[current - 1]
        )
        new_ranks = np.minimum(
            self.ranks[self._result(left, results[current])],
            self.ranks[self._result(results[current], words.values[current + 2])],
        )
        cutoffs = non_final[new_ranks <= self.ranks[results[current]]]
        last_position = np.full(len(words), len(results))
        np.minimum.at(last_position, rows[cutoffs], positions[cutoffs])
        should_merge = positions <= last_position[rows]
        return positions[should_merge], rows[should_merge]

    def _result(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.results[self.pairs.get_indexer(self._pair(left, right))]

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.stop + 1) + right

    def _space_block(self, ids: dict[str, int]) -> int | None:
        """Return the fixed piece length that long runs of spaces split into, if there is one.

        When all multi-space pieces have the same rank, the leftmost reaches its full length before
        the next starts, taking one round per space. Pre-splitting the run lets all of its blocks
        merge in the same rounds.
        """
        space_ids = {
            len(text): piece_id
            for text, piece_id in ids.items()
            if text.startswith("  ")
        }
        if len({self.ranks[piece_id] for piece_id in space_ids.values()}) != 1:
            return None
        longest = RaggedArray.from_binary(pa.array([" " * max(space_ids)]))
        return (
            max(space_ids)
            if len(self._merge(self._symbols(longest)).values) == 1
            else None
        )


def encode_pieces(
    docs: DataFrame,
    model_file: str | None = None,
    add_end: bool = True,
    decode: bool = False,
) -> DataFrame:
    """Add an `ids` column with each text's piece ids, followed by the EOS id if `add_end` is set.

    Requires no shuffle. With `decode`, the same pass also adds `decoded`, the ids decoded back to
    text. A null text is treated as empty and gets only the EOS id. Duplicate rows get the same
    result.
    """
    codec = PieceCodec(load_vocabulary(model_file))
    fields = {"ids": "array<int>"} | ({"decoded": "string"} if decode else {})
    encoded = apply_text_kernel(
        docs,
        functools.partial(_encode, codec, add_end, decode),
        ", ".join(f"{name} {data_type}" for name, data_type in fields.items()),
        LARGE_CHUNK_BYTES,
    )
    return with_struct_fields(docs, encoded, list(fields))


def decode_pieces(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add a `decoded` column with the text decoded from the `ids` column.

    Null arrays, null ids and control ids produce no text, and invalid UTF-8 bytes are replaced with
    U+FFFD. An id outside the vocabulary raises an error.
    """
    codec = PieceCodec(load_vocabulary(model_file))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = pc.list_value_length(batch).fill_null(0).to_numpy()
            for chunk in slice_by_weight(lengths, DECODE_CHUNK_IDS):
                ids = batch[chunk].flatten().to_numpy()
                yield codec.decode(RaggedArray.of_lengths(ids, lengths[chunk]))

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.array_compact("ids"))
    )


def _encode(
    codec: PieceCodec, add_end: bool, decode: bool, texts: pa.Array
) -> pa.StructArray:
    ids = codec.encode(texts, add_end)
    return struct_array(
        ids=ids.to_list(), **({"decoded": codec.decode(ids)} if decode else {})
    )


def _append_to_rows(rows: RaggedArray, value: int) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.insert(rows.values, rows.offsets[1:], value), rows.lengths + 1
    )
