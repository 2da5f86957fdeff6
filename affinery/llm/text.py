"""Convert text batches to flat arrays of bytes, code points or words. Nulls are treated as empty."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from affinery.llm.arrays import RaggedArray

SPACE = 0x20

# Kana and Han characters, which are written without spaces between words.
UNSPACED_SCRIPTS = range(0x3040, 0xA000)

# The `surrogateescape` error handler maps each undecodable byte to one of these surrogates.
ESCAPES_TO_REPLACEMENT = dict.fromkeys(range(0xDC80, 0xDD00), "�")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words: one row of `ids` per text, indexing into `vocabulary`."""

    ids: RaggedArray
    vocabulary: RaggedArray

    @classmethod
    def of(cls, words: RaggedArray, text_offsets: np.ndarray) -> TokenizedTexts:
        """Encode `words` (one row per word), where `text_offsets` marks the start of each text."""
        ids, vocabulary = words.distinct()
        return cls(RaggedArray(ids, text_offsets), vocabulary)

    def spread(self, vocab_values: np.ndarray) -> RaggedArray:
        """Map each text's word IDs to `vocab_values`, which has one value per vocabulary entry."""
        return self.ids.with_values(vocab_values[self.ids.values])

    def hashes(self) -> RaggedArray:
        """Return the 64-bit word hashes of each text."""
        return self.spread(self.vocabulary.hashes())


def sanitize_utf8(data: pa.Array) -> pa.Array:
    """Cast strings or bytes to strings, replacing each invalid UTF-8 byte with U+FFFD."""
    data = data.cast(pa.binary())
    try:
        return data.cast(pa.string())
    except pa.ArrowInvalid:
        rows = data.fill_null(b"").to_pylist()
        escaped = (row.decode(errors="surrogateescape") for row in rows)
        return pa.array(
            [row.translate(ESCAPES_TO_REPLACEMENT) for row in escaped], pa.string()
        )


def decode_utf8(data: RaggedArray) -> RaggedArray:
    """Decode rows of valid UTF-8 bytes into rows of code points."""
    code_points = np.frombuffer(
        data.values.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    continuations = np.flatnonzero(data.values & 0xC0 == 0x80)
    return RaggedArray(
        code_points, data.offsets - np.searchsorted(continuations, data.offsets)
    )


def to_code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    return decode_utf8(RaggedArray.from_binary(sanitize_utf8(texts)))


def tokenize_by_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    data = RaggedArray.from_binary(texts)
    is_upper = data.values - np.uint8(ord("A")) < 26
    is_space = (data.values == SPACE) | (data.values - np.uint8(ord("\t")) < 5)
    return _split_words(
        data.with_values(data.values | is_upper.view(np.uint8) << 5), ~is_space
    )


def tokenize_by_category(texts: pa.Array, categories: str = "LM") -> TokenizedTexts:
    """Split texts into lowercased runs of characters in the given Unicode major `categories`.

    All other characters are delimiters. Each kana or Han character is a separate word.
    """
    code_points = to_code_points(texts)
    indices = code_points.values.astype(np.intp)
    seen = np.zeros(indices.max(initial=0) + 1, bool)
    seen[indices] = True
    lowercase_table = np.zeros(len(seen), np.uint32)
    for character in map(chr, np.flatnonzero(seen)):
        if unicodedata.category(character)[0] in categories:
            lowercase_table[ord(character)] = ord(character.lower()[0])
    chars = lowercase_table[indices]
    is_unspaced = (chars >= UNSPACED_SCRIPTS.start) & (chars < UNSPACED_SCRIPTS.stop)
    return _split_words(
        code_points.with_values(chars), chars > 0, np.flatnonzero(is_unspaced)
    )


def _split_words(
    symbols: RaggedArray,
    in_word: np.ndarray,
    single_char_indices: np.ndarray | None = None,
) -> TokenizedTexts:
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[symbols.offsets] = True
    if single_char_indices is not None:
        is_boundary[single_char_indices] = is_boundary[single_char_indices + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    words = RaggedArray.of_lengths(
        symbols.values[in_word], np.diff(boundaries)[is_word]
    )
    return TokenizedTexts.of(
        words, np.searchsorted(boundaries[:-1][is_word], symbols.offsets)
    )
