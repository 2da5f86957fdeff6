"""SentencePiece vocabulary loading, and pre-tokenisation at boundaries that no piece spans."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from affinery.llm.arrays import RaggedArray, split_into_runs
from affinery.llm.text import SPACE, TokenizedTexts, sanitize_utf8

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece escapes spaces as this character, and treats it as a space in input text.
SPACE_MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary of a SentencePiece model.

    `ids` maps the text of each normal piece, with spaces unescaped, to its id. `byte_ids` holds the
    byte fallback ids for unknown characters. `scores` and `surfaces` (the decoded bytes) have an
    entry for every id.
    """

    ids: dict[str, int]
    byte_ids: np.ndarray
    scores: np.ndarray
    surfaces: RaggedArray
    end_id: int
    is_bpe: bool


def load_vocabulary(model_file: str | None = None) -> Vocabulary:
    """Load a `.model` file, by default DEFAULT_MODEL_FILE in the TOKENIZER_DIR directory.

    The model must be lossless, as is usual for language models: no normalisation, a dummy prefix
    space, no pieces that span words, and byte fallback for unknown characters.
    """
    path = Path(model_file or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE)
    model = ModelProto.FromString(path.read_bytes())
    piece_types = ModelProto.SentencePiece
    ids = {}
    byte_ids = np.zeros(256, np.int32)
    surfaces = []
    for piece_id, entry in enumerate(model.pieces):
        text = entry.piece.replace(SPACE_MARK, " ")
        if entry.type == piece_types.NORMAL:
            ids[text] = piece_id
            surfaces.append(text.encode())
        elif entry.type == piece_types.BYTE:
            surfaces.append(bytes([int(text[1:-1], 16)]))
            byte_ids[surfaces[-1][0]] = piece_id
        elif entry.type == piece_types.UNKNOWN:
            surfaces.append(model.trainer_spec.unk_surface.encode())
        elif entry.type == piece_types.CONTROL:
            surfaces.append(b"")
        else:
            raise ValueError(
                f"{path.name} is not supported: it has user-defined or unused pieces"
            )

    normalizer = model.normalizer_spec
    checks = {
        "normalises text": normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces,
        "puts no space before the text": not normalizer.add_dummy_prefix,
        "has no byte fallback": not model.trainer_spec.byte_fallback,
        "has pieces across words": any(
            " " in text[1:] and text.strip(" ") for text in ids
        ),
        "has pieces with unknown characters": not set("".join(ids)) <= ids.keys(),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"{path.name} is not supported: it {', '.join(errors)}")
    return Vocabulary(
        ids,
        byte_ids,
        scores=np.array([entry.score for entry in model.pieces]),
        surfaces=RaggedArray.from_binary(pa.array(surfaces)),
        end_id=model.trainer_spec.eos_id,
        is_bpe=model.trainer_spec.model_type == TrainerSpec.BPE,
    )


def pretokenize(texts: pa.Array, space_block_size: int | None = None) -> TokenizedTexts:
    """Prefix each text with a space and split it into UTF-8 pre-tokens before each run of spaces.

    An empty or null text has no pre-tokens. If `space_block_size` is set, runs of spaces are also
    split into blocks of that length.
    """
    rows = sanitize_utf8(texts).cast(pa.binary()).to_pylist()
    prefixed = [
        b" " + row.replace(SPACE_MARK.encode(), b" ") if row else b"" for row in rows
    ]
    data = RaggedArray.from_binary(pa.array(prefixed, pa.large_binary()))
    is_space = data.values == SPACE
    is_boundary = np.append(is_space, True)
    is_boundary[1:-1] &= ~is_space[:-1]
    is_boundary[data.offsets] = True
    if space_block_size:
        inner_spaces = np.flatnonzero(is_space & ~is_boundary[:-1])
        run_positions = (
            split_into_runs(inner_spaces - np.arange(len(inner_spaces))).positions() + 1
        )
        is_boundary[inner_spaces[run_positions % space_block_size == 0]] = True
    splits = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        RaggedArray(data.values, splits), np.searchsorted(splits, data.offsets)
    )


def utf8_lengths(codes: np.ndarray) -> np.ndarray:
    """Return the UTF-8 byte length of each code point."""
    return 1 + (codes >= 0x80).astype(np.int64) + (codes >= 0x800) + (codes >= 0x10000)
