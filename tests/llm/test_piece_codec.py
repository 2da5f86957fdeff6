"""Tests for BPE encoding and decoding against the SentencePiece library."""

import base64
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from affinery.llm.arrays import RaggedArray
from affinery.llm.piece_codec import PieceCodec, decode_pieces, encode_pieces
from affinery.llm.pieces import DEFAULT_MODEL_FILE, load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
)

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_FILE))
FRAGMENTS = [
    "a",
    "the",
    "in",
    "ss",
    " ",
    "   ",
    "▁",
    "-",
    "=",
    ".",
    "\n",
    "\r",
    "é",
    "🙂",
    "𝔘",
    "0",
]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(load_vocabulary())


def encode_texts(codec, texts):
    return (
        codec.encode(pa.array(texts, pa.string()), add_end=False).to_list().to_pylist()
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join))
)
def test_encode_matches_sentencepiece(codec, texts):
    assert encode_texts(codec, texts) == [
        REFERENCE_TOKENIZER.encode(text) for text in texts
    ]


def test_repeated_characters_merge_left_to_right(codec):
    runs = [unit * n for unit in [*" a-=*.\r", "ab"] for n in range(70)]
    texts = [f"x{run}{suffix}" for run in runs for suffix in ("", "the")]
    assert encode_texts(codec, texts) == REFERENCE_TOKENIZER.encode(texts)


def test_encode_matches_sentencepiece_on_very_long_words(codec):
    texts = [
        "a" * 300_001,
        " " * 300_001 + "end",
        "=-" * 100_000,
        generate_text(1, 5_000).replace(" ", ""),
    ]
    texts.append(base64.b64encode(random.Random(1).randbytes(1_000_000)).decode())
    assert encode_texts(codec, texts) == REFERENCE_TOKENIZER.encode(texts)


def test_merges_creating_higher_or_equal_score_pairs_match_sentencepiece(tmp_path):
    # Synthetic model: random scores with many ties, which training would never produce.
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    rng = random.Random(1)
    for piece in model.pieces:
        piece.score = -rng.randrange(1, 12)
    (tmp_path / "shuffled.model").write_bytes(model.SerializeToString())
    texts = [
        "".join(rng.choices(alphabet, k=80)) for alphabet in ["ae", "-= ", "tsin"] * 200
    ]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    assert (
        encode_texts(PieceCodec(load_vocabulary(tmp_path / "shuffled.model")), texts)
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8), min_size=1
    )
)
def test_decode_matches_sentencepiece(codec, sequences):
    ids = RaggedArray.of_lengths(
        np.array(sum(sequences, []), np.int32), list(map(len, sequences))
    )
    assert codec.decode(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(sequence) for sequence in sequences
    ]


def test_control_token_interrupts_byte_fallback_sequence(codec):
    ids = [
        REFERENCE_TOKENIZER.piece_to_id(piece)
        for piece in ["<0xC3>", "</s>", "<0xA9>", "<0xC3>", "<0xA9>"]
    ]
    decoded = codec.decode(RaggedArray.of_lengths(np.array(ids), [len(ids)]))
    assert decoded.to_pylist() == [REFERENCE_TOKENIZER.decode(ids)]


def test_rejects_out_of_range_ids_and_unsupported_models(codec, tmp_path):
    with pytest.raises(ValueError, match="between 0 and 31999"):
        codec.decode(RaggedArray.of_lengths(np.array([32_000]), [1]))
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    model.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="normalises"):
        load_vocabulary(tmp_path / "lossy.model")


def test_document_encode_decode_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1),
        generate_text(2, 50_000, "cc"),
    ]
    single_pass_result = encode_pieces(make_docs_df(spark, texts), decode=True)
    for result in (
        single_pass_result,
        decode_pieces(single_pass_result.drop("decoded")),
    ):
        for doc_id, row in collect_by_doc_id(result).items():
            assert row.ids == REFERENCE_TOKENIZER.encode(
                texts[doc_id] or "", add_eos=True
            )
            assert row.decoded == REFERENCE_TOKENIZER.decode(row.ids)


def test_null_arrays_and_null_ids_decode_to_empty_string(spark):
    encoded_docs = spark.createDataFrame(
        [(0, None), (1, [None, 272])], "doc_id long, ids array<long>"
    )
    assert [row.decoded for row in decode_pieces(encoded_docs).collect()] == ["", "the"]
