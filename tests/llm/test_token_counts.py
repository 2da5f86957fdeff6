"""Tests for trie-based token counting against a reference Viterbi search and SentencePiece."""

import base64
import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from affinery.llm.pieces import load_vocabulary
from affinery.llm.token_counts import (
    Trie,
    UnigramTokenCounter,
    count_tokens,
    unigram_scores,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
)
from tests.llm.test_piece_codec import FRAGMENTS, MODEL_FILE

SCORES = unigram_scores(load_vocabulary())
UNKNOWN_SCORE = min(SCORES.values()) - 10


def viterbi(text):
    """Return the token count and log probability of the best segmentation of the full text."""
    text = " " + text.replace("▁", " ") if text else ""
    best = [(0.0, 0)]
    for end in range(1, len(text) + 1):
        candidates = [
            (best[start][0] - SCORES[text[start:end]], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if text[start:end] in SCORES
        ]
        byte_fallback = best[-1][0] - UNKNOWN_SCORE, best[-1][1] + len(
            text[end - 1].encode()
        )
        best.append(min(candidates or [byte_fallback]))
    return best[-1][1], -best[-1][0]


@pytest.fixture(scope="module")
def counter():
    return UnigramTokenCounter(SCORES)


def test_trie_stores_shared_prefixes_once():
    words = ["their", "the", "a", "then", "thé", "an", "there"]
    trie = Trie.of(pa.array(words))
    prefixes = [""]
    for parent, code_point in zip(trie.parents[1:], trie.letters[1:]):
        prefixes.append(prefixes[parent] + chr(code_point))
    assert sorted(prefixes) == sorted({word[:n] for word in words for n in range(6)})
    assert [prefixes[node] for node in trie.terminals] == words
    assert [len(prefixes[node]) for node in trie.levels[:-1]] == [1, 2, 3, 4, 5]


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_counts_and_scores_match_viterbi_reference(counter, texts):
    result = counter.count(pa.array(texts, pa.string())).to_pylist()
    assert [(row["n_tokens"], row["log_probability"]) for row in result] == list(
        map(viterbi, texts)
    )


def test_splitting_long_pretokens_preserves_best_segmentation(counter):
    # Synthetic inputs: base64 noise, text without spaces, and out-of-vocabulary characters.
    noise = base64.b64encode(random.Random(1).randbytes(3000)).decode()
    unspaced = [
        generate_text(1, 200, language).replace(" ", "")
        for language in ("aa", "bb", "cc")
    ]
    texts = [
        noise,
        *unspaced,
        " ".join(unspaced),
        "漢字と𝔘nationalities" * 40,
        "-" * 500,
    ]
    result = counter.count(pa.array(texts)).to_pylist()
    assert [(row["n_tokens"], row["log_probability"]) for row in result] == list(
        map(viterbi, texts)
    )


def test_peak_memory_is_bounded_for_long_character_runs(counter):
    tracemalloc.start()
    counter.count(pa.array([" " * 200_000]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 100 * 2**20


def test_counts_all_tokens_in_edge_case_and_long_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1),
        generate_text(2, 5_000, "bb"),
        "ab" * 35_000,
    ]
    result = collect_by_doc_id(count_tokens(make_docs_df(spark, texts)))
    assert [result[i].n_tokens for i in range(len(texts))] == [
        viterbi(text)[0] for text in texts
    ]
    assert result[0][2:] == result[1][2:] == (0, 0, 0.0)
    assert result[len(EDGE_CASE_TEXTS)].n_pretokens == 60


def test_unigram_model_counts_match_sentencepiece(spark, tmp_path):
    model = ModelProto.FromString(MODEL_FILE.read_bytes())
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in model.pieces:
        piece.score = SCORES.get(piece.piece.replace("▁", " "), 0.0)
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(1, 100, language) for language in ("aa", "bb", "cc")),
    ]
    expected = SentencePieceProcessor(model_proto=model.SerializeToString()).encode(
        texts
    )
    result = collect_by_doc_id(
        count_tokens(make_docs_df(spark, texts), tmp_path / "unigram.model")
    )
    assert [result[i].n_tokens for i in range(len(texts))] == list(map(len, expected))
