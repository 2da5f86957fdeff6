"""Tests for ragged arrays, tokenization and shingling against pure Python references."""

import unicodedata
from functools import reduce
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinery.llm import text
from affinery.llm.arrays import (
    HASH_BASE,
    MIX_MULTIPLIER_1,
    RaggedArray,
    slice_by_weight,
    window_hashes,
)
from affinery.llm.batches import (
    pack_by_shard,
    map_texts,
    apply_text_kernel,
    unpack_values,
    rebatch_by_group,
)
from affinery.llm.shingles import Shingling, intersection_sizes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    shingles,
    spaced_words,
)

TEXTS = st.lists(st.none() | st.text("abAB é\t\n1. Ж", max_size=30), max_size=6)


def decode_words(words, encoding):
    vocabulary = [
        word.decode(encoding) for word in words.vocabulary.to_binary().to_pylist()
    ]
    return [
        [vocabulary[word_id] for word_id in words.ids[row]]
        for row in range(len(words.ids))
    ]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_python_reference(texts):
    column = pa.array(["dropped", *texts], pa.string())[1:]
    assert decode_words(text.tokenize_by_whitespace(column), "utf-8") == list(
        map(spaced_words, texts)
    )
    letter_runs = [
        [
            "".join(run)
            for is_letter, run in groupby((doc or "").lower(), str.isalpha)
            if is_letter
        ]
        for doc in texts
    ]
    assert decode_words(text.tokenize_by_category(column), "utf-32-le") == letter_runs


def test_tokenizer_keeps_combining_marks_and_splits_ideographs():
    decomposed = unicodedata.normalize("NFD", "Été")
    words = text.tokenize_by_category(pa.array([f"{decomposed}, 漢字x 12"]), "LMN")
    assert decode_words(words, "utf-32-le") == [
        [decomposed.lower(), "漢", "字", "x", "12"]
    ]


def test_invalid_bytes_become_replacement_characters():
    # Synthetic input: a truncated multi-byte sequence and a byte that is never valid in UTF-8.
    assert text.sanitize_utf8(pa.array([b"a\xe2\x82b\xff", None])).to_pylist() == [
        "a��b�",
        "",
    ]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([Shingling("word", 2), Shingling("character", 3)]))
def test_shingle_set_and_intersection_sizes_are_exact(texts, shingling):
    texts = [
        *texts,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        replace_random_words(generate_text(1, 200), 1, 9),
    ]
    tokenize = spaced_words if shingling.unit == "word" else lambda doc: doc or ""
    expected = [shingles(tokenize(doc), shingling.width) for doc in texts]
    shingle_sets = shingling.sets(pa.array(texts))
    assert shingle_sets.lengths.tolist() == list(map(len, expected))

    groups = np.arange(len(texts)) // 7
    pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if groups[a] == groups[b]
    ]
    overlap_sizes = intersection_sizes(shingle_sets, groups, *np.array(pairs).T)
    assert overlap_sizes.tolist() == [len(expected[a] & expected[b]) for a, b in pairs]


@pytest.mark.parametrize("n_words", [8, 400])
def test_minhash_match_counts_have_binomial_mean_and_variance(n_words):
    texts = [" ".join(f"w{pair}.{i}" for i in range(n_words)) for pair in range(500)]
    truncated_texts = [doc.rsplit(" ", (n_words - 4) // 4)[0] for doc in texts]
    full_signatures, truncated_signatures = (
        Shingling("word", 5).signatures(pa.array(x), 128, 0)
        for x in (texts, truncated_texts)
    )
    matches = (full_signatures == truncated_signatures).sum(axis=1)
    assert matches.mean() == pytest.approx(128 * 0.75, abs=1)
    assert matches.var() == pytest.approx(128 * 0.75 * 0.25, rel=0.25)


def test_empty_rows_sum_to_zero_and_oversized_rows_get_separate_slices():
    rows = RaggedArray.of_lengths(np.array([1, 2, 3]), [0, 2, 0, 1, 0])
    assert rows.sums().tolist() == [0, 3, 0, 3, 0]
    assert list(slice_by_weight(np.array([2, 3, 9, 1, 0]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_pack_by_shard_preserves_order_within_shard():
    packed = pack_by_shard(np.array([300, 7, 300, 7]), values=np.array([4, 3, 2, 1]))
    assert packed["shard"].to_pylist() == [7, 300]
    assert unpack_values(packed["values"], np.int64).tolist() == [3, 1, 4, 2]


def test_groups_are_not_split_across_batches():
    rows = pa.record_batch({"key": [1, 1, 2, 2, 2, 2, 2, 3], "text": ["abc"] * 8})
    batches = rebatch_by_group(
        iter([rows[:3], rows[3:5], rows[5:]]), "key", step_bytes=4
    )
    assert [batch["key"].to_pylist() for batch in batches] == [[1, 1], [2] * 5, [3]]


def test_text_batch_size_is_bounded(spark):
    docs = spark.range(0, 2000, 1, 1).selectExpr("repeat('a', 10000) AS text")

    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    batch_size_col = apply_text_kernel(
        docs, lambda texts: pa.repeat(len(texts), len(texts)), "long", 2**30
    )
    for batch_sizes in (
        map_texts(docs, get_batch_sizes, "n long"),
        docs.select(batch_size_col),
    ):
        assert max(n for (n,) in batch_sizes.collect()) < 700


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=14), max_size=4),
    st.integers(1, 12),
)
def test_window_hashes_follow_horners_rule_within_each_row(rows, width):
    def horner_hash(window):
        return reduce(
            lambda acc, value: (acc + value) * HASH_BASE,
            window,
            width * MIX_MULTIPLIER_1,
        )

    values = np.array([value for row in rows for value in row], np.uint64)
    hashes = window_hashes(
        RaggedArray.of_lengths(values, np.array(list(map(len, rows)), int)), width
    )
    assert [hashes[i].tolist() for i in range(len(rows))] == [
        [
            horner_hash(row[start : start + width]) % 2**64
            for start in range(len(row) - width + 1)
        ]
        for row in rows
    ]
