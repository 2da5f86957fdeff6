"""Tests for overlap-bound filtering against a brute-force pairwise reference."""

from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from affinery.llm.overlap_bound import filter_by_overlap_bound
from affinery.llm.shingles import Shingling
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    shingles,
    spaced_words,
    table,
)
from tests.llm.test_near_dedup import numbered_words

WORDS = Shingling("word", 5)
PASSAGE = numbered_words("p", 64)


def get_candidate_nodes(spark, texts, components):
    records = [(0, node, *row) for node, row in enumerate(zip(components, texts))]
    members = table(
        spark, records, "leader long, node long, component long, text string"
    )
    texts = members.select("node", "text")
    candidates = filter_by_overlap_bound(
        members.drop("text"), texts, WORDS, Fraction(3, 4)
    )
    return {row.node for row in candidates.collect()}


def test_keeps_only_texts_with_a_match_at_or_above_threshold(spark, either_join):
    texts = [
        f"{PASSAGE} {numbered_words(f'{n_unique}-', n_unique)}"
        for n_unique in range(5, 40)
    ]
    shingle_sets = enumerate(shingles(spaced_words(text), 5) for text in texts)
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if 4 * len(a & b) >= 3 * len(a | b)
    ]
    matched_nodes = {node for edge in edges for node in edge}
    assert (
        get_candidate_nodes(spark, texts, range(len(texts)))
        == matched_nodes
        == set(range(11))
    )


def test_prunes_near_duplicates_already_in_same_component(spark):
    texts = [f"{PASSAGE} {numbered_words(f'{i // 2}-', 40)} {i}" for i in range(4)]
    assert get_candidate_nodes(spark, texts, [0, 0, 2, 3]) == {2, 3}


@pytest.mark.parametrize("shingling", [WORDS, Shingling("character", 8)])
def test_hashed_sets_have_exact_sizes_and_are_batch_independent(shingling):
    texts = pa.array([*EDGE_CASE_TEXTS, "la " * 50, generate_text(1, 500)])
    hashed = shingling.hashed_sets(texts)
    assert hashed.lengths.tolist() == shingling.sets(texts).lengths.tolist()
    unbatched = [
        shingling.hashed_sets(texts[i : i + 1])[0].tolist() for i in range(len(texts))
    ]
    assert hashed.to_list().to_pylist() == unbatched
