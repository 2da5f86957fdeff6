"""Tests for near-duplicate detection against a brute-force pairwise reference."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from affinery.llm import candidates, similarity
from affinery.llm.near_dedup import (
    DEFAULT_DOCUMENT_SIMILARITY,
    BayesianPrefilter,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    make_docs_df,
    replace_random_words,
    generate_text,
    shingles,
    brute_force_components,
    spaced_words,
)
from tests.support import to_sorted_tuples, rows


def numbered_words(prefix, n):
    return " ".join(f"{prefix}{i}" for i in range(n))


def expected_rows(texts):
    shingle_sets = {i: shingles(spaced_words(text), 5) for i, text in enumerate(texts)}
    clusters = brute_force_clusters(shingle_sets, percent=75)
    return to_sorted_tuples(
        (i, len(shingle_sets[i]), clusters[i], clusters[i] == i) for i in shingle_sets
    )


def test_clusters_match_brute_force(spark, either_join):
    around_threshold = [
        replace_random_words(generate_text(i // 6, 100), i, i % 6) for i in range(120)
    ]
    words = numbered_words("c", 200).split()
    chain = [" ".join(words[start : start + 60]) for start in range(0, 140, 7)]
    at_threshold = [numbered_words("a", 44), numbered_words("a", 34)]
    below_threshold = [numbered_words("b", 45), numbered_words("b", 34)]
    short_texts = [
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        *("x " * n for n in (4, 5, 6)),
    ]
    long_texts = [
        generate_text(1, 30_000),
        replace_random_words(generate_text(1, 30_000), 1, 300),
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *around_threshold,
        *chain[::-1],
        *at_threshold,
        *below_threshold,
    ]
    texts += short_texts + long_texts
    assert rows(near_duplicates(make_docs_df(spark, texts))) == expected_rows(texts)


def test_finds_all_duplicates_in_skewed_buckets_and_large_groups(
    spark, monkeypatch, either_join
):
    monkeypatch.setattr(candidates, "PROBE_EVERY", 2)
    passage = generate_text(0, 90)
    duplicates = [generate_text(1)] * 100 + [
        replace_random_words(generate_text(2, 120), i, 1 + i % 4) for i in range(100)
    ]
    # These texts share a passage but only match in pairs, most of which span different blocks.
    paired_texts = [
        f"{passage} {generate_text(10 + i // 2, 20)} {i}" for i in range(100)
    ]
    small_block_config = replace(
        DEFAULT_DOCUMENT_SIMILARITY, block_rows=12, max_outer_blocks=3
    )
    result = near_duplicates(
        make_docs_df(spark, duplicates + paired_texts), small_block_config
    )
    assert rows(result) == expected_rows(duplicates + paired_texts)


@pytest.mark.parametrize(
    "max_outer_blocks", [0, 100], ids=["bounded first", "all compared"]
)
def test_finds_pairs_when_only_shared_bucket_is_split_into_blocks(
    spark, max_outer_blocks
):
    passage = numbered_words("p", 2000)
    texts = [
        f"{passage} {numbered_words(f'{i // 2}-', 9)}{' ' * (i % 2)}" for i in range(40)
    ]
    single_band = replace(DEFAULT_DOCUMENT_SIMILARITY.banding, bands=1, rows=1)
    strict_config = replace(
        DEFAULT_DOCUMENT_SIMILARITY, banding=single_band, threshold=0.999, block_rows=5
    )
    strict_config = replace(strict_config, max_outer_blocks=max_outer_blocks)
    result = near_duplicates(make_docs_df(spark, texts), strict_config).select(
        "doc_id", "component_id"
    )
    assert dict(rows(result)) == {i: i - i % 2 for i in range(40)}


def test_texts_that_only_share_a_passage_are_not_compared_across_blocks(
    spark, monkeypatch
):
    monkeypatch.delattr(similarity, "_seats_across_blocks")
    texts = [
        f"{generate_text(0, 90)} {numbered_words(f'{i}-', 20)}" for i in range(150)
    ]
    small_block_config = replace(
        DEFAULT_DOCUMENT_SIMILARITY, block_rows=12, max_outer_blocks=0
    )
    assert rows(
        near_duplicates(make_docs_df(spark, texts), small_block_config)
    ) == expected_rows(texts)


def test_large_group_blocks_are_connected_with_bounded_replication(spark):
    group_exprs = "0L AS leader", "20000L AS n_members", "100L AS n_blocks"
    members = spark.range(20_000).selectExpr(
        "id AS node", "id AS text_key", *group_exprs
    )
    assignments = similarity._assign_blocks(members).toPandas()
    blocks_by_node = assignments.groupby("node")["panel"].agg(list)
    assert (len(blocks_by_node), blocks_by_node.map(len).max()) == (20_000, 2)
    block_edges = [pair for pair in blocks_by_node if len(pair) == 2]
    assert len(block_edges) < 1000
    assert (
        len(
            set(brute_force_components(set(assignments["panel"]), block_edges).values())
        )
        == 1
    )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs = make_docs_df(
        spark, [(5, "a b"), (5, "a b"), (7, "A b"), (None, "a b"), (None, "c"), (7, "")]
    )
    assert rows(near_duplicates(docs)) == to_sorted_tuples(
        [(5, 1, 5, True)] * 2
        + [
            (7, 1, 5, False),
            (None, 1, 5, False),
            (None, 1, None, True),
            (7, 0, 7, True),
        ]
    )
    assert rows(drop_near_duplicates(docs)) == to_sorted_tuples(
        [(5, "a b"), (None, "c"), (7, "")]
    )


def test_prefilter_min_matches_agrees_with_posterior_tail_probability():
    prefilter = BayesianPrefilter(
        DEFAULT_DOCUMENT_SIMILARITY, miss_probability=0.006, n_batches=6
    )
    similarities = np.linspace(0, 1, 100_001)

    def compute_posterior_tail(matches):
        density = similarities**matches * (1 - similarities) ** (64 - matches)
        return density[similarities >= 0.75].sum() / density.sum()

    min_matches = prefilter.fewest_matches(64)
    assert (
        compute_posterior_tail(min_matches - 1)
        < 0.001
        <= compute_posterior_tail(min_matches)
    )


@pytest.mark.parametrize(("n_shared", "fewest", "most"), [(30, 1000, 1000), (16, 0, 5)])
def test_prefilter_keeps_pairs_at_threshold_and_prunes_dissimilar_pairs(
    n_shared, fewest, most
):
    texts = [
        numbered_words(f"{i}-", n) for i in range(1000) for n in (44, n_shared + 4)
    ]
    left = np.arange(0, len(texts), 2)
    is_candidate = BayesianPrefilter(DEFAULT_DOCUMENT_SIMILARITY)(
        pa.array(texts), left, left + 1
    )
    assert fewest <= is_candidate.sum() <= most


def test_lsh_banding_has_high_recall_at_threshold():
    assert (
        DEFAULT_DOCUMENT_SIMILARITY.banding.recall(
            DEFAULT_DOCUMENT_SIMILARITY.threshold
        )
        > 1 - 2e-5
    )
