"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest

from affinery.llm.line_dedup import TRIM_CHARS, DEFAULT_LINE_SIMILARITY, dedupe_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    make_docs_df,
    replace_random_words,
    generate_text,
    shingles,
)
from tests.support import to_sorted_tuples, explain_plan, rows


def expected_rows(texts, min_chars=1):
    lines = {i: text.split("\n") for i, text in enumerate(texts) if text is not None}
    shingle_sets = {
        (i, line_number): shingles(line.strip(TRIM_CHARS), 8)
        for i in lines
        for line_number, line in enumerate(lines[i])
        if len(line.strip(TRIM_CHARS)) >= min_chars
    }
    duplicates = {
        position
        for position, canonical in brute_force_clusters(shingle_sets, 80).items()
        if position != canonical
    }
    deduped_lines = {
        i: [line for n, line in enumerate(lines[i]) if (i, n) not in duplicates]
        for i in lines
    }
    return to_sorted_tuples(
        (
            (
                i,
                "\n".join(deduped_lines[i]),
                len(lines[i]),
                len(lines[i]) - len(deduped_lines[i]),
            )
            if i in lines
            else (i, None, 0, 0)
        )
        for i in range(len(texts))
    )


@pytest.mark.parametrize("block_rows", [DEFAULT_LINE_SIMILARITY.block_rows, 6])
def test_keeps_first_line_of_each_cluster(spark, block_rows):
    rng = random.Random(5)

    def generate_line():
        variants = [
            "All rights reserved.",
            "  All rights reserved.\r",
            "",
            generate_text(rng.randrange(10**6), 12),
            replace_random_words(
                generate_text(rng.randrange(6), 45, "bb"),
                rng.random(),
                rng.randrange(4),
            ),
        ]
        return rng.choices(variants, [6, 1, 1, 4, 6])[0]

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 9))) for _ in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        generate_text(1, 9_000),
        replace_random_words(generate_text(1, 9_000), 1, 20) + "\nits own line",
    ]
    similarity = replace(
        DEFAULT_LINE_SIMILARITY, block_rows=block_rows, max_outer_blocks=0
    )
    result = dedupe_lines(make_docs_df(spark, texts), similarity)
    assert rows(result) == expected_rows(texts)


def test_preserves_lines_shorter_than_min_chars(spark):
    texts = ["}\nlong enough\n}", "long enough\n}"]
    assert rows(dedupe_lines(make_docs_df(spark, texts), min_chars=5)) == expected_rows(
        texts, 5
    )


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    docs = [(1, "alpha\nbeta\nalpha")] * 2 + [
        (1, "gamma"),
        (None, "beta"),
        (2, "gamma\nalpha"),
    ]
    assert rows(dedupe_lines(make_docs_df(spark, docs))) == to_sorted_tuples(
        [(1, "alpha", 3, 2)] * 2
        + [(1, "gamma", 1, 0), (None, "beta", 1, 0), (2, "", 2, 2)]
    )


def test_large_document_is_split_once_and_preserves_line_order(spark):
    lines = [f"{i:05}" for i in range(40_000)]
    filtered = dedupe_lines(make_docs_df(spark, ["\n".join(lines * 2)])).where(
        "text <> ''"
    )
    assert explain_plan(filtered).count("split(") == 1
    assert filtered.first().text.split("\n") == lines


def test_lsh_banding_has_high_recall_at_threshold():
    rng = random.Random(1)
    lines = [rng.randbytes(54).hex()[:107] for _ in range(3000)]
    full_keys, truncated_keys = (
        DEFAULT_LINE_SIMILARITY.banding.keys(
            pa.array([line[:n] for line in lines]), DEFAULT_LINE_SIMILARITY.shingling
        )
        for n in (107, 87)
    )
    assert (full_keys == truncated_keys).any(axis=1).mean() > 0.995
