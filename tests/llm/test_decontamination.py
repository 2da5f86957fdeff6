"""Tests for greedy string tiling and benchmark contamination detection."""

from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinery.llm.decontamination import (
    BLOCK_BYTES,
    ContaminationCriteria,
    SeedIndex,
    find_benchmark_matches,
    flag_contaminated,
)
from affinery.llm.tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    generate_text,
    table,
)
from tests.support import explain_plan, rows

BENCHMARK_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(0, 2), max_size=30)
TOKEN_LISTS = st.lists(TOKENS, min_size=1, max_size=4)

# Synthetic benchmark items whose words occur nowhere else.
ITEMS = {item_id: [f"q{item_id}w{i}" for i in range(40)] for item_id in range(12)}


def brute_force_tiles(pattern, text, min_match):
    pattern, text, tiles = [*pattern, "end"], [*text, "close"], []
    while True:
        matches = []
        for p in range(len(pattern)):
            for t in range(len(text)):
                length = next(
                    n for n in range(len(pattern)) if pattern[p + n] != text[t + n]
                )
                matches.append((-length, p, t))
        length, p, t = min(matches)
        if -length < min_match:
            return tiles
        tiles.append((p, t, -length))
        pattern[p : p - length], text[t : t - length] = ["end"] * -length, [
            "close"
        ] * -length


def embed_passages(*passages):
    return " ".join(
        f"{generate_text(i, 10)} {' '.join(passage)}"
        for i, passage in enumerate(passages)
    )


def benchmark(spark, *extra_items):
    items = [(item_id, " ".join(words)) for item_id, words in ITEMS.items()]
    return table(spark, [*items, *extra_items], BENCHMARK_SCHEMA)


def find_leaked_items(texts, items, criteria=ContaminationCriteria()):
    index = SeedIndex(pa.table({"item_id": range(len(items)), "text": items}), criteria)
    return index.verdicts(pa.array(texts)).field("item_ids").to_pylist()


@settings(deadline=None, max_examples=300)
@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    assert greedy_tiles(pattern, text, min_match) == brute_force_tiles(
        pattern, text, min_match
    )


def test_hash_collisions_do_not_produce_tiles():
    # A Thue-Morse sequence and its complement collide under any polynomial hash modulo 2**64.
    pattern = [position.bit_count() % 2 for position in range(2048)]
    tiles = greedy_tiles(pattern, [1 - token for token in pattern], 4)
    assert tiles == [(0, 1024, 1024), (1024, 0, 1024)]


def test_long_run_of_repeated_token_is_tiled_left_to_right():
    tiles = greedy_tiles([7] * 3000 + [8] + [7] * 2000, [7] * 300_000, 4)
    assert tiles == [(0, 0, 3000), (3001, 3000, 2000)]


@settings(deadline=None, max_examples=200)
@given(TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 4))
def test_seed_join_matches_all_pairs_tiling(texts, items, min_match):
    def is_contaminated(text, item):
        n_covered = sum(tile.length for tile in greedy_tiles(item, text, min_match))
        return n_covered >= max(len(item) / 2, min(8, len(item)), 1)

    expected = [
        [i for i, item in enumerate(items) if is_contaminated(text, item)]
        for text in texts
    ]
    texts, items = (
        [" ".join(map(str, tokens)) for tokens in token_lists]
        for token_lists in (texts, items)
    )
    assert find_leaked_items(texts, items, ContaminationCriteria(min_match)) == expected


def test_prefix_shared_by_all_items_does_not_trigger_tiling():
    prefix = "which of the following is the best answer to the question"
    items = [" ".join([prefix, *words]) for words in ITEMS.values()]
    with mock.patch(
        "affinery.llm.decontamination.greedy_tiles", wraps=greedy_tiles
    ) as tiling_spy:
        assert find_leaked_items([f"{generate_text(1)} {prefix}", items[5]], items) == [
            [],
            [5],
        ]
    assert tiling_spy.call_count == 1


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 2000])
def test_detects_contamination_regardless_of_passage_layout(
    spark, either_join, block_bytes
):
    words = ITEMS[3]
    cases = [
        (embed_passages(words), 1.0),
        (embed_passages(words[30:], words[10:30], words[:10]), 1.0),
        (",\n".join(words).upper(), 1.0),
        (embed_passages(words[:20]), 0.5),
        (generate_text(1, 200_000) + " " + embed_passages(words[:12], words[24:]), 0.7),
        (embed_passages(words[:19]), 0.0),
        (embed_passages(*[words[:10]] * 5), 0.0),
        (embed_passages(*(words[start : start + 3] for start in range(0, 40, 3))), 0.0),
        (embed_passages(words[::-1]), 0.0),
        *((text, 0.0) for text in EDGE_CASE_TEXTS),
    ]
    edge_case_items = [(3, " ".join(words)), (50, None), (51, ""), (52, "x")]
    docs = make_docs_df(spark, [text for text, _ in cases])
    actual = collect_by_doc_id(
        flag_contaminated(
            docs, benchmark(spark, *edge_case_items), block_bytes=block_bytes
        )
    )
    assert [actual[i][2:] for i in range(len(cases))] == [
        (coverage > 0, [3] if coverage else [], coverage) for _, coverage in cases
    ]


def test_tiles_are_independent_of_benchmark_block_size(spark):
    docs = make_docs_df(
        spark,
        [embed_passages(ITEMS[1][25:], ITEMS[1][:25], ITEMS[7]), generate_text(1)],
    )
    for block_bytes in (1000, 10**6):
        matches = find_benchmark_matches(
            docs, benchmark(spark), block_bytes=block_bytes
        )
        assert rows(matches.select("doc_id", "item_id", "tiles")) == [
            (0, 1, ((0, 35, 25), (25, 10, 15))),
            (0, 7, ((0, 70, 40),)),
        ]


def test_single_block_benchmark_uses_one_scan_and_no_shuffle(spark, no_broadcast):
    docs = make_docs_df(
        spark,
        [generate_text(1), embed_passages(ITEMS[7][:30], ITEMS[1][:20], ITEMS[4][:24])],
    )
    contaminated_docs = flag_contaminated(docs, benchmark(spark)).where("contaminated")
    plan = explain_plan(contaminated_docs).split("\n\n")[0]
    assert [
        plan.count(operator) for operator in ("Scan", "ArrowEvalPython", "Exchange")
    ] == [1, 1, 0]
    assert rows(contaminated_docs.select("doc_id", "item_ids", "coverage")) == [
        (1, (1, 4, 7), 0.75)
    ]


def test_short_item_requires_full_match(spark):
    items = table(spark, [(1, "what is the capital of Xanadu")], BENCHMARK_SCHEMA)
    docs = make_docs_df(
        spark, ["So what is the capital of Peru?", "So what is the capital of Xanadu?"]
    )
    flagged = flag_contaminated(docs, items)
    assert rows(flagged.select("doc_id", "contaminated")) == [(0, False), (1, True)]


def test_handles_repetition_null_ids_and_empty_benchmark(spark):
    docs = make_docs_df(
        spark, [(1, "la " * 20_000)] * 2 + [(1, "clean"), (None, "la " * 30)]
    )
    flagged = flag_contaminated(
        docs, table(spark, [(None, "la " * 30)], BENCHMARK_SCHEMA)
    )
    assert rows(flagged.select("doc_id", "coverage")) == [
        (1, 0.0),
        (1, 1.0),
        (1, 1.0),
        (None, 1.0),
    ]
    empty_benchmark_result = flag_contaminated(docs, table(spark, [], BENCHMARK_SCHEMA))
    assert empty_benchmark_result.where("NOT contaminated").count() == 4
