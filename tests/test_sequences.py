"""Test sequential rules against brute-force subsequence counts."""

import random
from collections import Counter
from itertools import combinations, pairwise

from affinery.operators.sequences import mine_sequential_rules, build_timed_baskets
from affinery.settings import Thresholds
from tests.support import make_baskets_df, to_sorted_tuples, random_baskets, rows

SEQUENCE_SCHEMA = "entity_id string, item string, started_at int"


def test_sequential_rules_match_brute_force(spark, either_join):
    baskets = random_baskets(3, 300, n_items=6)
    rng = random.Random(1)
    sequences = {
        e: sorted((rng.randrange(5), item) for item in items)
        for e, items in baskets.items()
    }
    support_counts = Counter(
        tuple(item for _, item in subsequence)
        for sequence in sequences.values()
        for length in range(1, len(sequence) + 1)
        for subsequence in combinations(sequence, length)
        if all(earlier[0] < later[0] for earlier, later in pairwise(subsequence))
    )
    expected = [
        (items[:-1], items[-1:], n, n / 300, n / support_counts[items[:-1]])
        for items, n in support_counts.items()
        if len(items) > 1 and n >= 3 and n / support_counts[items[:-1]] >= 0.1
    ]
    start_rows = [
        (entity, item, ts)
        for entity, sequence in sequences.items()
        for ts, item in sequence
    ]
    timed_baskets = build_timed_baskets(
        make_baskets_df(spark, baskets),
        spark.createDataFrame(start_rows, SEQUENCE_SCHEMA),
    )
    assert rows(
        mine_sequential_rules(timed_baskets, Thresholds(0.01, 0.1))
    ) == to_sorted_tuples(expected)
    assert max(len(rule[0]) for rule in expected) > 1


def test_empty_input_produces_no_rules(spark):
    timed_baskets = build_timed_baskets(
        make_baskets_df(spark, {}), spark.createDataFrame([], SEQUENCE_SCHEMA)
    )
    assert rows(mine_sequential_rules(timed_baskets)) == []
