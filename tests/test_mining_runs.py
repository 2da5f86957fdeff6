"""Tests for rule mining with automatic threshold selection."""

import pytest
from pyspark.sql import functions as F

from affinery.plans import mining
from affinery.settings import Quality
from tests.support import make_baskets_df, brute_force_rules, random_baskets, rows


@pytest.mark.parametrize(
    ("n_alike", "n_attempts", "n_rules"), [(20, 1, 2), (10, 2, 2), (2, 3, 2), (0, 3, 0)]
)
def test_fallback_stops_at_first_attempt_with_rules(
    spark, n_alike, n_attempts, n_rules
):
    unique_items = F.array(F.concat(F.lit("x"), "id"), F.concat(F.lit("y"), "id"))
    items = F.when(F.col("id") < n_alike, F.lit(["aaa", "bbb"])).otherwise(unique_items)
    attempts = mining.mine_with_fallback(
        spark.range(20_000).select(items.alias("items"))
    )
    assert attempts[-1].rules.count() == n_rules
    attempts_df = mining.attempts_table(attempts).select(
        "attempt", "n_rules", "is_final"
    )
    failed_attempts = [(attempt, 0, False) for attempt in range(1, n_attempts)]
    assert rows(attempts_df) == [*failed_attempts, (n_attempts, n_rules, True)]


@pytest.mark.parametrize("n_wanted", [1, 60, 10_000])
def test_support_search_matches_brute_force_at_each_attempt(spark, n_wanted):
    baskets, expected = random_baskets(6), []
    for attempt in range(1, 9):
        rules = brute_force_rules(baskets.values(), 0.5**attempt, 0.1)
        quality_rules = [rule for rule in rules if rule[5] >= 1.2 and rule[2] >= 3]
        is_final = len(quality_rules) >= n_wanted or attempt == 8
        expected.append(
            (attempt, 0.5**attempt, len(rules), len(quality_rules), is_final)
        )
        if is_final:
            break
    attempts_df, rules_df = mining.search_support(
        make_baskets_df(spark, baskets),
        n_wanted,
        quality=Quality(min_support_count=3),
        max_attempts=8,
    )
    assert rows(attempts_df) == expected
    assert rows(rules_df) == quality_rules
