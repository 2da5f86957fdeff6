"""Tests for frequent itemset mining against brute-force and MLlib results."""

from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from affinery.operators import itemsets
from affinery.operators.baskets import collapse_baskets
from affinery.operators.itemsets import frequent_itemsets, maximal_itemsets
from tests.support import (
    TRAINING,
    make_baskets_df,
    brute_force_itemsets,
    random_baskets,
    rows,
)


def collect_itemsets(itemsets_df):
    result = rows(itemsets_df.select("items", "freq"))
    assert len(dict(result)) == len(result)
    return dict(result)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    baskets=st.lists(st.sets(st.integers(-3, 12), max_size=6), max_size=30),
    min_support=st.sampled_from([0.05, 0.1, 0.3]),
    longest_final_tail=st.sampled_from([1, 3, 16]),
)
def test_itemsets_match_brute_force_for_any_max_final_tail(
    spark, baskets, min_support, longest_final_tail
):
    baskets_df = make_baskets_df(
        spark, {str(i): sorted(items) for i, items in enumerate(baskets)}, "long"
    )
    with patch.object(itemsets, "MAX_FINAL_TAIL", longest_final_tail):
        itemsets_df = frequent_itemsets(baskets_df, min_support)
    assert collect_itemsets(itemsets_df) == brute_force_itemsets(baskets, min_support)


def test_large_baskets_are_mined_without_enumerating_subsets(spark, either_join):
    baskets = random_baskets(3, n_baskets=300, n_items=60, max_size=12)
    baskets["crawler"] = [f"genre {i:02}" for i in range(60)]
    baskets["shared"] = baskets["crawler"] + [f"tag {i:04}" for i in range(1500)]
    baskets_df = make_baskets_df(spark, baskets)
    expected_df = FPGrowth(minSupport=0.03).fit(baskets_df).freqItemsets
    assert collect_itemsets(frequent_itemsets(baskets_df, 0.03)) == collect_itemsets(
        expected_df.withColumn("items", F.sort_array("items"))
    )


def test_itemset_exactly_at_min_support_is_frequent(spark):
    # In floating point 0.07 * 100 is just above 7.
    baskets_df = make_baskets_df(
        spark, {str(i): ["a"] if i < 7 else [f"x{i}"] for i in range(100)}
    )
    assert collect_itemsets(frequent_itemsets(baskets_df, 0.07)) == {("a",): 7}


def test_basket_count_includes_empty_and_excludes_null_baskets(spark):
    baskets_df = make_baskets_df(spark, {"a": ["x"], "b": [], "c": None})
    assert rows(frequent_itemsets(baskets_df, 0.5)) == [(("x",), 1, 2)]


def test_weighted_baskets_are_equivalent_to_duplicates(spark):
    weighted_df = collapse_baskets(make_baskets_df(spark, TRAINING))
    assert weighted_df.count() == 6
    assert collect_itemsets(
        frequent_itemsets(weighted_df, 0.2)
    ) == brute_force_itemsets(TRAINING.values(), 0.2)


@pytest.mark.parametrize("longest_final_tail", [2, 16])
def test_min_support_is_applied_per_segment(spark, monkeypatch, longest_final_tail):
    monkeypatch.setattr(itemsets, "MAX_FINAL_TAIL", longest_final_tail)
    segments = {
        "web": random_baskets(1, 300),
        "tv": random_baskets(2, 20),
        "": random_baskets(3, 1),
    }
    records = [
        (name, items)
        for name, baskets in segments.items()
        for items in baskets.values()
    ]
    baskets_df = spark.createDataFrame(records, "platform string, items array<string>")
    itemsets_df = frequent_itemsets(baskets_df, 0.1, by=["platform"]).checkpoint()
    for name, baskets in segments.items():
        segment_df = itemsets_df.where(F.col("platform") == name)
        assert collect_itemsets(segment_df) == brute_force_itemsets(
            baskets.values(), 0.1
        )


def test_maximal_itemsets_have_no_frequent_superset(spark):
    baskets = random_baskets(4)
    frequent = brute_force_itemsets(baskets.values(), 0.03)
    expected = {
        s: n for s, n in frequent.items() if not any(set(s) < set(t) for t in frequent)
    }
    assert (
        collect_itemsets(
            maximal_itemsets(frequent_itemsets(make_baskets_df(spark, baskets), 0.03))
        )
        == expected
    )


def test_warns_when_single_basket_meets_min_support(spark, caplog):
    frequent_itemsets(make_baskets_df(spark, TRAINING), 0.1)
    assert "all its subsets frequent" in caplog.text
