"""Test the sampled itemset preview against an exact run."""

import logging

import pytest
from pyspark.sql import functions as F

from affinery.operators.itemsets import frequent_itemsets
from affinery.plans.preparation import prepare_baskets, materialize_pairs
from affinery.plans.preview import preview_itemsets
from affinery.settings import JobSettings, Thresholds
from tests.support import before_storing, explain_plan, rows


def make_synthetic_events(spark, n_entities, *item_exprs):
    """Generate one event per entity for each non-null expression in `item_exprs`."""
    item = F.explode(F.array_compact(F.array(*item_exprs)))
    entity = F.col("id").cast("string").alias("entity_id")
    return spark.range(n_entities).select(entity, item.alias("item"))


def item_by_hash_sample(item, n_buckets):
    return F.when(F.pmod(F.xxhash64("id", F.lit(item)), F.lit(n_buckets)) == 0, item)


def item_for_percent(item, percent):
    return F.when(F.col("id") % 100 < percent, item)


def compute_exact_supports(events, min_support):
    itemsets = frequent_itemsets(
        prepare_baskets(materialize_pairs(events)).baskets, min_support
    )
    return {items: freq / n for items, freq, n in rows(itemsets)}


def compute_preview_supports(events, min_support):
    return dict(
        rows(preview_itemsets(events, JobSettings(ladder=(Thresholds(min_support),))))
    )


def assert_within_bounds(events, min_support):
    exact = compute_exact_supports(events, min_support / 2)
    preview = compute_preview_supports(events, min_support)
    assert {
        items for items, support in exact.items() if support >= 2 * min_support
    } <= set(preview)
    assert preview == pytest.approx(
        {items: exact[items] for items in preview}, rel=0.15
    )
    return exact, preview


def test_sampled_preview_approximates_exact_supports(spark, caplog):
    bucket_counts = {"a": 2, "b": 3, "c": 5, "d": 9, "e": 20, "f": 45}
    genres = [item_by_hash_sample(*spec) for spec in bucket_counts.items()]
    parity = F.when(F.col("id") % 2 == 0, "even").otherwise("odd")
    unique_tag = F.concat(F.lit("tag "), "id")
    events = make_synthetic_events(
        spark, 400_000, *genres, parity, unique_tag, item_for_percent("news", 80)
    )
    with caplog.at_level(logging.INFO, "affinery"):
        exact, preview = assert_within_bounds(events, 0.01)
    assert preview[("a",)] != exact[("a",)]
    assert "Previewing with 0.2" in caplog.text


@pytest.mark.parametrize(
    "held",
    [
        {"a": 5, "b": 5, "c": 100},
        {"a": 60, "b": 70, "c": 100},
        {"a": 60, "b": 60, "c": 100, "d": 1},
    ],
    ids=["few kept baskets", "a share at the limit", "a cutoff at the limit"],
)
def test_sampling_does_not_affect_pruning(spark, held):
    events = make_synthetic_events(
        spark, 50_000, *(item_for_percent(*spec) for spec in held.items())
    )
    assert (
        compute_preview_supports(events, 0.1)
        == compute_exact_supports(events, 0.1)
        != {}
    )


def test_log_is_scanned_once(spark):
    events = make_synthetic_events(
        spark, 50_000, item_for_percent("a", 50), item_by_hash_sample("b", 2)
    )
    plans = []
    with before_storing(spark, lambda df: plans.append(explain_plan(df)) or df):
        plans.append(
            explain_plan(
                preview_itemsets(events, JobSettings(ladder=(Thresholds(0.2),)))
            )
        )
    assert sum("Range" in plan for plan in plans) == 1
