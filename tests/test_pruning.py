"""Test the pruning steps from pairs to baskets at boundary values and against brute force."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinery.operators import baskets, pruning
from affinery.operators.joins import BROADCAST_LIMIT_KEY
from affinery.plans import preparation
from affinery.settings import JobSettings, Pruning
from tests.support import (
    make_baskets_df,
    before_storing,
    brute_force_baskets,
    make_events_df,
    to_sorted_tuples,
    make_pairs_df,
    explain_plan,
    random_baskets,
    rows,
)

# Entity ranges chosen to hit the pruning boundaries. A bot has every item except the rare one.
ENTITIES_BY_ITEM = {
    "news": range(180),
    "movies": range(140),
    "vlog": range(140, 190),
    "sports": range(150, 200),
    "kids": range(49),
    "rare": range(49),
}


@pytest.fixture(scope="module")
def pairs(spark):
    items_by_entity = defaultdict(
        list, bot=[item for item in ENTITIES_BY_ITEM if item != "rare"]
    )
    for item, entity_ids in ENTITIES_BY_ITEM.items():
        for i in entity_ids:
            items_by_entity[f"u{i:03}"].append(item)
    return make_pairs_df(spark, items_by_entity)


@pytest.fixture(params=["small vocabulary", "large vocabulary"])
def either_vocabulary(request, monkeypatch):
    if request.param == "large vocabulary":
        monkeypatch.setattr(preparation, "MAX_OUTLIER_BASKET", 0)


def test_keeps_item_at_min_frequency(pairs):
    item_counts = pruning.item_frequency(pruning.prune_rare_items(pairs))
    assert dict(rows(item_counts)) == {
        "news": 181,
        "movies": 141,
        "vlog": 51,
        "sports": 51,
        "kids": 50,
    }


def test_large_vocabulary_shuffles_only_long_tail(
    spark, pairs, no_broadcast, monkeypatch
):
    monkeypatch.setattr(pruning, "POPULAR_SHARE", 0.2)
    vocabulary = pruning.find_vocabulary(pairs)
    spark.conf.set(BROADCAST_LIMIT_KEY, vocabulary.items.metrics["n_bytes"] - 1)
    filtered_pairs = vocabulary.restrict(pairs).select(pairs.columns)
    assert "BroadcastHashJoin LeftSemi" in explain_plan(filtered_pairs)
    assert "SortMergeJoin LeftSemi" in explain_plan(filtered_pairs)
    assert rows(filtered_pairs) == rows(pairs.where("item != 'rare'"))


def test_only_entities_strictly_above_cutoff_are_outliers(pairs, either_join):
    vocabulary = pruning.find_vocabulary(pairs)
    filtered_pairs = vocabulary.restrict(pairs)
    activity = preparation.compute_entity_activity(filtered_pairs)
    assert rows(activity.outliers()) == [("bot", 5, 3)]
    assert (
        pruning.drop_outlier_entities(filtered_pairs, activity.outliers()).count()
        == 469
    )
    report = preparation.build_cleaning_report(vocabulary, activity, 1000)
    assert rows(report) == [(6, 5, 3, 1, 1000, 469, 0.469)]


@pytest.mark.parametrize(
    ("n", "cutoff"), [(0, None), (1, 1), (99, 99), (100, 99), (101, 100)]
)
def test_cutoff_uses_nearest_rank_quantile(spark, n, cutoff):
    assert rows(pruning.activity_cutoff(spark.range(1, n + 1).toDF("n_items"))) == [
        (n, cutoff)
    ]


def test_keeps_item_at_max_share(pairs, either_vocabulary, either_join):
    prepared = preparation.prepare_baskets(pairs)
    assert prepared.dominant_items == ["news"]
    assert rows(prepared.stats()) == [(200, 89, 111, 2.0)]
    basket_counts = Counter(items for _, items in rows(prepared.baskets))
    assert basket_counts == {("kids", "movies"): 49, ("sports", "vlog"): 40}


@pytest.mark.parametrize(
    ("n_ordinary_holders", "bots_hold_it", "dominant"),
    [(63, True, []), (64, False, ["news"]), (85, True, ["news"]), (30, True, [])],
)
def test_dominant_item_detection_excludes_outliers(
    spark, n_ordinary_holders, bots_hold_it, dominant
):
    items_by_entity = {
        f"u{i}": ["news" if i < n_ordinary_holders else f"own {i}"] for i in range(90)
    }
    items_by_entity |= {
        f"bot {i}": ["art", "news" if bots_hold_it else "golf"] for i in range(10)
    }
    config = Pruning(min_entities=1, outlier_quantile=0.9)
    assert (
        preparation.prepare_baskets(
            make_pairs_df(spark, items_by_entity), config
        ).dominant_items
        == dominant
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 1000),
    min_entities=st.sampled_from([1, 15]),
    quantile=st.sampled_from(["0.5", "0.9", "1"]),
    max_share=st.sampled_from(["0.3", "0.6", "1"]),
)
def test_all_pruning_steps_match_brute_force(
    spark, seed, min_entities, quantile, max_share
):
    items_by_entity = random_baskets(seed, n_items=20)
    config = Pruning(min_entities, float(quantile), max_share=float(max_share))
    prepared = preparation.prepare_baskets(
        make_pairs_df(spark, items_by_entity), config
    )
    expected = brute_force_baskets(items_by_entity, min_entities, quantile, max_share)
    assert rows(prepared.baskets) == to_sorted_tuples(expected.items())


def test_drops_both_moderate_and_extreme_outliers(spark, monkeypatch):
    monkeypatch.setattr(preparation, "MAX_OUTLIER_BASKET", 5)
    inliers = {f"u{i}": ["art", f"own {i}"] for i in range(300)}
    outliers = {f"bot {size}": [f"tag {i}" for i in range(size)] for size in (3, 5, 6)}
    baskets_df, _ = preparation.build_baskets_without_outliers(
        make_pairs_df(spark, inliers | outliers), 1000
    )
    assert rows(baskets_df) == to_sorted_tuples(inliers.items())


def test_oversized_entities_are_detected_from_sample_and_counted_exactly(spark):
    sizes = {
        "shared": 9000,
        "crawler": 1001,
        "at the limit": 1000,
        "keen": 700,
        "casual": 3,
    }
    items_by_entity = {
        entity: [f"tag {i}" for i in range(size)] for entity, size in sizes.items()
    }
    oversized = pruning.find_giant_entities(make_pairs_df(spark, items_by_entity), 1000)
    assert rows(oversized.table) == [("crawler", 1001), ("shared", 9000)]


@pytest.mark.parametrize("noticed_above", [3, 4, 99])
def test_undetected_oversized_entities_do_not_affect_baskets(
    spark, monkeypatch, noticed_above
):
    def find_with_test_threshold(pairs, _):
        return pruning.find_giant_entities(pairs, noticed_above)

    monkeypatch.setattr(preparation, "MAX_OUTLIER_BASKET", 3)
    monkeypatch.setattr(preparation, "find_giant_entities", find_with_test_threshold)
    items_by_entity = random_baskets(2, n_items=20, max_size=9)
    config = JobSettings(
        pruning=Pruning(min_entities=1, outlier_quantile=0.9, max_share=1.0)
    )
    baskets_df = preparation.baskets_from_events(
        make_events_df(spark, items_by_entity), config
    )
    assert rows(baskets_df) == to_sorted_tuples(
        brute_force_baskets(items_by_entity, 1, "0.9", "1").items()
    )


def test_large_quantile_error_keeps_bot(pairs):
    prepared = preparation.prepare_baskets(pairs, Pruning(quantile_error=0.01))
    assert prepared.activity.cutoff == 5
    assert prepared.dominant_items == ["movies", "news"]
    assert prepared.baskets.count() == 41


def test_empty_input_produces_no_baskets(pairs, either_vocabulary):
    prepared = preparation.prepare_baskets(pairs.limit(0))
    assert rows(prepared.stats()) == [(0, 0, 0, None)]
    report = preparation.build_cleaning_report(
        prepared.vocabulary, prepared.activity, 0
    )
    assert rows(report) == [(0, 0, None, 0, 0, 0, None)]


@pytest.mark.parametrize("n_unknown", [0, baskets.MAX_LITERAL_ITEMS])
def test_short_and_long_blocklists_remove_same_items(spark, n_unknown):
    baskets_df = make_baskets_df(
        spark, {"a": ["kids", "news", "vlog"], "b": ["news"], "c": [], "d": ["x"]}
    )
    names = ["news", "news", None, "vlog", *(f"tag {i}" for i in range(n_unknown))]
    blocklist_df = spark.createDataFrame([(name,) for name in names], "item string")
    expected = [("a", ["kids"]), ("b", []), ("c", []), ("d", ["x"])]
    assert rows(baskets.remove_items(baskets_df, blocklist_df)) == to_sorted_tuples(
        expected
    )
    assert rows(baskets.remove_items(baskets_df, blocklist_df.limit(0))) == rows(
        baskets_df
    )


def brute_force_prune(pairs, min_entities, min_items):
    while True:
        per_entity, per_item = Counter(e for e, _ in pairs), Counter(
            i for _, i in pairs
        )
        filtered_pairs = [
            (e, i)
            for e, i in pairs
            if per_entity[e] >= min_items and per_item[i] >= min_entities
        ]
        if filtered_pairs == pairs:
            return to_sorted_tuples(filtered_pairs)
        pairs = filtered_pairs


def test_iterative_pruning_matches_brute_force(spark):
    pairs_df = make_pairs_df(
        spark, random_baskets(1, n_baskets=80, n_items=40, max_size=4)
    )
    expected = brute_force_prune(rows(pairs_df), 4, 2)
    assert expected
    assert (
        rows(pruning.prune_until_stable(pairs_df, 4, 2).select("entity_id", "item"))
        == expected
    )


def test_iterative_pruning_removes_chain_and_keeps_k_core(spark):
    core = {"x": ["t0", "other"], "y": ["t0", "other"]}
    chain = {f"u{i}": [f"t{i}", f"t{i + 1}"] for i in range(6)}
    pruned = pruning.prune_until_stable(make_pairs_df(spark, core | chain), 2, 2)
    assert rows(pruned.select("entity_id", "item")) == rows(make_pairs_df(spark, core))


def test_pruning_long_chain_materializes_pairs_once(spark):
    core = {"x": ["t0", "other"], "y": ["t0", "other"]}
    pairs = make_pairs_df(
        spark, core | {f"u{i}": [f"t{i}", f"t{i + 1}"] for i in range(20)}
    )
    written_columns = []
    with before_storing(
        spark, lambda df: written_columns.append(set(df.columns)) or df
    ):
        pruned = pruning.prune_until_stable(pairs, 2, 2)
    assert written_columns.count({"entity_id", "item"}) == 1
    assert rows(pruned.select("entity_id", "item")) == rows(make_pairs_df(spark, core))
