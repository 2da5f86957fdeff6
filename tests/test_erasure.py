"""Tests for erasing entities from stored pairs, baskets and rules."""

import pytest

from affinery.plans import erasure
from affinery.plans.erasure import ViewingStore
from affinery.settings import JobSettings, Pruning, Thresholds
from tests.support import (
    TRAINING,
    brute_force_baskets,
    brute_force_rules,
    to_sorted_tuples,
    make_pairs_df,
    rows,
    list_scratch_tables,
)

SETTINGS = JobSettings(pruning=Pruning(min_entities=1), ladder=(Thresholds(0.2, 0.5),))
RETAINED_BASKETS = {
    entity: items for entity, items in TRAINING.items() if entity not in ("t08", "t09")
}


@pytest.fixture
def listed(spark):
    ids = ["t08", "t09", "t09", "stranger", None]
    return spark.createDataFrame(ids, "string").toDF("entity_id")


def test_erasure_purges_entities_from_all_versions(
    spark, tmp_path, listed, either_join
):
    store = ViewingStore(spark, str(tmp_path), SETTINGS)
    events_df = make_pairs_df(spark, TRAINING)
    tables_before = list_scratch_tables(spark)
    store.publish(events_df)
    assert rows(store.rules.read()) == brute_force_rules(TRAINING.values(), 0.2, 0.5)
    assert store.forget(listed) == []
    assert list_scratch_tables(spark) <= tables_before

    # With t08 and t09 erased, "movies" is in over 70% of the baskets, so its rules are dropped.
    pruned = brute_force_baskets(RETAINED_BASKETS, min_entities=1)
    assert rows(store.rules.read()) == brute_force_rules(pruned.values(), 0.2, 0.5)
    assert rows(spark.read.parquet(f"{tmp_path}/baskets/data/*")) == to_sorted_tuples(
        RETAINED_BASKETS.items()
    )
    assert rows(spark.read.parquet(f"{tmp_path}/pairs/data/*")) == rows(
        make_pairs_df(spark, RETAINED_BASKETS)
    )
    assert store.forget(listed) == []
    assert (store.pairs.version, store.baskets.version, store.rules.version) == (
        2,
        2,
        2,
    )


def test_versions_from_another_run_are_reported_instead_of_deleted(
    spark, tmp_path, listed
):
    ViewingStore(spark, str(tmp_path), SETTINGS).publish(make_pairs_df(spark, TRAINING))
    existing_paths = sorted(
        map(str, [*tmp_path.glob("pairs/data/*"), *tmp_path.glob("baskets/data/*")])
    )
    assert (
        sorted(ViewingStore(spark, str(tmp_path), SETTINGS).forget(listed))
        == existing_paths
    )


def test_oversized_basket_is_split_across_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(erasure, "MAX_OUTLIER_BASKET", 100)
    tags = sorted(f"tag {i}" for i in range(1000))
    store = ViewingStore(spark, str(tmp_path))
    store.publish(make_pairs_df(spark, TRAINING | {"shared": tags}))
    chunks = [
        items for entity, items in rows(store.baskets.read()) if entity == "shared"
    ]
    assert len(chunks) == 10
    assert sorted(sum(chunks, ())) == tags
