"""Test train/test splits, fold assignment and held-out item selection."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from affinery.operators import splitting
from affinery.settings import Split
from tests.support import make_baskets_df, to_sorted_tuples, explain_plan, rows


@pytest.fixture(scope="module")
def baskets(spark):
    entity = F.concat(F.lit("u"), "id").alias("entity_id")
    return (
        spark.range(5000)
        .select(entity, F.array(F.lit("a")).alias("items"))
        .checkpoint()
    )


def test_hash_buckets_are_deterministic(spark):
    baskets_df = make_baskets_df(spark, {"1": [], "u01": []})
    assert rows(baskets_df.select("entity_id", splitting.hash_bucket())) == [
        ("1", 7868),
        ("u01", 8139),
    ]
    assert rows(splitting.assign_folds(baskets_df, 5).drop("items")) == [
        ("1", 3),
        ("u01", 4),
    ]


@pytest.mark.parametrize("method", ["hash", "random"])
def test_split_covers_all_rows_and_is_independent_of_partitioning(baskets, method):
    training, test = map(rows, splitting.split_baskets(baskets, Split(method=method)))
    assert to_sorted_tuples(training + test) == rows(baskets)
    assert len(training) == pytest.approx(4000, abs=2 * 5000**0.5)
    assert (
        rows(splitting.split_baskets(baskets.repartition(3), Split(method=method))[1])
        == test
    )
    assert (
        rows(splitting.split_baskets(baskets, Split(seed=1, method=method))[1]) != test
    )


@pytest.mark.parametrize("method", ["hash", "random"])
def test_adding_baskets_preserves_split_assignments(baskets, method):
    in_subset = F.length("entity_id") < 5
    full_split = splitting.mark_training(baskets, Split(method=method))
    subset_split = splitting.mark_training(
        baskets.where(in_subset).checkpoint(), Split(method=method)
    )
    assert rows(full_split.checkpoint().where(in_subset)) == rows(subset_split)
    assert "Exchange" not in explain_plan(full_split)


def test_random_split_is_independent_of_sample_with_same_seed(baskets):
    sample = splitting.sample_entities(baskets, 0.5)
    _, test = splitting.split_baskets(sample, Split(method="random"))
    assert test.count() == pytest.approx(500, abs=80)


def test_holds_out_last_item_by_code_point(spark):
    baskets_df = make_baskets_df(
        spark, {"a": ["zoo", "éveil", "art"], "b": ["art"], "c": []}
    )
    expected = [("a", ["art", "zoo"], "éveil"), ("b", [], "art"), ("c", [], None)]
    assert rows(splitting.leave_one_out(baskets_df)) == to_sorted_tuples(expected)


def test_holds_out_most_recently_started_item(spark):
    early = datetime(2025, 1, 1)
    late = datetime(2025, 2, 1)
    start_times = {
        "dated": [late, early],
        "tied": [late, late],
        "partly": [early, None],
    }
    start_times["undated"] = [None, None]
    start_rows = [(entity, "art", ts) for entity, (ts, _) in start_times.items()]
    start_rows += [(entity, "zoo", ts) for entity, (_, ts) in start_times.items()]
    start_rows.append(("partly", "pruned", late))
    holdout_cases = splitting.leave_latest_out(
        make_baskets_df(spark, {entity: ["art", "zoo"] for entity in start_times}),
        spark.createDataFrame(
            start_rows, "entity_id string, item string, started_at timestamp_ntz"
        ),
    )
    assert rows(holdout_cases) == [
        ("dated", ("zoo",), "art"),
        ("partly", ("zoo",), "art"),
        ("tied", ("art",), "zoo"),
        ("undated", ("art",), "zoo"),
    ]
