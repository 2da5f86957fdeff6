"""Tests for incrementally merging numbered batches into a stored basket table."""

import pytest

from affinery.plans.deliveries import basket_table, merge_deliveries, init_basket_table
from tests.support import (
    Stopped,
    to_sorted_tuples,
    make_pairs_df,
    rows,
    count_rows_by_folder,
)

INITIAL_BASKETS = {"quiet": ["art"], "resent": ["art", "art"], "growing": ["news"]}
DELIVERED_EVENTS = [
    ("resent", "art", 2),
    ("growing", "kids", 2),
    ("growing", "kids", 2),
    ("growing", "art", 9),
    ("growing", "kids", 10),
    ("newcomer", "vlog", 2),
    ("newcomer", "art", 10),
]
EXPECTED_MERGED_ROWS = to_sorted_tuples(
    [
        ("quiet", ["art"], 0, None, "unchanged"),
        ("resent", ["art"], 0, None, "unchanged"),
        ("growing", ["art", "kids", "news"], 2, 9, "updated"),
        ("newcomer", ["art", "vlog"], 2, 10, "inserted"),
    ]
)


@pytest.fixture
def table(spark, tmp_path):
    target_table = basket_table(spark, str(tmp_path))
    init_basket_table(target_table, make_pairs_df(spark, INITIAL_BASKETS))
    return target_table


@pytest.fixture(scope="module")
def delivered(spark):
    return spark.createDataFrame(
        DELIVERED_EVENTS, "entity_id string, item string, batch_no int"
    )


def test_merge_applies_batches_in_order_and_is_idempotent(
    spark, table, delivered, either_join
):
    assert merge_deliveries(table, delivered) == [2, 9, 10]
    reopened = basket_table(spark, table.path)
    init_basket_table(reopened, make_pairs_df(spark, INITIAL_BASKETS))
    assert merge_deliveries(reopened, delivered) == []
    assert rows(reopened.read()) == EXPECTED_MERGED_ROWS


def test_incremental_merges_match_single_merge(table, delivered):
    for batch_no in (2, 9, 10):
        assert merge_deliveries(table, delivered.where(f"batch_no <= {batch_no}")) == [
            batch_no
        ]
    assert rows(table.read()) == EXPECTED_MERGED_ROWS


def test_interrupted_merge_resumes_after_last_committed_batch(
    spark, table, delivered, monkeypatch
):
    original_upsert = table.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise Stopped

    monkeypatch.setattr(table, "upsert", upsert_then_fail)
    with pytest.raises(Stopped):
        merge_deliveries(table, delivered)
    reopened = basket_table(spark, table.path)
    assert ("growing", ("kids", "news"), 1, 2, "updated") in rows(reopened.read())
    assert merge_deliveries(reopened, delivered) == [9, 10]
    assert rows(reopened.read()) == EXPECTED_MERGED_ROWS


def test_redelivered_batch_adds_late_arriving_rows(table, delivered):
    partial_df = delivered.where("batch_no > 2 OR item = 'vlog'")
    assert merge_deliveries(table, partial_df) == [2, 9, 10]
    assert merge_deliveries(table, delivered) == [2]
    assert merge_deliveries(table, delivered) == []
    assert rows(table.read()) == EXPECTED_MERGED_ROWS


def test_new_item_for_hot_key_writes_single_row(spark, tmp_path):
    table = basket_table(spark, str(tmp_path))
    pairs_df = spark.range(100_001).selectExpr(
        "'shared' AS entity_id", "string(id) AS item"
    )
    init_basket_table(table, pairs_df.where("item <> '7'"))
    merge_deliveries(
        table, pairs_df.where("item IN ('7', '8')").selectExpr("*", "1 AS batch_no")
    )
    assert sorted(count_rows_by_folder(spark, tmp_path).values()) == [1, 100_000]
    assert rows(table.read().selectExpr("size(items)", "n_added")) == [(100_001, 1)]
