"""Tests for broadcast and salted lookup joins on skewed data."""

import pytest
from pyspark.sql import functions as F

from affinery.operators.joins import (
    BROADCAST_LIMIT_KEY,
    LookupTable,
    salted_join,
    spread,
)
from tests.support import before_storing, explain_plan, rows

N_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half of the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(
        F.col("id") % 101 > 0, F.col("id") % 1000
    )
    return spark.range(N_ROWS).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(0, 1500, 3).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(skewed, table, either_join, how):
    duplicated_df = table.union(table.where("key < 10"))
    joined_df = LookupTable(duplicated_df).join_to(skewed, ["key"], how)
    assert rows(joined_df) == rows(skewed.join(duplicated_df, "key", how))


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, table, no_broadcast):
    lookup = LookupTable(table)
    assert lookup.n_rows == 500
    spark.conf.set(BROADCAST_LIMIT_KEY, lookup.metrics["n_bytes"])
    assert "SortMergeJoin" not in explain_plan(lookup.join_to(skewed, ["key"]))
    spark.conf.set(BROADCAST_LIMIT_KEY, lookup.metrics["n_bytes"] - 1)
    assert "SortMergeJoin" in explain_plan(lookup.join_to(skewed, ["key"]))


def test_size_estimate_accounts_for_long_values(spark):
    wide_df = spark.range(10).select(F.array(F.repeat(F.lit("x"), 5000)).alias("items"))
    assert LookupTable(wide_df).metrics["n_bytes"] > 50_000


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["different rows", "copies"]
)
def test_salting_distributes_hot_key_across_partitions(spark, skewed, table, columns):
    checkpointed_df = skewed.repartition(64, "id").checkpoint().select(columns)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = salted_join(checkpointed_df, table, ["key"], "left")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(row["count"] for row in partition_sizes) < N_ROWS / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_shuffles_each_side_once(skewed, table, how):
    assert (
        explain_plan(salted_join(skewed, table, ["key"], how)).count("- Exchange (")
        == 2
    )


def test_int_and_long_join_keys_match(skewed, table, either_join):
    int_key_df = table.withColumn("key", F.col("key").cast("int"))
    assert rows(LookupTable(int_key_df).join_to(skewed, ["key"])) == rows(
        skewed.join(table, "key")
    )


def test_spread_repartitions_only_large_workloads(spark):
    small_df = spark.range(0, 100, 1, 1)
    assert spread(small_df, 1_000, "id") is small_df
    assert "hashpartitioning(id" in explain_plan(spread(small_df, 1e9, "id"))


def test_salting_is_skipped_without_hot_keys(spark, table):
    uniform_df = spark.range(N_ROWS).withColumnRenamed("id", "key")
    joined_df = salted_join(uniform_df, table, ["key"], "inner")
    assert "task" not in explain_plan(joined_df)
    assert joined_df.count() == 500


@pytest.mark.parametrize("demand", [None, "count"])
def test_join_to_computed_evaluates_input_once(spark, skewed, no_broadcast, demand):
    lookup = LookupTable(skewed.groupBy("key").count(), demand)
    plans = []
    with before_storing(spark, lambda df: plans.append(explain_plan(df)) or df):
        joined_df = lookup.select("key").join_to_computed(skewed, ["key"]).checkpoint()
    assert sum("Range" in plan for plan in plans) == 1
    assert "task" in plans[-1]
    assert rows(joined_df) == rows(skewed.dropna())
