"""Shared input loaders that map source tables to entities and items for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.keys import normalized_id
from affinery.operators.recommending import normalize_rules, request_baskets
from affinery.operators.rules import association_rules
from affinery.operators.splitting import split_baskets
from affinery.plans.preparation import (
    prepare_baskets,
    materialize_pairs,
    get_valid_events,
)
from affinery.sources.checkpoints import materialize, scratch_path
from affinery.sources.tables import read_table
from affinery.sources.watch_csv import restore_csv_files


def watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw watch log."""
    return read_table(spark, data_dir, "watch_log")


def load_genre_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid watch events, with the viewer as entity and the category as item."""
    return get_valid_events(watch_log(spark, data_dir))


def load_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid viewer-category events delivered after the watch log was closed."""
    return get_valid_events(read_table(spark, data_dir, "watch_deliveries"))


def load_genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize distinct viewer-category pairs."""
    return materialize_pairs(load_genre_events(spark, data_dir))


def load_genre_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one category basket per viewer, pruned for mining."""
    return prepare_baskets(load_genre_pairs(spark, data_dir)).baskets


def build_genre_rules_and_test_set(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Mine rules from the training baskets and return them with the test baskets."""
    training, test = split_baskets(load_genre_baskets(spark, data_dir))
    return association_rules(training), test


def load_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize distinct viewer-title pairs, with `content_id` as item."""
    plays = watch_log(spark, data_dir).select(
        normalized_id(F.col("hash_watcher_id")).alias("entity_id"),
        F.col("content_id").alias("item"),
    )
    return materialize_pairs(
        plays.where((F.col("entity_id") != "") & F.col("item").isNotNull())
    )


def load_app_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize app requests as `(request_id, items)` rows."""
    return materialize(request_baskets(read_table(spark, data_dir, "basket_requests")))


def curated_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load editor-curated rules with a non-empty normalized antecedent and consequent."""
    return normalize_rules(read_table(spark, data_dir, "curated_rules"))


def restore_csv_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived CSV exports to a new shared directory and return its path."""
    csv_dir = scratch_path(spark, "watch-csv")
    restore_csv_files(read_table(spark, data_dir, "watch_csv_lines"), csv_dir)
    return csv_dir
