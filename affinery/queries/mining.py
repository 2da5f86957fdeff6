"""Frequent itemset and association rule queries for categories, titles, clips and brands."""

from __future__ import annotations

import logging

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.keys import normalized_name
from affinery.operators import cooccurrence, grouping, itemsets, rules, sequences
from affinery.operators.cleaning import fill_missing_attributes
from affinery.operators.joins import LookupTable
from affinery.operators.recommending import baskets_for_rules
from affinery.operators.sessions import sessionize
from affinery.operators.splitting import split_baskets
from affinery.plans import mining
from affinery.plans.preparation import (
    baskets_from_events,
    build_baskets_without_outliers,
    prepare_baskets,
)
from affinery.plans.preview import preview_itemsets
from affinery.plans.reporting import render_top_rules
from affinery.queries.inputs import (
    curated_rules,
    load_genre_baskets,
    load_genre_events,
    load_genre_pairs,
    build_genre_rules_and_test_set,
    load_title_pairs,
)
from affinery.settings import JobSettings, Pruning, Thresholds, Validation
from affinery.sources.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_columns,
    scratch_path,
)
from affinery.sources.tables import read_table

log = logging.getLogger(__name__)

# Any non-empty clip code is valid, and clip data is too sparse to prune rare or dominant items.
CLIP_SETTINGS = JobSettings(
    item_col="clip_code",
    validation=Validation(invalid_values=(), pattern="", min_length=1),
    pruning=Pruning(min_entities=1, max_share=1.0),
)

BRAND_SETTINGS = JobSettings(entity_col="l_orderkey", item_col="p_brand")


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category itemsets from the training set."""
    training, _ = split_baskets(load_genre_baskets(spark, data_dir))
    return itemsets.frequent_itemsets(training).select("items", "freq")


def approx_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate frequent category itemsets and their support from a sample of viewers."""
    return preview_itemsets(load_genre_events(spark, data_dir))


def maximal_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent category itemsets that have no frequent superset."""
    freq_itemsets = materialize(
        itemsets.frequent_itemsets(load_genre_baskets(spark, data_dir))
    )
    return itemsets.maximal_itemsets(freq_itemsets).select("items", "freq")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules from the training set without filtering on lift."""
    mined_rules, _ = build_genre_rules_and_test_set(spark, data_dir)
    return mined_rules


def mllib_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules from the training set with MLlib FP-Growth and derive support counts."""
    training, _ = split_baskets(load_genre_baskets(spark, data_dir))
    estimator = FPGrowth(
        minSupport=Thresholds.min_support,
        minConfidence=Thresholds.min_confidence,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    return rules.from_mllib_rules(
        estimator.fit(training).associationRules, training.count()
    )


def filter_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the training rules by minimum lift and support count, and log how many pass."""
    flagged_rules, counts = materialize_with_metrics(
        rules.flag_quality_rules(association_rules(spark, data_dir)),
        before=F.count("*"),
        after=F.count_if("is_quality"),
    )
    log.info("%(after)d of %(before)d rules pass the quality filter", counts)
    return flagged_rules.where("is_quality").drop("is_quality")


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten quality rules, with antecedent and consequent as arrays."""
    return rules.top_rules(
        rules.filter_quality_rules(association_rules(spark, data_dir))
    )


def best_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality rule with the highest lift."""
    return rules.best_rule(
        rules.filter_quality_rules(association_rules(spark, data_dir))
    )


def top_genre_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten 'viewers of X also watch Y' rules and log them as a readable list."""
    quality_rules = rules.filter_quality_rules(association_rules(spark, data_dir))
    ranked_rules = materialize(rules.rank_readable_rules(quality_rules))
    log.info("Top rules:\n%s", render_top_rules(ranked_rules))
    return ranked_rules


def format_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top ten quality rules for display, with metrics as four-decimal strings."""
    quality_rules = rules.filter_quality_rules(association_rules(spark, data_dir))
    return rules.format_recommendations(rules.rank_readable_rules(quality_rules))


def non_redundant_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine quality rules from all viewers, dropping those that do not improve on a simpler rule."""
    mined_rules = rules.association_rules(load_genre_baskets(spark, data_dir))
    return rules.drop_redundant_rules(
        materialize(rules.filter_quality_rules(mined_rules))
    )


def rule_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statistically significant quality rules, correcting for multiple comparisons."""
    freq_itemsets = rules.store_itemsets(
        itemsets.frequent_itemsets(load_genre_baskets(spark, data_dir))
    )
    quality_rules = rules.filter_quality_rules(rules.derive_rules(freq_itemsets))
    flagged_rules = rules.flag_significant_rules(
        quality_rules, n_tested=freq_itemsets.metrics["n_choices"]
    )
    return flagged_rules.withColumn("evidence", F.round("evidence", 3))


def search_support_for_rule_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the highest support threshold that yields ten quality rules.

    Writes the resulting rules and returns the search attempts.
    """
    attempts, quality_rules = mining.search_support(load_genre_baskets(spark, data_dir))
    _write_output("quality-rules", quality_rules)
    return attempts


def mine_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine clip rules, falling back to lower thresholds if none are found.

    Writes the final itemsets and rules and returns a summary of each attempt.
    """
    baskets = baskets_from_events(
        read_table(spark, data_dir, "clip_views"), CLIP_SETTINGS
    )
    attempts = mining.mine_with_fallback(baskets)
    _write_output("clip-itemsets", attempts[-1].itemsets)
    _write_output("clip-rules", attempts[-1].rules)
    return mining.attempts_table(attempts)


def rules_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules separately for each platform."""
    events = fill_missing_attributes(load_genre_events(spark, data_dir))
    return rules.flag_quality_rules(mining.mine_by_segment(events, "platform"))


def monthly_rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules per month and add each rule's lift from the previous month."""
    events = load_genre_events(spark, data_dir)
    events_with_month = events.withColumn(
        "month_start", F.trunc(F.to_date("played_at"), "month")
    )
    return rules.with_previous_lift(
        mining.mine_by_segment(events_with_month, "month_start")
    )


def session_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category rules from per-session baskets for 'watch next' recommendations."""
    session_events = sessionize(load_genre_events(spark, data_dir))
    pairs = session_events.select(
        F.struct("entity_id", "session_no").alias("entity_id"), "item"
    )
    return rules.association_rules(prepare_baskets(materialize_columns(pairs)).baskets)


def viewing_order_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine sequential rules (X then Y -> Z) from each viewer's categories, ordered by first play."""
    grouped_plays = (
        load_genre_events(spark, data_dir)
        .dropna(subset="played_at")
        .groupBy("entity_id", "item")
    )
    first_plays = materialize_columns(
        grouped_plays.agg(F.min("played_at").alias("started_at"))
    )
    baskets = prepare_baskets(first_plays.drop("started_at")).baskets
    return sequences.mine_sequential_rules(
        sequences.build_timed_baskets(baskets, first_plays)
    )


def title_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine title-level association rules."""
    baskets = prepare_baskets(load_title_pairs(spark, data_dir)).baskets
    return rules.flag_quality_rules(rules.association_rules(baskets))


def title_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group titles connected by strong bidirectional rules and count each group's viewers."""
    baskets = prepare_baskets(load_title_pairs(spark, data_dir)).baskets
    return grouping.find_affinity_groups(baskets).withColumnRenamed(
        "item", "content_id"
    )


def brand_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for brands purchased in the same order."""
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_partkey"
    )
    parts = read_table(spark, data_dir, "part")
    brands = LookupTable(parts.select(F.col("p_partkey").alias("l_partkey"), "p_brand"))
    baskets = baskets_from_events(
        brands.join_to(line_items, ["l_partkey"]), BRAND_SETTINGS
    )
    training, _ = split_baskets(baskets)
    return rules.flag_quality_rules(rules.association_rules(training))


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the positive or negative association of each co-occurring category pair."""
    return cooccurrence.item_pair_affinity(load_genre_baskets(spark, data_dir))


def related_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed titles from other genres for each title."""
    catalog = read_table(spark, data_dir, "title_catalog").select(
        F.col("content_id").alias("item"),
        normalized_name(F.col("category_name")).alias("genre"),
    )
    genres = LookupTable(catalog.where(F.col("genre") != ""))
    catalog_pairs = genres.join_to(
        load_title_pairs(spark, data_dir), ["item"], "left_semi"
    )
    baskets, _ = build_baskets_without_outliers(catalog_pairs, genres.n_rows)
    related = cooccurrence.related_items(baskets, genres)
    return related.withColumnsRenamed(
        {"item": "content_id", "related_item": "related_id"}
    )


def score_curated_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, confidence and lift for the curated rules on unpruned viewing data."""
    pairs = load_genre_pairs(spark, data_dir)
    curated = curated_rules(spark, data_dir)
    n_viewers = pairs.select("entity_id").distinct().count()
    scored_rules = rules.measure_rules(
        curated, baskets_for_rules(pairs, curated), n_viewers
    )
    return scored_rules.select(
        "rule_id",
        "n_antecedent",
        "n_consequent",
        "support_count",
        "support",
        "confidence",
        "lift",
    )


def _write_output(name: str, table: DataFrame) -> None:
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    log.info("Wrote %s to %s", name, path)
