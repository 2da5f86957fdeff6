"""Recommendation queries for viewers and app requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinery.operators import recommending
from affinery.operators.rules import association_rules, filter_quality_rules
from affinery.plans.preparation import prepare_baskets
from affinery.plans.publishing import publish_recommendations
from affinery.queries.inputs import (
    load_app_requests,
    curated_rules,
    load_genre_baskets,
    load_genre_pairs,
    load_title_pairs,
)
from affinery.sources.checkpoints import materialize, scratch_path
from affinery.sources.versioned import VersionedTable


def recommend_for_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mined viewer's basket with all unseen categories recommended by quality rules."""
    baskets = load_genre_baskets(spark, data_dir)
    return recommending.recommend(
        baskets, filter_quality_rules(association_rules(baskets))
    )


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for each request using rules mined from the watch log."""
    rules = association_rules(load_genre_baskets(spark, data_dir))
    return recommending.recommend(load_app_requests(spark, data_dir), rules).drop(
        "items"
    )


def recommend_from_rule_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations for each request using editor-curated rules."""
    rules = curated_rules(spark, data_dir)
    return recommending.recommend(load_app_requests(spark, data_dir), rules).drop(
        "items"
    )


def ranked_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each viewer's top three unseen categories with their supporting rules."""
    pairs = load_genre_pairs(spark, data_dir)
    table = VersionedTable(spark, scratch_path(spark, "recommendations"))
    publish_recommendations(
        pairs, association_rules(prepare_baskets(pairs).baskets), table
    )
    return table.read()


def title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five unseen titles per viewer."""
    pairs = load_title_pairs(spark, data_dir)
    rules = materialize(association_rules(prepare_baskets(pairs).baskets))
    return recommending.rank_for_entities(pairs, rules, k=5).withColumnRenamed(
        "item", "content_id"
    )


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new viewers each category would be recommended to, including zero counts."""
    baskets = load_genre_baskets(spark, data_dir)
    rules = materialize(filter_quality_rules(association_rules(baskets)))
    return recommending.recommendation_reach(baskets, rules)
