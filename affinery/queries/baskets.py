"""Queries for building, pruning and splitting baskets."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.keys import normalized_name
from affinery.operators import baskets, splitting
from affinery.operators.recommending import request_baskets
from affinery.plans import preparation
from affinery.plans.reporting import render_row
from affinery.queries.inputs import load_genre_baskets, load_genre_pairs
from affinery.sources.tables import read_table

log = logging.getLogger(__name__)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cleaned basket per viewer, keeping dominant categories and single-item baskets."""
    return preparation.prepare_baskets(load_genre_pairs(spark, data_dir)).built


def find_dominant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the categories that are too widely watched to indicate viewer preference."""
    return baskets.find_dominant_items(build_baskets(spark, data_dir))


def remove_dominant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove dominant categories from every basket, keeping baskets that become empty."""
    viewer_baskets = build_baskets(spark, data_dir)
    return baskets.remove_items(
        viewer_baskets, baskets.find_dominant_items(viewer_baskets)
    )


def prepare_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pruned baskets for mining, and log the dominant categories and basket counts."""
    prepared = preparation.prepare_baskets(load_genre_pairs(spark, data_dir))
    log.info(
        "Dominant categories: %s\n%s",
        prepared.dominant_items,
        render_row(prepared.stats()),
    )
    return prepared.baskets


def basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of built, kept and removed baskets, and the mean size of those kept."""
    return preparation.prepare_baskets(load_genre_pairs(spark, data_dir)).stats()


def split_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label baskets with an 80/20 train/test split that is deterministic across clusters."""
    return splitting.mark_training(load_genre_baskets(spark, data_dir))


def filter_min_basket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request baskets with at least two distinct categories."""
    return baskets.filter_min_basket_size(_load_request_baskets(spark, data_dir))


def remove_blocked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocked categories from request baskets and keep baskets with at least two left."""
    blocked_items = read_table(spark, data_dir, "blocked_categories").select(
        normalized_name(F.col("category_name")).alias("item")
    )
    requests = _load_request_baskets(spark, data_dir).withColumn(
        "n_sent", F.size("items")
    )
    filtered = baskets.filter_min_basket_size(
        baskets.remove_items(requests, blocked_items, key="request_id")
    )
    n_removed = F.col("n_sent") - F.size("items")
    return filtered.select("request_id", "items", n_removed.alias("n_removed"))


def leave_one_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build test cases by holding out the last item of each request basket."""
    return splitting.leave_one_out(_load_request_baskets(spark, data_dir))


def _load_request_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_baskets(read_table(spark, data_dir, "basket_requests"))
