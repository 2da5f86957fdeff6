"""Queries that run a streaming job over all available input and return its output table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.operators.rules import association_rules
from affinery.plans.deliveries import basket_table
from affinery.plans.publishing import rule_table
from affinery.plans.reporting import render_row
from affinery.queries.inputs import restore_csv_exports, load_genre_baskets
from affinery.sources.checkpoints import scratch_path
from affinery.sources.tables import stream_table
from affinery.sources.versioned import VersionedTable
from affinery.sources.watch_csv import stream_watch_csv
from affinery.streaming import monitoring, uptake
from affinery.streaming.baskets import track_baskets, track_pairs
from affinery.streaming.rules import serve_recommendations, track_quality_rules

log = logging.getLogger(__name__)


def stream_csv_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated (viewer, category) pairs from the incoming CSV files."""
    table = VersionedTable(spark, scratch_path(spark, "pairs"))
    track_pairs(
        stream_watch_csv(spark, restore_csv_exports(spark, data_dir)), table
    ).awaitTermination()
    return table.read()


def stream_audit_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid-row counts for each delivery batch."""
    table = monitoring.audit_table(spark, scratch_path(spark, "audit"))
    deliveries = stream_table(spark, data_dir, "watch_deliveries")
    monitoring.track_invalid_rows(deliveries, table).awaitTermination()
    return table.read()


def stream_daily_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per category and day."""
    table = monitoring.audience_table(spark, scratch_path(spark, "audience"))
    events = stream_table(spark, data_dir, "watch_log")
    monitoring.track_daily_audience(events, table).awaitTermination()
    return table.read()


def stream_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's unpruned basket, play count and latest play timestamp."""
    table = basket_table(spark, scratch_path(spark, "baskets"))
    track_baskets(stream_table(spark, data_dir, "watch_log"), table).awaitTermination()
    return table.read()


def stream_rule_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality rules published after the final micro-batch."""
    table = rule_table(spark, scratch_path(spark, "quality-rules"))
    events = stream_table(spark, data_dir, "watch_log", max_bytes=None)
    track_quality_rules(events, table).awaitTermination()
    return table.read()


def stream_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top category per request using rules published before the stream starts."""
    rules_table = rule_table(spark, scratch_path(spark, "rules"))
    rules_table.replace(association_rules(load_genre_baskets(spark, data_dir)))
    output_table = VersionedTable(spark, scratch_path(spark, "answers"))
    requests = stream_table(spark, data_dir, "basket_requests")
    serve_recommendations(requests, rules_table.path, output_table).awaitTermination()
    return output_table.read()


def stream_suggestion_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's recommendations played by its viewer within a week.

    Also logs the uptake rates.
    """
    rules_table = rule_table(spark, scratch_path(spark, "rules"))
    rules_table.replace(association_rules(load_genre_baskets(spark, data_dir)))
    output_table = uptake.outcome_table(spark, scratch_path(spark, "outcomes"))
    requests = stream_table(spark, data_dir, "basket_requests")
    plays = stream_table(spark, data_dir, "watch_deliveries")
    uptake.track_uptake(
        requests, plays, rules_table.path, output_table
    ).awaitTermination()
    outcomes = output_table.read()
    n_suggested = F.size("suggested").alias("n_suggested")
    log.info("Uptake of suggestions:\n%s", render_row(uptake.uptake_report(outcomes)))
    return outcomes.select("request_id", "entity_id", n_suggested, "taken")
