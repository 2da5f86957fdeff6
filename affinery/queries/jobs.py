"""Queries for CSV ingestion, end-to-end jobs and table maintenance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.keys import normalized_id
from affinery.operators.profiling import describe_schema
from affinery.operators.rules import association_rules, filter_quality_rules
from affinery.plans import deliveries, publishing
from affinery.plans.affinity_job import AffinityRun, run_affinity_job, run_csv_job
from affinery.plans.erasure import ViewingStore
from affinery.plans.preparation import prepare_baskets, materialize_pairs
from affinery.plans.reporting import render_report
from affinery.queries.inputs import (
    restore_csv_exports,
    load_delivered_events,
    load_genre_events,
    load_genre_pairs,
    watch_log,
)
from affinery.settings import JobSettings, Pruning, Split
from affinery.sources import watch_csv
from affinery.sources.checkpoints import scratch_path
from affinery.sources.tables import read_table

log = logging.getLogger(__name__)

ESTIMATED_SETTINGS = JobSettings(
    pruning=Pruning(quantile_error=0.01), split=Split(method="random")
)


def ingest_watch_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with an explicit schema, keeping rows with bad field counts or types."""
    return watch_csv.read_watch_csv(spark, restore_csv_exports(spark, data_dir))


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with inferred types and column names from the header."""
    return watch_csv.read_events_csv(spark, restore_csv_exports(spark, data_dir))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the schema inferred from all records in the CSV exports."""
    return describe_schema(read_events_csv(spark, data_dir))


def genre_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the affinity job on the CSV exports, log the full report and return the summary."""
    return _report_and_summarize(
        run_csv_job(spark, restore_csv_exports(spark, data_dir))
    )


def genre_affinity_job_estimated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV affinity job with inferred types, an approximate bot cutoff and a random split.

    The 1% rank error allows the cutoff to equal the maximum, in which case bots are not filtered
    out and inflate the rule counts.
    """
    run = run_csv_job(
        spark,
        restore_csv_exports(spark, data_dir),
        ESTIMATED_SETTINGS,
        infer_types=True,
    )
    return _report_and_summarize(run)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the affinity job on the watch log and return the summary."""
    return run_affinity_job(watch_log(spark, data_dir)).summary


def publish_rule_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model trained on all viewers' baskets and read its rules back."""
    path = scratch_path(spark, "rule-model")
    publishing.publish_rule_model(watch_log(spark, data_dir), path, run_id="watch-log")
    return publishing.load_rule_model(spark, path).rules


def merge_deliveries_into_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a basket table from the log, upsert each daily delivery and return the result."""
    table = deliveries.basket_table(spark, scratch_path(spark, "baskets"))
    deliveries.init_basket_table(table, load_genre_events(spark, data_dir))
    deliveries.merge_deliveries(table, load_delivered_events(spark, data_dir))
    return table.read()


def refresh_rules_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log's quality rules, refresh them with the deliveries and return the diff."""
    table = publishing.rule_table(spark, scratch_path(spark, "quality-rules"))
    log_pairs = load_genre_pairs(spark, data_dir)
    table.replace(_mine_quality_rules(log_pairs))
    delivered_pairs = load_delivered_events(spark, data_dir).select(log_pairs.columns)
    return publishing.refresh_rules(
        table, _mine_quality_rules(materialize_pairs(log_pairs.union(delivered_pairs)))
    )


def forget_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log's pairs, baskets and rules, then apply the viewer erasure requests.

    Returns the updated rules with the remaining pair and basket counts.
    """
    store = ViewingStore(spark, scratch_path(spark, "viewing"))
    store.publish(load_genre_events(spark, data_dir))
    requests = read_table(spark, data_dir, "erasure_requests")
    store.forget(
        requests.select(normalized_id(F.col("hash_watcher_id")).alias("entity_id"))
    )
    return store.rules.read().select(
        "*",
        store.pairs.read().agg(F.count("*")).scalar().alias("n_pairs_left"),
        store.baskets.read()
        .agg(F.count_distinct("entity_id"))
        .scalar()
        .alias("n_baskets_left"),
    )


def _report_and_summarize(run: AffinityRun) -> DataFrame:
    """Return the run summary and log the report.

    Rendering the report triggers Spark jobs, so it is skipped unless INFO logging is enabled.
    """
    if log.isEnabledFor(logging.INFO):
        log.info("%s", render_report(run))
    return run.summary


def _mine_quality_rules(pairs: DataFrame) -> DataFrame:
    return filter_quality_rules(association_rules(prepare_baskets(pairs).baskets))
