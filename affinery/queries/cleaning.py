"""Queries for profiling and cleaning the watch log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.metrics import count_quantile
from affinery.operators import cleaning, profiling, pruning
from affinery.plans import preparation, publishing
from affinery.plans.reporting import render_figures, render_row
from affinery.queries.inputs import (
    load_genre_events,
    load_genre_pairs,
    load_title_pairs,
    watch_log,
)
from affinery.settings import Pruning
from affinery.sources.checkpoints import materialize_with_metrics, scratch_path
from affinery.sources.tables import read_table
from affinery.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Relative rank errors for the approximate quantile used as the outlier cutoff.
CUTOFF_RANK_ERRORS = {"loose": 0.01, "tight": 0.001}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw log."""
    return profiling.profile_table(watch_log(spark, data_dir))


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewer ids in the raw log, without normalising them."""
    return profiling.approx_distinct_entities(watch_log(spark, data_dir))


def approx_item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and approximate viewer counts per category, to help choose pruning thresholds."""
    return profiling.approx_item_frequency(load_genre_events(spark, data_dir))


def audit_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that fail each viewer id or category validation check."""
    normalized = cleaning.normalize_keys(watch_log(spark, data_dir))
    return profiling.audit_invalid_rows(normalized).drop("n_rows")


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the viewer id and category of every play."""
    normalized = cleaning.normalize_keys(watch_log(spark, data_dir))
    return normalized.select("play_id", "entity_id", "item")


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with a valid viewer id and category."""
    return load_genre_events(spark, data_dir).select(
        "play_id", "entity_id", "item", "played_at"
    )


def quarantine_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected plays to separate tables and return the rejects with their reason."""
    valid_table = VersionedTable(spark, scratch_path(spark, "valid-plays"))
    quarantine_table = VersionedTable(spark, scratch_path(spark, "quarantine"))
    publishing.quarantine_invalid_rows(
        watch_log(spark, data_dir), valid_table, quarantine_table
    )
    return quarantine_table.read().select(
        "play_id", "hash_watcher_id", "category_name", "reason"
    )


def fill_missing_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing platform and operating system values in `watch_deliveries` with 'Unknown'."""
    filled = cleaning.fill_missing_attributes(
        read_table(spark, data_dir, "watch_deliveries")
    )
    return filled.select(
        "play_id", "category_name", *cleaning.attribute_columns(filled)
    )


def dedupe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate plays to one row per viewer and category."""
    return cleaning.dedupe_pairs(load_genre_events(spark, data_dir))


def item_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct viewers per category."""
    return pruning.item_frequency(dedupe_pairs(spark, data_dir))


def prune_rare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewer-category pairs, excluding rare categories."""
    return pruning.prune_rare_items(load_genre_pairs(spark, data_dir)).select(
        "entity_id", "item"
    )


def entity_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the categories per viewer, excluding rare categories."""
    return pruning.entity_item_counts(prune_rare_items(spark, data_dir))


def activity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cutoff for suspected bots: the exact 99th percentile of categories per viewer."""
    return pruning.activity_cutoff(entity_item_counts(spark, data_dir))


def approx_activity_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the outlier cutoff at each rank error and count the viewers it would remove."""
    cutoff_exprs = {
        setting: count_quantile("n_items", Pruning.outlier_quantile, error)
        for setting, error in CUTOFF_RANK_ERRORS.items()
    }
    counts, cutoffs = materialize_with_metrics(
        entity_item_counts(spark, data_dir), **cutoff_exprs
    )
    result_structs = [
        F.struct(
            F.lit(setting).alias("setting"),
            F.count("*").alias("n_entities"),
            F.lit(cutoff).cast("long").alias("cutoff"),
            F.count_if(F.col("n_items") > F.lit(cutoff)).alias("n_outliers"),
        )
        for setting, cutoff in cutoffs.items()
    ]
    return counts.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def find_outlier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewers above the outlier cutoff (suspected bots)."""
    return preparation.compute_entity_activity(
        prune_rare_items(spark, data_dir)
    ).outliers()


def drop_outlier_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewer-category pairs, excluding rare categories and suspected bots."""
    pairs = prune_rare_items(spark, data_dir)
    return pruning.drop_outlier_entities(
        pairs, preparation.compute_entity_activity(pairs).outliers()
    )


def clean_watch_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessed log with platform and OS, and log the audit and cleaning report."""
    cleaned = preparation.clean_log(watch_log(spark, data_dir))
    log.info(
        "Audit:\n%s\nCleaning:\n%s",
        render_figures(cleaned.audit),
        render_row(cleaned.report),
    )
    return cleaned.pairs.select("entity_id", "item", "platform", "os")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many categories, suspected bots and rows preprocessing removes."""
    normalized = cleaning.normalize_keys(watch_log(spark, data_dir))
    pairs, audit = preparation.materialize_and_audit_pairs(normalized)
    vocabulary = pruning.find_vocabulary(pairs)
    activity = preparation.compute_entity_activity(vocabulary.restrict(pairs))
    return preparation.build_cleaning_report(vocabulary, activity, audit["n_rows"])


def prune_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively prune until each title has at least 50 viewers and each viewer at least 2 titles."""
    core_pairs = pruning.prune_until_stable(load_title_pairs(spark, data_dir))
    return core_pairs.select("entity_id", F.col("item").alias("content_id"))
