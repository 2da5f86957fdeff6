"""Jobs that publish models, recommendations, rules and quarantined rows for downstream use."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.operators.cleaning import with_rejection_reason
from affinery.operators.itemsets import frequent_itemsets
from affinery.operators.recommending import rank_for_entities
from affinery.operators.rules import (
    RULE_COLUMNS,
    RULE_KEY,
    derive_rules,
    filter_quality_rules,
)
from affinery.plans.preparation import baskets_from_events
from affinery.settings import JobSettings, Quality, Thresholds
from affinery.sources.checkpoints import materialize
from affinery.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishedModel:
    """A published rule model with its source baskets, itemsets and run metadata."""

    run: str
    thresholds: Thresholds
    n_baskets: int
    baskets: DataFrame
    itemsets: DataFrame
    rules: DataFrame


def publish_rule_model(
    events: DataFrame, path: str, run_id: str, settings: JobSettings = JobSettings()
) -> None:
    """Mine all baskets from `events` and publish the result as the current model at `path`.

    `run_id` identifies the input, for example by date. Rerunning with the same id and settings
    skips completed stages. Readers resolve the model through a manifest that is written last, so
    they see the previous model until the new one is complete.
    """
    spark = events.sparkSession
    thresholds = settings.thresholds
    run_key = f"{run_id}-{hashlib.sha256(repr(settings).encode()).hexdigest()[:8]}"
    manifest = VersionedTable(spark, f"{path}/manifest")
    if manifest.has(run_key):
        log.info("Run %s is already published", run_key)
        return

    def run_stage(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        table = _stage_table(spark, path, run_key, name)
        if table.exists():
            log.info("Run %s already has its %s", run_key, name)
        else:
            table.replace(compute(), run_key)
        return table.read()

    baskets = run_stage("baskets", lambda: baskets_from_events(events, settings))
    itemsets = run_stage(
        "itemsets", lambda: frequent_itemsets(baskets, thresholds.min_support)
    )
    run_stage("rules", lambda: derive_rules(itemsets, thresholds.min_confidence))
    manifest_entry = baskets.agg(
        F.lit(run_key).alias("run"),
        F.lit(float(thresholds.min_support)).alias("min_support"),
        F.lit(float(thresholds.min_confidence)).alias("min_confidence"),
        F.count("*").alias("n_baskets"),
    )
    manifest.replace(manifest_entry, run_key)


def load_rule_model(spark: SparkSession, path: str) -> PublishedModel:
    """Load the latest model published at `path`."""
    manifest_entry = VersionedTable(spark, f"{path}/manifest").read().first()
    tables = {
        name: _stage_table(spark, path, manifest_entry.run, name).read()
        for name in ("baskets", "itemsets", "rules")
    }
    thresholds = Thresholds(manifest_entry.min_support, manifest_entry.min_confidence)
    return PublishedModel(
        manifest_entry.run, thresholds, manifest_entry.n_baskets, **tables
    )


def publish_recommendations(
    pairs: DataFrame,
    rules: DataFrame,
    table: VersionedTable,
    k: int = 3,
    quality: Quality = Quality(),
) -> None:
    """Overwrite `table` with the top `k` unseen items per entity in unpruned, materialised `pairs`.

    Only rules that meet `quality` are used. Each result includes its antecedent as an explanation.
    """
    quality_rules = materialize(filter_quality_rules(rules, quality))
    table.replace(rank_for_entities(pairs, quality_rules, k, explain=True))


def rule_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table at `path`, keyed by `RULE_KEY`."""
    return VersionedTable(spark, path, RULE_KEY)


def refresh_rules(table: VersionedTable, rules: DataFrame) -> DataFrame:
    """Upsert `rules` into `table` and delete stale rules in a single write, then return the diff.

    The diff has one row per old or new rule, with its `status` (added, dropped or kept) and its
    support count and lift before and after.
    """
    existing_rules = table.read().select(
        *RULE_KEY,
        F.col("support_count").alias("count_before"),
        F.col("lift").alias("lift_before"),
    )
    joined = materialize(existing_rules.join(rules, RULE_KEY, "full"))
    is_added = F.col("count_before").isNull()
    is_dropped = F.col("support_count").isNull()
    table.upsert(joined.select(RULE_COLUMNS), delete_where=is_dropped)
    return joined.select(
        *RULE_KEY,
        F.when(is_added, "added")
        .when(is_dropped, "dropped")
        .otherwise("kept")
        .alias("status"),
        "count_before",
        F.col("support_count").alias("count_after"),
        "lift_before",
        F.col("lift").alias("lift_after"),
    )


def quarantine_invalid_rows(
    events: DataFrame,
    valid_table: VersionedTable,
    quarantine_table: VersionedTable,
    settings: JobSettings = JobSettings(),
) -> None:
    """Split unmodified events into valid and quarantine tables, adding `reason` to rejected rows."""
    keys = settings.entity_col, settings.item_col
    validated = with_rejection_reason(events, *keys, settings.validation)
    quarantine_table.replace(validated.where(F.col("reason").isNotNull()))
    valid_table.replace(validated.where(F.col("reason").isNull()).drop("reason"))


def _stage_table(
    spark: SparkSession, path: str, run_key: str, name: str
) -> VersionedTable:
    return VersionedTable(spark, f"{path}/runs/{run_key}/{name}")
