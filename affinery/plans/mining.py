"""Run rule mining with fixed thresholds, per segment, or with automatic threshold selection."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.functions.metrics import is_quality
from affinery.operators.itemsets import ItemsetMiner
from affinery.operators.rules import (
    association_rules,
    derive_rules,
    filter_quality_rules,
    store_itemsets,
)
from affinery.plans.preparation import prepare_baskets, materialize_pairs
from affinery.settings import FALLBACK_THRESHOLDS, JobSettings, Quality, Thresholds
from affinery.sources.checkpoints import materialize_with_metrics
from affinery.sources.tables import literal_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RuleModel:
    """The materialized itemsets and rules of one mining run, with its duration in `seconds`."""

    thresholds: Thresholds
    itemsets: DataFrame
    rules: DataFrame
    n_itemsets: int
    n_rules: int
    seconds: float


def mine(miner: ItemsetMiner, thresholds: Thresholds = Thresholds()) -> RuleModel:
    """Mine and materialize frequent itemsets and rules from the miner's baskets."""
    start_time = time.perf_counter()
    itemsets = store_itemsets(miner.frequent_itemsets(thresholds.min_support))
    rules, metrics = materialize_with_metrics(
        derive_rules(itemsets, thresholds.min_confidence), n_rules=F.count("*")
    )
    elapsed = time.perf_counter() - start_time
    return RuleModel(
        thresholds, itemsets.table, rules, itemsets.n_rows, **metrics, seconds=elapsed
    )


def mine_by_segment(
    events: DataFrame, segment_col: str, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Mine rules for each value of `segment_col`, such as a platform or a month.

    An entity has one basket per segment in which it has valid `events`; events with a null segment
    are ignored. The baskets are pruned together, and all segments are mined in the same passes.
    """
    basket_id = F.struct("entity_id", segment_col).alias("entity_id")
    pairs = materialize_pairs(
        events.where(F.col(segment_col).isNotNull()).select(basket_id, "item")
    )
    baskets = prepare_baskets(pairs, settings.pruning).baskets
    segmented = baskets.select(f"entity_id.{segment_col}", "items")
    return association_rules(segmented, settings.thresholds, by=[segment_col])


def mine_with_fallback(
    baskets: DataFrame, fallback_thresholds: Sequence[Thresholds] = FALLBACK_THRESHOLDS
) -> list[RuleModel]:
    """Try progressively lower thresholds until at least one rule is found.

    Returns all attempts; the last one is the final model.
    """
    if not fallback_thresholds:
        raise ValueError("The ladder needs at least one pair of thresholds")
    miner, attempts = ItemsetMiner(baskets), []
    for attempt, thresholds in enumerate(fallback_thresholds, start=1):
        model = mine(miner, thresholds)
        attempts.append(model)
        log.info(
            "Attempt %d at %s: %d itemsets, %d rules",
            attempt,
            thresholds,
            model.n_itemsets,
            model.n_rules,
        )
        if model.n_rules:
            break
    return attempts


def attempts_table(attempts: Sequence[RuleModel]) -> DataFrame:
    """Return one row per `mine_with_fallback` attempt, with its thresholds and counts."""
    rows = [
        (
            attempt,
            m.thresholds.min_support,
            m.thresholds.min_confidence,
            m.n_itemsets,
            m.n_rules,
        )
        for attempt, m in enumerate(attempts, start=1)
    ]
    schema = "attempt int, min_support double, min_confidence double, n_itemsets long, n_rules long"
    attempts_df = literal_table(attempts[-1].rules.sparkSession, rows, schema)
    return attempts_df.withColumn("is_final", F.col("attempt") == len(rows))


def search_support(
    baskets: DataFrame,
    min_quality_rules: int = JobSettings.top_k,
    min_confidence: float = Thresholds.min_confidence,
    quality: Quality = Quality(),
    max_attempts: int = 13,
) -> tuple[DataFrame, DataFrame]:
    """Halve the minimum support, starting at 1/2, until `min_quality_rules` is reached.

    Stops after `max_attempts` at most. Returns the attempt log and the last attempt's quality rules.
    """
    if max_attempts < 1:
        raise ValueError("The search needs at least one attempt")
    miner, rows = ItemsetMiner(baskets), []
    for attempt in range(1, max_attempts + 1):
        min_support = 0.5**attempt
        rules, metrics = materialize_with_metrics(
            derive_rules(miner.frequent_itemsets(min_support), min_confidence),
            n_rules=F.count("*"),
            n_quality=F.count_if(is_quality(quality)),
        )
        rows.append((attempt, min_support, metrics["n_rules"], metrics["n_quality"]))
        log.info("Attempt %d: support %s gives %d rules, %d of quality", *rows[-1])
        if metrics["n_quality"] >= min_quality_rules:
            break
    schema = "attempt int, min_support double, n_rules long, n_quality_rules long"
    attempts_df = literal_table(baskets.sparkSession, rows, schema)
    return (
        attempts_df.withColumn("is_final", F.col("attempt") == len(rows)),
        filter_quality_rules(rules, quality),
    )
