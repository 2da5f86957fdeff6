"""Maintain baskets incrementally as the event log grows, without a full recompute."""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.item_sets import collect_item_set, exclude_items
from affinery.operators.baskets import filter_min_basket_size
from affinery.operators.joins import LookupTable
from affinery.operators.pruning import entity_item_counts, item_frequency
from affinery.operators.upserts import find_affected_rows
from affinery.plans.preparation import MAX_OUTLIER_BASKET, prepare_baskets
from affinery.settings import Pruning
from affinery.sources.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_columns,
)
from affinery.sources.versioned import VersionedTable

MAX_PAIR_FOLDERS = 32


class IncrementalBaskets:
    """Three state tables from which the pruned baskets are derived.

    `pairs` stores all distinct pairs and `holders` stores `n_entities` per item. `weights` stores
    each distinct basket, excluding rare items, with its `n_items` and its entity count as `weight`.
    Oversized baskets are stored with their size and an empty item array.

    Item frequencies never decrease, so new pairs only affect the baskets of their own entities and
    of entities with an item that has just reached `min_entities`.
    """

    def __init__(
        self, spark: SparkSession, path: str, pruning: Pruning = Pruning()
    ) -> None:
        self.pruning = pruning
        self.pairs = VersionedTable(spark, f"{path}/pairs")
        self.holders = VersionedTable(spark, f"{path}/holders", ["item"])
        self.weights = VersionedTable(spark, f"{path}/weights")

    def add(self, new_pairs: DataFrame, tag: str) -> bool:
        """Ingest materialised, previously unseen pairs and return whether any basket changed.

        Idempotent per `tag`. Each table depends only on tables written after it, so an interrupted
        call is safe to retry.
        """
        if not self.holders.has(tag):
            counts = materialize(self._recounted(new_pairs))
            if not self.weights.has(tag):
                self._reweigh(self._touched_pairs(new_pairs, counts), tag)
            self.holders.upsert(counts.drop("n_before"), tag)
        if not self.pairs.has(tag):
            self.pairs.append(new_pairs, tag)
        self.pairs.compact(MAX_PAIR_FOLDERS)
        return self.weights.has(tag)

    def pruned(self) -> DataFrame:
        """Return `(items, weight)` without rare items, outliers, dominant items or small baskets."""
        weights = self.weights.read()
        pruning = self.pruning
        size_histogram = sorted(weights.groupBy("n_items").sum("weight").collect()) or [
            (0, 0)
        ]
        cumulative_counts = list(accumulate(weight for _, weight in size_histogram))
        rank = math.ceil(
            Fraction(str(pruning.outlier_quantile)) * cumulative_counts[-1]
        )
        cutoff_index = bisect_left(cumulative_counts, rank)
        (cutoff, _), n_baskets = (
            size_histogram[cutoff_index],
            cumulative_counts[cutoff_index],
        )
        if cutoff > MAX_OUTLIER_BASKET:
            baskets = prepare_baskets(self.pairs.read(), pruning).baskets
            return baskets.select("items", F.lit(1).alias("weight"))

        inliers = weights.where(F.col("n_items") <= cutoff)
        by_item = inliers.select(F.explode("items").alias("item"), "weight").groupBy(
            "item"
        )
        shares = by_item.agg(
            F.try_divide(F.sum("weight"), F.lit(n_baskets)).alias("share")
        )
        # Safe to collect: the row count is bounded by the mean basket size divided by `max_share`.
        dominant_items = [
            row.item
            for row in shares.where(F.col("share") > pruning.max_share).collect()
        ]
        filtered = inliers.select(
            exclude_items(F.col("items"), dominant_items).alias("items"), "weight"
        )
        return filter_min_basket_size(filtered, pruning.min_items)

    def _recounted(self, new_pairs: DataFrame) -> DataFrame:
        """Return updated and previous counts `(item, n_entities, n_before)` for the batch's items."""
        counts = item_frequency(new_pairs).withColumn("n_before", F.lit(0))
        if self.holders.exists():
            existing_counts = find_affected_rows(self.holders, new_pairs)
            counts = counts.unionByName(
                existing_counts.withColumn("n_before", F.col("n_entities"))
            )
        sums = [F.sum(name).alias(name) for name in ("n_entities", "n_before")]
        return counts.groupBy("item").agg(*sums)

    def _touched_pairs(self, new_pairs: DataFrame, counts: DataFrame) -> DataFrame:
        """Return the pairs of affected baskets; `was_in` flags those already in their basket."""
        is_frequent = F.col("n_entities") >= self.pruning.min_entities
        frequent_items = LookupTable(counts.where(is_frequent)).select("item")
        added_flag = {"was_in": F.lit(False)}
        added_pairs = frequent_items.join_to(
            new_pairs, ["item"], "left_semi"
        ).withColumns(added_flag)
        if not self.pairs.exists():
            return added_pairs

        history = self.pairs.read()
        newly_frequent = LookupTable(
            counts.where(is_frequent & (F.col("n_before") < self.pruning.min_entities))
        )
        if newly_frequent.n_rows:
            backfill_pairs = newly_frequent.join_to(history, ["item"], "left_semi")
            added_pairs = materialize(
                added_pairs.unionByName(backfill_pairs.withColumns(added_flag))
            )
        affected_entities = LookupTable(added_pairs.select("entity_id").distinct())
        already_frequent = LookupTable(
            self.holders.read().where(is_frequent), demand="n_entities"
        )
        affected_history = affected_entities.join_to(
            history, ["entity_id"], "left_semi"
        )
        retained_pairs = already_frequent.join_to(
            affected_history, ["item"], "left_semi"
        )
        return added_pairs.unionByName(retained_pairs.withColumn("was_in", F.lit(True)))

    def _reweigh(self, affected_pairs: DataFrame, tag: str) -> None:
        """Move each affected entity's weight from its old basket to its new one."""
        affected_pairs, metrics = materialize_with_metrics(
            affected_pairs, materialize_columns, n_pairs=F.count("*")
        )
        if self.weights.exists() and not metrics["n_pairs"]:
            return
        deltas = _build_weighted_baskets(affected_pairs, F.lit(1))
        if self.weights.exists():
            retractions = _build_weighted_baskets(
                affected_pairs.where("was_in"), F.lit(-1)
            )
            deltas = deltas.unionByName(retractions).unionByName(self.weights.read())
        weights = deltas.groupBy("items", "n_items").agg(
            F.sum("weight").alias("weight")
        )
        self.weights.replace(weights.where("weight > 0"), tag)


def _build_weighted_baskets(pairs: DataFrame, weight: Column) -> DataFrame:
    """Return `(items, n_items, weight)` per entity, with `items` empty for oversized baskets."""
    oversized = LookupTable(
        entity_item_counts(pairs).where(F.col("n_items") > MAX_OUTLIER_BASKET)
    )
    by_entity = oversized.join_to(pairs, ["entity_id"], "left_anti").groupBy(
        "entity_id"
    )
    baskets = by_entity.agg(
        collect_item_set("item").alias("items"), F.count("*").alias("n_items")
    )
    return baskets.unionByName(oversized.table, allowMissingColumns=True).select(
        F.coalesce("items", F.array()).alias("items"), "n_items", weight.alias("weight")
    )
