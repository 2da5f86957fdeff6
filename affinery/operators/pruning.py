"""Pruning of rare items and high-activity outlier entities from distinct `(entity_id, item)` pairs.

All operations count and join pair rows, so no task collects all the entities of a popular item or
all the items of a shared ID. The pairs are read more than once, so pass a materialized DataFrame.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from affinery.functions.metrics import count_quantile, total
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.settings import Pruning
from affinery.sources.checkpoints import materialize_columns

log = logging.getLogger(__name__)

# An item is popular if it exceeds this fraction of all pairs, so at most 20,000 items qualify.
POPULAR_SHARE = 1 / 20_000

# Expected number of sampled pairs per oversized entity, used to set the sampling rate.
PROBES_PER_GIANT = 100


@dataclass(frozen=True)
class Vocabulary:
    """The frequent `(item, n_entities)` rows, out of `n_seen` distinct items in `n_pairs` pairs."""

    items: LookupTable
    n_seen: int
    n_pairs: int

    def restrict(self, pairs: DataFrame) -> DataFrame:
        """Filter rare items out of the `pairs` that this vocabulary was built from.

        Even if the vocabulary is too large to broadcast, pairs with popular items are not shuffled.
        Only the long tail is, and it has no hot keys.
        """
        if self.items.n_rows == self.n_seen:
            return pairs
        if self.items.fits_broadcast:
            return self.items.join_to(pairs, ["item"], "left_semi")
        popular = LookupTable(
            self.items.table.where(F.col("n_entities") > POPULAR_SHARE * self.n_pairs)
        )
        long_tail_pairs = popular.join_to(pairs, ["item"], "left_anti")
        return popular.join_to(pairs, ["item"], "left_semi").unionByName(
            shuffle_join(long_tail_pairs, self.items.table, ["item"], "left_semi")
        )


def item_frequency(pairs: DataFrame) -> DataFrame:
    """Return `(item, n_entities)` for every item."""
    return pairs.groupBy("item").agg(F.count("*").alias("n_entities"))


def entity_item_counts(pairs: DataFrame) -> DataFrame:
    """Return `(entity_id, n_items)` for every entity."""
    return pairs.groupBy("entity_id").agg(F.count("*").alias("n_items"))


def find_vocabulary(
    pairs: DataFrame, min_entities: int = Pruning.min_entities
) -> Vocabulary:
    """Build the vocabulary of items that occur with at least `min_entities` entities."""
    observation = Observation()
    item_counts = item_frequency(pairs).observe(
        observation, F.count("*").alias("n_seen"), total("n_entities").alias("n_pairs")
    )
    frequent = item_counts.where(F.col("n_entities") >= min_entities)
    return Vocabulary(
        LookupTable(frequent, max_entities=F.max("n_entities")), **observation.get
    )


def prune_rare_items(
    pairs: DataFrame, min_entities: int = Pruning.min_entities
) -> DataFrame:
    """Drop long-tail items that have too few entities to support a reliable rule."""
    return find_vocabulary(pairs, min_entities).restrict(pairs)


def activity_cutoff(
    counts: DataFrame,
    quantile: float = Pruning.outlier_quantile,
    relative_error: float = Pruning.quantile_error,
) -> DataFrame:
    """Return one row with `n_entities` and `cutoff`, the `n_items` `quantile` (null if empty)."""
    cutoff = count_quantile("n_items", quantile, relative_error)
    return counts.agg(F.count("*").alias("n_entities"), cutoff.alias("cutoff"))


def find_outlier_entities(counts: DataFrame, cutoff: int | None) -> DataFrame:
    """Return `(entity_id, n_items, cutoff)` for suspected bots: entities strictly above cutoff."""
    with_cutoff = counts.select(
        "entity_id", "n_items", F.lit(cutoff).cast("long").alias("cutoff")
    )
    return with_cutoff.where(F.col("n_items") > F.col("cutoff"))


def find_giant_entities(pairs: DataFrame, max_items: int) -> LookupTable:
    """Return exact `(entity_id, n_items)` for entities above `max_items`, for separate routing.

    A small hash sample of the pairs identifies candidates. Only those are fully counted, so other
    entities are not shuffled. An entity just over the limit is missed about once in 10 ** 7 times.
    """
    modulus = max(max_items // PROBES_PER_GIANT, 1)
    sample = pairs.where(F.pmod(F.xxhash64("entity_id", "item"), F.lit(modulus)) == 0)
    candidates = LookupTable(
        entity_item_counts(sample).where(F.col("n_items") * modulus > max_items / 2)
    )
    if candidates.n_rows == 0:
        return candidates
    counts = entity_item_counts(candidates.join_to(pairs, ["entity_id"], "left_semi"))
    return LookupTable(counts.where(F.col("n_items") > max_items))


def drop_outlier_entities(pairs: DataFrame, outliers: DataFrame) -> DataFrame:
    """Remove all pairs for the entities listed in `outliers`."""
    return LookupTable(outliers.select("entity_id")).join_to(
        pairs, ["entity_id"], "left_anti"
    )


def prune_until_stable(
    pairs: DataFrame,
    min_entities: int = Pruning.min_entities,
    min_items: int = Pruning.min_items,
) -> DataFrame:
    """Return the largest subset where all items meet `min_entities` and all entities `min_items`.

    This is bipartite k-core filtering. Dropping rare items lowers entity degrees and vice versa, so
    the two steps alternate until one removes nothing. The first pass does most of the pruning and
    its result is materialized. Later passes only subtract the removed pairs from the remaining
    degrees, and the materialized pairs are filtered once, at the end.
    """
    frequent_pairs = prune_rare_items(pairs, min_entities)
    basket_sizes = materialize_columns(entity_item_counts(frequent_pairs))
    sparse_entities = LookupTable(basket_sizes.where(F.col("n_items") < min_items))
    if sparse_entities.n_rows == 0:
        return frequent_pairs
    pairs = materialize_columns(
        sparse_entities.join_to(frequent_pairs, ["entity_id"], "left_anti")
    )

    item_degrees = _DegreeCounts(
        materialize_columns(item_frequency(pairs)), min_entities
    )
    entity_degrees = _DegreeCounts(
        basket_sizes.where(F.col("n_items") >= min_items), min_items
    )
    side = item_degrees
    other_side = entity_degrees
    keys_to_prune = item_degrees.fallen()
    while keys_to_prune.n_rows:
        log.info("Pruning %d more values of %s", keys_to_prune.n_rows, side.key)
        keys_to_prune = other_side.subtract(
            keys_to_prune.join_to(pairs, [side.key], "left_semi")
        )
        side, other_side = other_side, side
    filtered_pairs = item_degrees.fallen().join_to(pairs, ["item"], "left_anti")
    return entity_degrees.fallen().join_to(filtered_pairs, ["entity_id"], "left_anti")


class _DegreeCounts:
    """Tracks the degree of each item or entity as a materialized count minus its removed pairs."""

    def __init__(self, counts: DataFrame, min_degree: int) -> None:
        self.key, degree_col = counts.columns
        self._spare = counts.select(
            self.key, (F.col(degree_col) - min_degree).alias("n_spare")
        )
        self._lost: LookupTable | None = None

    def subtract(self, removed_pairs: DataFrame) -> LookupTable:
        """Subtract `removed_pairs` and return the keys that newly fall below the minimum degree."""
        delta_cols = {"n_lost": F.lit(1), "n_before": F.lit(0)}
        deltas = removed_pairs.select(self.key).withColumns(delta_cols)
        if self._lost:
            deltas = deltas.unionByName(
                self._lost.table.withColumn("n_before", F.col("n_lost"))
            )
        sum_exprs = [F.sum(name).alias(name) for name in ("n_lost", "n_before")]
        self._lost = LookupTable(deltas.groupBy(self.key).agg(*sum_exprs))
        newly_below_min = (F.col("n_before") <= F.col("n_spare")) & (
            F.col("n_spare") < F.col("n_lost")
        )
        return LookupTable(
            self._lost.join_to(self._spare, [self.key])
            .where(newly_below_min)
            .select(self.key)
        )

    def fallen(self) -> LookupTable:
        """Return all keys that are below the minimum degree."""
        if not self._lost:
            return LookupTable(self._spare.where("n_spare < 0").select(self.key))
        joined = self._lost.join_to(self._spare, [self.key], "left")
        return LookupTable(
            joined.where("n_spare < coalesce(n_lost, 0)").select(self.key)
        )
