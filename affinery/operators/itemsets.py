"""Exact frequent itemset mining by pattern growth, implemented with aggregations and joins.

Each row of the working table is a search *branch*: `weight` baskets contain the prefix `items`, and
`tail` lists its candidate extensions. Each distinct basket starts as a branch with an empty prefix
and all its items in the tail. Each pass extends `items` by each tail item and sums the weights. The
frequent extensions become the new branches. The tail of each contains only its higher-ranked
*siblings* (the other frequent extensions of the same branch), so every itemset is reached by
exactly one path. Identical branches are merged. Once the tails are short enough, a final
aggregation counts all their subsets. Baskets of only a few genres go straight to that step.

Unlike MLlib's FP-Growth, which builds the tree of a popular item in one task's memory, every step
is partially aggregated before its shuffle and can spill to disk. This implementation also supports
weighted baskets and mines any number of segments in the same passes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinery.functions.item_sets import subset_from_mask, subset_masks
from affinery.functions.metrics import is_frequent, total
from affinery.operators.baskets import collapse_baskets
from affinery.operators.joins import LookupTable, shuffle_join, spread
from affinery.settings import Thresholds
from affinery.sources.checkpoints import materialize_with_metrics

log = logging.getLogger(__name__)

# Maximum ratio of output to input rows that a step may have without repartitioning the branches.
MAX_FAN_OUT = 8

# All tail subsets are counted in one step when no tail exceeds MAX_FINAL_TAIL and this is cheaper
# than another pass: the subset count is within either the fan-out limit or the per-core limit.
MAX_FINAL_TAIL = 16
MAX_FINAL_SUBSETS_PER_CORE = 250_000


@dataclass(frozen=True)
class _Branches:
    """Materialized branches with unique IDs, plus the statistics used to size the next step."""

    table: DataFrame
    n_rows: int
    weight: int
    n_tail_items: int
    n_tail_subsets: float
    longest_tail: int | None

    @classmethod
    def store(cls, branches: DataFrame) -> _Branches:
        tail_length = F.size("tail")
        table, stats = materialize_with_metrics(
            branches.withColumn("branch", F.monotonically_increasing_id()),
            n_rows=F.count("*"),
            weight=total("weight"),
            n_tail_items=total(tail_length),
            n_tail_subsets=total(F.pow(F.lit(2), tail_length)),
            longest_tail=F.max(tail_length),
        )
        return cls(table, **stats)

    @property
    def are_short(self) -> bool:
        """Whether all subsets of the tails can be counted in one step."""
        n_cores = self.table.sparkSession.sparkContext.defaultParallelism
        max_subsets = max(
            MAX_FAN_OUT * self.n_rows, MAX_FINAL_SUBSETS_PER_CORE * n_cores
        )
        return (
            self.longest_tail or 0
        ) <= MAX_FINAL_TAIL and self.n_tail_subsets <= max_subsets

    def ready_for(self, n_output_rows: float) -> DataFrame:
        """Return the table, repartitioned only if `n_output_rows` exceeds the fan-out limit."""
        if n_output_rows <= MAX_FAN_OUT * self.n_rows:
            return self.table
        return spread(self.table, n_output_rows, "branch")


class ItemsetMiner:
    """Mines frequent itemsets at multiple support thresholds, reading and collapsing baskets once.

    `baskets.items` must be item sets; an optional `weight` counts a row as that many baskets. Each
    segment, identified by the non-null `by` columns, is mined against its own `n_baskets`, which
    includes empty baskets and excludes null ones.
    """

    def __init__(self, baskets: DataFrame, by: Sequence[str] = ()) -> None:
        self._by = list(by)
        self._roots = _store_roots(baskets, by)

    def frequent_itemsets(self, min_support: float) -> DataFrame:
        """Return `(*by, items, freq, n_baskets)` per non-empty itemset meeting `min_support`."""
        branches, by = self._roots, self._by
        if 0 < branches.weight * min_support <= 1:
            log.warning(
                "At support %s a single one of the %d baskets makes all its subsets frequent",
                min_support,
                branches.weight,
            )
        keys, levels = [*by, "n_baskets", "items"], []
        while not branches.are_short:
            extensions = _extend_by_one(branches.ready_for(branches.n_tail_items))
            level = LookupTable(_filter_frequent(extensions, keys, min_support))
            levels.append(level.table)
            if level.n_rows < 2:
                # A longer frequent itemset requires at least two frequent subsets of this length.
                break
            branches = _grow_branches(branches, level, keys)
        else:
            final_extensions = _extend_by_subsets(
                branches.ready_for(branches.n_tail_subsets)
            )
            levels.append(_filter_frequent(final_extensions, keys, min_support))
        itemsets = reduce(DataFrame.unionByName, levels)
        return itemsets.select(
            *by, F.sort_array("items").alias("items"), "freq", "n_baskets"
        )


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = Thresholds.min_support,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `(*by, items, freq, n_baskets)` for every non-empty itemset meeting `min_support`.

    Itemset size is unlimited. See `ItemsetMiner` for weights, segments and multiple thresholds.
    """
    return ItemsetMiner(baskets, by).frequent_itemsets(min_support)


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no frequent proper superset. Reads `itemsets` twice.

    Every subset of a frequent itemset is frequent, so only supersets one item larger are checked.
    """
    non_maximal = (
        itemsets.select("items", F.explode("items").alias("item"))
        .select(F.array_remove("items", F.col("item")).alias("items"))
        .distinct()
    )
    return shuffle_join(itemsets, non_maximal, ["items"], "left_anti")


def _store_roots(baskets: DataFrame, by: Sequence[str]) -> _Branches:
    """Materialize one root branch per distinct basket and add its segment's `n_baskets`."""
    distinct_baskets = collapse_baskets(baskets.where(F.col("items").isNotNull()), by)
    roots = _Branches.store(
        distinct_baskets.withColumns(
            {"tail": F.col("items"), "items": F.slice("items", 1, 0)}
        )
    )
    if by:
        segment_sizes = LookupTable(
            roots.table.groupBy(*by).agg(F.sum("weight").alias("n_baskets"))
        )
        table = segment_sizes.join_to(roots.table, by)
    else:
        table = roots.table.withColumn("n_baskets", F.lit(roots.weight).cast("long"))
    return replace(roots, table=table)


def _grow_branches(
    branches: _Branches, level: LookupTable, keys: Sequence[str]
) -> _Branches:
    """Build branches from the extensions in `level`, each with its more frequent siblings as tail.

    This ordering gives popular items, which have the most siblings, the fewest candidates.
    """
    # Partition by branch before exploding so that the window needs no additional shuffle.
    extensions = _extend_by_one(spread(branches.table, branches.n_tail_items, "branch"))
    sibling_window = Window.partitionBy("branch").orderBy(F.desc("freq"), "item")
    tail = F.collect_list("item").over(
        sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return _Branches.store(
        level.join_to(extensions, keys)
        .withColumn("tail", tail)
        .where(F.size("tail") > 0)
        .groupBy(*keys, "tail")
        .agg(F.sum("weight").alias("weight"))
    )


def _extend_by_one(branches: DataFrame) -> DataFrame:
    """Return one row per tail `item`, with that item appended to `items`."""
    exploded = branches.withColumn("item", F.explode("tail")).drop("tail")
    return exploded.withColumn("items", F.concat("items", F.array("item")))


def _extend_by_subsets(branches: DataFrame) -> DataFrame:
    """Return one row per non-empty subset of the tail, with that subset appended to `items`."""
    masks = branches.where(F.size("tail") > 0).withColumn(
        "mask", F.explode(subset_masks("tail"))
    )
    return masks.withColumn(
        "items", F.concat("items", subset_from_mask("tail", "mask"))
    )


def _filter_frequent(
    branches: DataFrame, keys: Sequence[str], min_support: float
) -> DataFrame:
    support_counts = branches.groupBy(*keys).agg(F.sum("weight").alias("freq"))
    return support_counts.where(
        is_frequent(F.col("freq"), F.col("n_baskets"), min_support)
    )
