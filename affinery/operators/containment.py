"""Set containment joins that match item sets to baskets without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.functions.item_sets import is_subset
from affinery.functions.metrics import total
from affinery.operators.baskets import (
    BASKET_KEY,
    BASKET_CHUNK_SIZE,
    collapse_baskets,
    with_basket_key,
    split_into_chunks,
)
from affinery.operators.joins import LookupTable, spread
from affinery.sources.checkpoints import materialize_with_metrics


def join_contained(
    baskets: DataFrame,
    patterns: DataFrame,
    pattern_col: str,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join each distinct basket to the distinct `patterns` rows whose `pattern_col` it contains.

    The result has the basket's `by`, `keep`, `items`, BASKET_KEY and `weight` and the pattern's
    columns. The `by` columns are additional join keys. Empty and null patterns match nothing.

    Each pattern is indexed by its *anchor*, its least frequent item across baskets, and is checked
    only against baskets with that item. The anchors of a large basket are split across tasks. If
    there are no large baskets, each basket's matches stay in one partition, so grouping them by
    BASKET_KEY needs no further shuffle as long as the patterns are broadcast.
    """
    distinct_baskets, metrics = materialize_with_metrics(
        with_basket_key(collapse_baskets(baskets, [*by, *keep])),
        n_long=F.count_if(F.size("items") > BASKET_CHUNK_SIZE),
    )
    anchored = _with_anchor(patterns, pattern_col, distinct_baskets, by)
    index = LookupTable(anchored, n_checks=total("n_holders"), n_steps=total("n_steps"))
    if metrics["n_long"]:
        chunks = split_into_chunks(distinct_baskets, BASKET_CHUNK_SIZE)
        chunks = spread(chunks, index.metrics["n_steps"], *BASKET_KEY, "start")
        anchors = F.explode(F.slice("items", "start", BASKET_CHUNK_SIZE))
        probes = chunks.withColumn("anchor", anchors).drop("start")
    else:
        repartitioned = spread(distinct_baskets, index.metrics["n_checks"], *BASKET_KEY)
        probes = repartitioned.withColumn("anchor", F.explode("items"))
    candidates = index.join_to(probes, [*by, "anchor"])
    # Two linear scans resolve most candidates before the full subset check has to hash the basket.
    has_first, has_last = (
        F.array_contains("items", F.try_element_at(pattern_col, F.lit(pos)))
        for pos in (1, -1)
    )
    is_contained = (
        has_first
        & has_last
        & ((F.size(pattern_col) <= 2) | is_subset(pattern_col, "items"))
    )
    return candidates.where(is_contained).drop("anchor", "n_holders", "n_steps")


def count_containing_baskets(
    baskets: DataFrame, patterns: DataFrame, pattern_col: str
) -> DataFrame:
    """Count the baskets containing each item set as `(pattern_col, freq)`, omitting zero counts."""
    matches = join_contained(baskets, patterns.select(pattern_col), pattern_col)
    return matches.groupBy(pattern_col).agg(F.sum("weight").alias("freq"))


def _with_anchor(
    patterns: DataFrame, pattern_col: str, baskets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add each pattern's least frequent item as `anchor`, with join cost estimates.

    `n_holders` is the number of baskets containing the anchor, and `n_steps` their total item count.
    """
    join_keys = [*by, "anchor"]
    basket_items = baskets.select(
        *by, F.size("items").alias("length"), F.explode("items").alias("anchor")
    )
    item_stats = LookupTable(
        basket_items.groupBy(*join_keys).agg(
            F.count("*").alias("n_holders"), F.sum("length").alias("n_steps")
        )
    )
    candidates = item_stats.join_to_computed(
        patterns.withColumn("anchor", F.explode(pattern_col)), join_keys
    )
    rarest = F.min(F.struct("n_holders", "anchor", "n_steps")).alias("rarest")
    return (
        candidates.groupBy(*patterns.columns)
        .agg(rarest)
        .select(*patterns.columns, "rarest.*")
    )
