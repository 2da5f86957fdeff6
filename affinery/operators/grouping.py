"""Affinity groups: connected components of items linked by strong bidirectional rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.operators.components import connected_components
from affinery.operators.cooccurrence import count_cooccurrences
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.settings import Quality, Thresholds
from affinery.sources.checkpoints import materialize


def find_strong_links(
    baskets: DataFrame,
    thresholds: Thresholds = Thresholds(),
    quality: Quality = Quality(),
) -> DataFrame:
    """Return the `count_cooccurrences` rows where both a -> b and b -> a meet all thresholds."""
    n_both, n_a, n_b, n_baskets = (
        F.col(name).cast("double") for name in ("n_both", "n_a", "n_b", "n_baskets")
    )
    return count_cooccurrences(baskets, thresholds.min_support).where(
        (n_both >= quality.min_support_count)
        & (n_both / F.greatest(n_a, n_b) >= thresholds.min_confidence)
        & (n_both * n_baskets / (n_a * n_b) >= quality.min_lift)
    )


def find_affinity_groups(
    baskets: DataFrame,
    thresholds: Thresholds = Thresholds(),
    quality: Quality = Quality(),
) -> DataFrame:
    """Return `(item, n_links, group_id, group_size, group_audience)` per item with a strong link.

    Each group is a connected component, identified by its smallest item. Its audience is the number
    of baskets that contain any of its items. Reads `baskets` twice.
    """
    edges = materialize(find_strong_links(baskets, thresholds, quality))
    components = connected_components(
        edges.select("item_a", "item_b").toDF("parent", "node")
    )
    endpoints = edges.select(
        F.stack(F.lit(2), "item_a", "n_a", "item_b", "n_b").alias("item", "n")
    )
    degrees = endpoints.groupBy("item", "n").agg(F.count("*").alias("n_links"))
    labelled = shuffle_join(
        degrees, components.toDF("item", "group_id"), ["item"], "left"
    )
    members = LookupTable(
        labelled.withColumn("group_id", F.coalesce("group_id", "item")), demand="n"
    )

    matched = members.join_to(
        baskets.select("entity_id", F.explode("items").alias("item")), ["item"]
    )
    audiences = matched.groupBy("group_id").agg(
        F.count_distinct("entity_id").alias("group_audience")
    )
    sizes = members.table.groupBy("group_id").agg(F.count("*").alias("group_size"))
    groups = LookupTable(
        shuffle_join(sizes, audiences, ["group_id"], "inner"), demand="group_size"
    )
    enriched_members = groups.join_to(members.table, ["group_id"])
    return enriched_members.select(
        "item", "n_links", "group_id", "group_size", "group_audience"
    )
