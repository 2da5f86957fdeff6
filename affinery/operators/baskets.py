"""Baskets: one row per entity with its item set in `items`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.functions.item_sets import collect_item_set, exclude_items
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.operators.pruning import item_frequency
from affinery.settings import Pruning

# Maximum number of items to inline in the query plan as a literal. Longer lists are joined.
MAX_LITERAL_ITEMS = 256

# Baskets with more items than this are split into chunks that different tasks process.
BASKET_CHUNK_SIZE = 100

# Two 64-bit hashes of `items`, used instead of the array as a grouping, window and join key.
BASKET_KEY = ["basket_key", "basket_check"]


def build_baskets(pairs: DataFrame) -> DataFrame:
    """Aggregate distinct `pairs` into one item set per entity.

    A basket is a single row, so remove outliers or limit the vocabulary first. Distinct pairs gain
    nothing from map-side aggregation, so they are repartitioned before grouping.
    """
    by_entity = pairs.select("entity_id", "item").repartition("entity_id")
    return by_entity.groupBy("entity_id").agg(collect_item_set("item").alias("items"))


def collapse_baskets(baskets: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets on `items` and `group_cols`, with the basket count as `weight`.

    Many entities share an item set, so there are far fewer distinct baskets than entities, and even
    the most common one becomes a single row. An existing `weight` column is summed.
    """
    weight = F.sum("weight") if "weight" in baskets.columns else F.count("*")
    return baskets.groupBy(*group_cols, "items").agg(weight.alias("weight"))


def with_basket_key(baskets: DataFrame) -> DataFrame:
    """Add the BASKET_KEY hash columns, which are equal for equal `items`."""
    hashes = F.xxhash64("items"), F.xxhash64(F.lit("check"), "items")
    return baskets.withColumns(dict(zip(BASKET_KEY, hashes)))


def split_into_chunks(baskets: DataFrame, chunk_size: int) -> DataFrame:
    """Return one row per chunk of each non-empty basket, with its 1-based `start` position."""
    starts = F.sequence(F.lit(1), F.size("items"), F.lit(chunk_size))
    return baskets.where(F.size("items") > 0).withColumn("start", F.explode(starts))


def basket_item_frequency(baskets: DataFrame) -> DataFrame:
    """Count the baskets that contain each item, as `(item, n_entities)`."""
    return item_frequency(baskets.select(F.explode("items").alias("item")))


def find_dominant_items(
    baskets: DataFrame, max_share: float = Pruning.max_share
) -> DataFrame:
    """Return `(item, n_entities, share)` for items in strictly more than `max_share` of baskets.

    The number of such items is less than the mean basket size divided by `max_share`.
    """
    basket_share = F.try_divide("n_entities", baskets.agg(F.count("*")).scalar())
    item_shares = basket_item_frequency(baskets).withColumn("share", basket_share)
    return item_shares.where(F.col("share") > max_share)


def remove_items(
    baskets: DataFrame, excluded: DataFrame, key: str = "entity_id"
) -> DataFrame:
    """Remove the values of `excluded.item` from every basket, which may leave it empty.

    A short list is inlined as a literal, avoiding a shuffle. A long list is joined, which requires
    `key` to uniquely identify a basket.
    """
    excluded = excluded.select("item").dropna().distinct()
    literal_items = [row.item for row in excluded.take(MAX_LITERAL_ITEMS + 1)]
    if len(literal_items) <= MAX_LITERAL_ITEMS:
        return baskets.withColumn("items", exclude_items(F.col("items"), literal_items))
    basket_items = baskets.select(key, F.explode("items").alias("item"))
    matches = LookupTable(excluded).join_to(basket_items, ["item"], "left_semi")
    removed = matches.groupBy(key).agg(collect_item_set("item").alias("removed"))
    remaining = F.array_except("items", F.coalesce("removed", F.array()))
    joined = shuffle_join(baskets, removed, [key], "left")
    return joined.withColumn("items", remaining).select(baskets.columns)


def filter_min_basket_size(
    baskets: DataFrame, min_items: int = Pruning.min_items
) -> DataFrame:
    """Drop the baskets that are too small to support an association rule."""
    return baskets.where(F.size("items") >= min_items)


def basket_stats(baskets: DataFrame, min_items: int = Pruning.min_items) -> DataFrame:
    """Return one row of size filter statistics.

    The columns are `n_built`, `n_kept`, `n_removed` and the `mean_size` of the retained baskets.
    """
    retained_size = F.when(F.size("items") >= min_items, F.size("items"))
    return baskets.agg(
        F.count("*").alias("n_built"),
        F.count(retained_size).alias("n_kept"),
        F.count_if(retained_size.isNull()).alias("n_removed"),
        F.avg(retained_size).alias("mean_size"),
    )
