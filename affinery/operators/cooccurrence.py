"""Pairwise item co-occurrence counts and affinity metrics, with no support threshold required."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinery.functions.metrics import is_frequent, total
from affinery.operators.baskets import (
    BASKET_CHUNK_SIZE,
    collapse_baskets,
    split_into_chunks,
)
from affinery.operators.joins import (
    MAX_ROWS_PER_TASK,
    LookupTable,
    shuffle_join,
    spread,
)
from affinery.settings import Quality
from affinery.sources.checkpoints import materialize_with_metrics


def count_cooccurrences(
    baskets: DataFrame, min_support: float = 0.0, genres: DataFrame | None = None
) -> DataFrame:
    """Return `(item_a, item_b, n_a, n_b, n_both, n_baskets)` per co-occurring pair, with a < b.

    Pairs below `min_support` are dropped. If `genres` is given (one `(item, genre)` row per item),
    only cross-genre pairs are counted, and `genre_a` and `genre_b` are added.

    The cost per distinct basket is quadratic in its size, so remove outliers first. Pairs are
    generated once per basket and aggregated map-side, so only the two items and a partial sum are
    shuffled. Other item attributes are joined to the final counts.
    """
    distinct_baskets, stats = materialize_with_metrics(
        collapse_baskets(baskets),
        n_baskets=total("weight"),
        n_steps=total(F.pow(F.size("items"), F.lit(2)) / 2),
        longest=F.max(F.size("items")),
    )
    n_baskets = F.lit(stats["n_baskets"]).cast("long")
    basket_items = distinct_baskets.select("weight", F.explode("items").alias("item"))
    item_counts = basket_items.groupBy("item").agg(F.sum("weight").alias("n"))
    eligible_items = item_counts.where(is_frequent(F.col("n"), n_baskets, min_support))
    if genres is not None:
        eligible_items = shuffle_join(eligible_items, genres, ["item"], "inner")
    item_lookup = LookupTable(eligible_items, demand="n")

    pairs = _item_pairs(distinct_baskets, stats["n_steps"], stats["longest"] or 0)
    if item_lookup.fits_broadcast and (min_support > 0 or genres is not None):
        # Broadcast joins need no shuffle, so use them to drop ineligible pairs before aggregating.
        pairs = _join_item_attributes(pairs, item_lookup)
    pair_counts = pairs.groupBy("item_a", "item_b").agg(F.sum("weight").alias("n_both"))
    frequent = pair_counts.where(is_frequent(F.col("n_both"), n_baskets, min_support))
    if item_lookup.fits_broadcast:
        # Partitions sized for the counts alone would be too large once item attributes are joined.
        frequent = spread(frequent, stats["n_steps"], "item_a", "item_b")
    columns = [f"{name}_{side}" for name in eligible_items.columns for side in "ab"]
    return _join_item_attributes(frequent, item_lookup).select(
        *columns, "n_both", n_baskets.alias("n_baskets")
    )


def item_pair_affinity(baskets: DataFrame) -> DataFrame:
    """Return co-occurrence counts with `confidence_ab`, `confidence_ba` and `lift`."""
    return _with_affinity_metrics(count_cooccurrences(baskets))


def related_items(
    baskets: DataFrame,
    genres: LookupTable,
    k: int = 5,
    min_lift: float = Quality.min_lift,
) -> DataFrame:
    """Return each item's top `k` co-occurring items from other genres.

    `genres` has one `(item, genre)` row per item. `min_lift` filters out items that co-occur only
    because they are popular. Returns `(item, rank, related_item, related_genre, n_both, lift)`.
    """
    forward_cols = ["item_a", "n_a", "item_b", "n_b", "genre_b"]
    reverse_cols = ["item_b", "n_b", "item_a", "n_a", "genre_a"]
    directed_pairs = count_cooccurrences(baskets, genres=genres.table).select(
        F.stack(F.lit(2), *forward_cols, *reverse_cols).alias(*forward_cols),
        "n_both",
        "n_baskets",
    )
    rank_window = Window.partitionBy("item_a").orderBy(F.desc("n_both"), "item_b")
    return (
        _with_affinity_metrics(directed_pairs)
        .where(F.col("lift") >= min_lift)
        .select(
            F.col("item_a").alias("item"),
            F.row_number().over(rank_window).alias("rank"),
            F.col("item_b").alias("related_item"),
            F.col("genre_b").alias("related_genre"),
            "n_both",
            "lift",
        )
        .where(F.col("rank") <= k)
    )


def _item_pairs(
    distinct_baskets: DataFrame, n_pairs: float, max_basket_size: int
) -> DataFrame:
    """Return `(item_a, item_b, weight)` for every item pair in each distinct basket, with a < b."""
    chunks = split_into_chunks(
        distinct_baskets.where(F.size("items") > 1), BASKET_CHUNK_SIZE
    )
    n_cores = distinct_baskets.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, n_pairs / MAX_ROWS_PER_TASK)
    # Collapsed baskets are evenly distributed, but unsplit and possibly in too few partitions.
    if (
        max_basket_size > BASKET_CHUNK_SIZE
        or distinct_baskets.rdd.getNumPartitions() < n_tasks
    ):
        chunks = spread(chunks, n_pairs, "items", "start")
    chunk_items = F.slice("items", "start", BASKET_CHUNK_SIZE)
    subsequent_items = F.slice(
        "items", F.col("start") + F.col("offset") + 1, F.size("items")
    )
    return (
        chunks.withColumn("items", F.sort_array("items"))
        .select("*", F.posexplode(chunk_items).alias("offset", "item_a"))
        .select("item_a", F.explode(subsequent_items).alias("item_b"), "weight")
    )


def _join_item_attributes(pairs: DataFrame, lookup: LookupTable) -> DataFrame:
    """Join both items' attributes, dropping pairs with an unmatched item or a shared genre."""
    for side in "ab":
        aliased = lookup.select(
            *(F.col(name).alias(f"{name}_{side}") for name in lookup.table.columns)
        )
        pairs = aliased.join_to(pairs, [f"item_{side}"])
    if "genre" in lookup.table.columns:
        pairs = pairs.where(F.col("genre_a") != F.col("genre_b"))
    return pairs


def _with_affinity_metrics(pair_counts: DataFrame) -> DataFrame:
    confidence_ab = F.col("n_both") / F.col("n_a")
    return pair_counts.withColumns(
        {
            "confidence_ab": confidence_ab,
            "confidence_ba": F.col("n_both") / F.col("n_b"),
            "lift": confidence_ab / (F.col("n_b") / F.col("n_baskets")),
        }
    ).drop("n_baskets")
