"""Split entities into samples, folds, and training and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.functions.item_sets import collect_item_set
from affinery.operators.joins import shuffle_join
from affinery.settings import Split

HASH_BUCKETS = 10_000


def hash_bucket(seed: int = Split.seed) -> Column:
    """Return a bucket number in [0, `HASH_BUCKETS`) determined only by the seed and `entity_id`."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("entity_id").cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % HASH_BUCKETS


def mark_training(baskets: DataFrame, split: Split = Split()) -> DataFrame:
    """Add an `is_train` flag.

    With either method, an entity's assignment is stable across runs and independent of other
    entities. The `hash` method is reproducible in any tool that supports MD5. The `random` method
    is faster, finer-grained, and independent of both `hash` and `sample_entities`.
    """
    if split.method == "hash":
        n_training_buckets = round(split.train_fraction * HASH_BUCKETS)
        return baskets.withColumn(
            "is_train", hash_bucket(split.seed) < n_training_buckets
        )
    return baskets.withColumn(
        "is_train", _uniform_hash("split", split.seed) < split.train_fraction
    )


def split_by_train_flag(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split baskets into training and test sets using their `is_train` flag."""
    is_train = F.col("is_train")
    return baskets.where(is_train).drop("is_train"), baskets.where(~is_train).drop(
        "is_train"
    )


def split_baskets(
    baskets: DataFrame, split: Split = Split()
) -> tuple[DataFrame, DataFrame]:
    """Split baskets into training and test sets, with each basket in exactly one."""
    return split_by_train_flag(mark_training(baskets, split))


def sample_entities(
    df: DataFrame, fraction: float, seed: int = Split.seed
) -> DataFrame:
    """Return all rows for about `fraction` of the entities. Hashing keeps retries deterministic."""
    return df.where(_uniform_hash("sample", seed) < fraction)


def assign_folds(baskets: DataFrame, n_folds: int, seed: int = Split.seed) -> DataFrame:
    """Add a zero-based `fold` by dividing the hash buckets into `n_folds` equal ranges."""
    fold = F.floor(hash_bucket(seed) * n_folds / HASH_BUCKETS)
    return baskets.withColumn("fold", fold.cast("int"))


def leave_one_out(baskets: DataFrame) -> DataFrame:
    """Turn baskets into test cases: `held_out` is the last item in sort order, `items` the rest.

    The choice is deterministic but biased towards names late in the alphabet; `hit_rate_by_item`
    holds out every item in turn. An empty basket produces a null `held_out`.
    """
    sorted_items = F.sort_array("items")
    remaining_items = F.slice(
        sorted_items, 1, F.greatest(F.size("items") - 1, F.lit(0))
    )
    return baskets.withColumns(
        {"items": remaining_items, "held_out": F.array_max("items")}
    )


def leave_latest_out(baskets: DataFrame, start_times: DataFrame) -> DataFrame:
    """Build test cases that hold out each entity's latest item, to simulate a live recommender.

    `start_times` has one `(entity_id, item, started_at)` row per pair. An item without a timestamp
    is treated as the oldest, and on ties the last item in sort order is held out. Empty baskets
    produce no test case.
    """
    basket_items = baskets.select("entity_id", F.explode("items").alias("item"))
    latest_item = F.max(F.struct("started_at", "item"))["item"]
    return (
        shuffle_join(basket_items, start_times, ["entity_id", "item"], "left")
        .groupBy("entity_id")
        .agg(collect_item_set("item").alias("items"), latest_item.alias("held_out"))
        .withColumn("items", F.array_remove("items", F.col("held_out")))
    )


def _uniform_hash(salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1) determined only by the salt, the seed and `entity_id`."""
    return (
        F.pmod(F.xxhash64(F.lit(salt), F.lit(seed), "entity_id"), F.lit(2**52)) / 2**52
    )
