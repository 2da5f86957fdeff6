"""Skew-aware join and partitioning utilities."""

from __future__ import annotations

import copy
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.functions.metrics import total
from affinery.sources.checkpoints import materialize_with_metrics, materialize_columns

BROADCAST_LIMIT_KEY = "spark.affinery.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

# Per-row memory overhead of a broadcast hash table.
ROW_OVERHEAD_BYTES = 64

# Key frequencies are counted per hash slot to bound the result size regardless of key cardinality.
KEY_SLOTS = 2**16

# Hot key splits are this many times smaller than a partition, which also holds other keys.
SPLITS_PER_PARTITION = 4

# Target minimum and maximum number of output rows per task.
MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 5_000_000


class LookupTable:
    """A table that is materialized and measured once, for joins to a larger, possibly skewed one.

    It is broadcast only if its measured size is within `spark.affinery.broadcastLimitBytes`.
    Otherwise both sides are shuffled and hot keys are salted, with the same result. Additional
    aggregate `metrics` are computed in the pass that materializes the table.

    `demand` names a column roughly proportional to the number of rows that will join to each entry,
    and is used to detect hot keys. Without it, detection takes an extra scan of the other side's
    join keys, so that side should be materialized or cheap to compute.
    """

    def __init__(
        self, table: DataFrame, demand: str | None = None, **metrics: Column
    ) -> None:
        row_bytes = F.octet_length(F.struct("*").cast("string")) + ROW_OVERHEAD_BYTES
        self.table, self.metrics = materialize_with_metrics(
            table, n_rows=F.count("*"), n_bytes=total(row_bytes), **metrics
        )
        self._demand = (
            self.table.withColumn("demand", F.col(demand)) if demand else None
        )

    @property
    def n_rows(self) -> int:
        """The exact number of rows."""
        return self.metrics["n_rows"]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast limit."""
        limit = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)
        )
        return self.metrics["n_bytes"] <= int(limit)

    def select(self, *columns: Column | str) -> LookupTable:
        """Project or rename columns, reusing the materialized rows."""
        projected = copy.copy(self)
        projected.table = self.table.select(*columns)
        if self._demand is not None:
            projected._demand = self._demand.select(*columns, "demand")
        return projected

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Return `df.join(table, on, how)` for an inner, left, left semi or left anti join."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how, self._demand)

    def join_to_computed(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Apply `join_to` to an expensive `df`, materializing it if it would be read twice."""
        is_read_once = self.fits_broadcast or self._demand is not None
        return self.join_to(df if is_read_once else materialize_columns(df), on, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    demand: DataFrame | None = None,
) -> DataFrame:
    """Shuffle join, salting each hot key of `df` across tasks in proportion to its frequency.

    Frequencies come from `demand` (the join keys and a `demand` column) if given, or else from
    `df`. Without hot keys, this falls back to a plain shuffle join and Spark sizes the tasks.

    Only the `table` rows for hot keys are replicated. A key's splits go to consecutive partitions,
    since hashing them would cause collisions. The salt is derived from the row hash and the source
    partition ID, so even duplicate rows are distributed, and a retried task sends every row to the
    same partition as the failed attempt.
    """
    # Equal keys produce the same hash only if they have the same type.
    key_fields = df.select(*on).union(table.select(*on)).schema
    key_casts = {key.name: F.col(key.name).cast(key.dataType) for key in key_fields}
    df, table = df.withColumns(key_casts), table.withColumns(key_casts)

    if demand is None:
        skewed_slots = find_skewed_slots(df, on)
    else:
        skewed_slots = find_skewed_slots(
            demand.withColumns(key_casts), on, F.sum("demand")
        )
    if skewed_slots is None:
        return shuffle_join(df, table, on, how)
    n_partitions = shuffle_partitions(df)
    salt_factor = F.least("n_ways", F.lit(n_partitions))

    def salt_and_repartition(side: DataFrame, salt: Column) -> DataFrame:
        salted = with_salt_factor(side, on, skewed_slots).withColumn("salt", salt)
        partition_id = F.pmod(F.hash(*on) + F.col("salt"), F.lit(n_partitions)).cast(
            "int"
        )
        assigned = salted.withColumn("task", partition_id).drop("n_ways", "salt")
        return assigned.repartitionById(n_partitions, "task")

    hash_cols = [f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype]
    left = salt_and_repartition(
        df, F.pmod(_hash_slot(hash_cols) + F.spark_partition_id(), salt_factor)
    )
    right = salt_and_repartition(
        table, F.explode(F.sequence(F.lit(0), salt_factor - 1))
    )
    join_keys = [*on, "task"]
    if how not in ("left_semi", "left_anti"):
        return shuffle_join(left, right, join_keys, how).drop("task")
    # Catalyst would push a semi or anti join below the repartition and shuffle the rows twice.
    right_keys = right.select(join_keys).distinct().withColumn("is_listed", F.lit(True))
    predicate = (
        F.col("is_listed").isNotNull()
        if how == "left_semi"
        else F.col("is_listed").isNull()
    )
    return (
        shuffle_join(left, right_keys, join_keys, "left")
        .where(predicate)
        .drop("task", "is_listed")
    )


def shuffle_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Force a sort-merge join for two sides that both grow with the data and have no hot keys.

    A checkpoint inherits its size estimate from the upstream scan, and that estimate can be low
    enough for Spark to broadcast a table with one row per entity.
    """
    return left.join(right.hint("merge"), list(on), how)


def find_skewed_slots(
    df: DataFrame, keys: Sequence[str], count_expr: Column | None = None
) -> DataFrame | None:
    """Return `(slot, n_ways)` for hash slots of `keys` too large for one task, or None if none are.

    `count_expr` is the aggregate that gives a slot's row count, `count(*)` by default.
    """
    n_splits = min(shuffle_partitions(df) * SPLITS_PER_PARTITION, KEY_SLOTS // 2)
    count_expr = F.count("*") if count_expr is None else count_expr
    slot_counts, stats = materialize_with_metrics(
        df.groupBy(_hash_slot(keys).alias("slot")).agg(count_expr.alias("count")),
        n_rows=total("count"),
        fullest=F.max("count"),
    )
    rows_per_split = max(stats["n_rows"] / n_splits, 1)
    if (stats["fullest"] or 0) <= rows_per_split:
        return None
    salt_factor = F.ceil(F.col("count") / rows_per_split)
    return slot_counts.where(salt_factor > 1).select(
        "slot", salt_factor.alias("n_ways")
    )


def with_salt_factor(
    df: DataFrame, keys: Sequence[str], skewed_slots: DataFrame
) -> DataFrame:
    """Add `n_ways`, the salt factor for a row's key. `skewed_slots` has at most KEY_SLOTS rows."""
    joined = df.withColumn("slot", _hash_slot(keys)).join(
        F.broadcast(skewed_slots), "slot", "left"
    )
    return joined.drop("slot").withColumn("n_ways", F.coalesce("n_ways", F.lit(1)))


def spread(df: DataFrame, n_output_rows: float, *keys: str) -> DataFrame:
    """Repartition `df` by `keys` ahead of a step that expands it to about `n_output_rows`.

    Spark sizes tasks by their input, which would give such a step too little parallelism.
    """
    if n_output_rows <= MIN_ROWS_PER_TASK:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(n_cores, n_output_rows / MIN_ROWS_PER_TASK)
    min_partitions = n_output_rows / MAX_ROWS_PER_TASK
    return df.repartition(math.ceil(max(target_partitions, min_partitions)), *keys)


def _hash_slot(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
