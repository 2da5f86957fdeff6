"""Maintain a table of unpruned baskets incrementally from numbered batches of events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.item_sets import collect_item_set
from affinery.operators.cleaning import dedupe_pairs
from affinery.operators.joins import shuffle_join
from affinery.operators.upserts import find_affected_rows
from affinery.sources.checkpoints import (
    materialize,
    materialize_with_metrics,
    scratch_path,
    scratch_scope,
)
from affinery.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PAIR_KEY = ["entity_id", "item"]


class BasketTable(VersionedTable):
    """A table stored and upserted as entity-item rows and aggregated into baskets on read.

    A new event for a shared id therefore writes one small row, regardless of basket size.
    """

    def read(self) -> DataFrame:
        """Return one row per entity with its `items` and aggregates over its stored rows.

        A batch-loaded table includes `n_added`, the number of items added by incremental batches;
        `last_changed_batch`; and a `status` of inserted, updated or unchanged since the initial
        load. A table written by a stream includes `n_rows` and `last_played_at`.
        """
        stored = self.stored_rows()
        n_added = F.count("batch_no")
        status = F.when(n_added == 0, "unchanged").when(
            n_added == F.count("*"), "inserted"
        )
        aggs_by_column = {
            "item": [collect_item_set("item").alias("items")],
            "batch_no": [
                n_added.cast("int").alias("n_added"),
                F.max("batch_no").alias("last_changed_batch"),
                status.otherwise("updated").alias("status"),
            ],
            "n_rows": [F.sum("n_rows").alias("n_rows")],
            "last_played_at": [F.max("last_played_at").alias("last_played_at")],
        }
        agg_exprs = [
            expr for name in stored.columns for expr in aggs_by_column.get(name, ())
        ]
        return stored.repartition("entity_id").groupBy("entity_id").agg(*agg_exprs)


def basket_table(spark: SparkSession, path: str) -> BasketTable:
    """Return the basket table at `path`, which is read as one row per entity."""
    return BasketTable(spark, path, PAIR_KEY)


def init_basket_table(table: BasketTable, events: DataFrame) -> None:
    """Run the initial load from valid `events`, unless the table already exists."""
    if not table.exists():
        table.replace(
            dedupe_pairs(events).withColumn("batch_no", F.lit(None).cast("int"))
        )


def merge_deliveries(table: BasketTable, events: DataFrame) -> list[int]:
    """Upsert valid `events` in `batch_no` order; return the batch numbers that changed the table.

    Changes are detected per entity-item pair, for all batches in one table scan, so a redelivered
    batch adds only the rows that were previously missing. Each batch is committed separately, so
    an interrupted run resumes after the last completed batch.
    """
    with scratch_scope(table.spark):
        changes, metrics = materialize_with_metrics(
            _find_pairs_to_upsert(table, events),
            _store_by_batch,
            numbers=F.collect_set("batch_no"),
        )
        batch_numbers = sorted(metrics["numbers"])
        for batch_no in batch_numbers:
            table.upsert(
                changes.where(F.col("batch_no") == batch_no), f"delivery-{batch_no}"
            )
            log.info("Delivery %d is merged", batch_no)
    return batch_numbers


def _find_pairs_to_upsert(table: BasketTable, events: DataFrame) -> DataFrame:
    """Return pairs that are new or stored under a later batch, with their earliest `batch_no`."""
    first_batch = F.min("batch_no").cast("int").alias("batch_no")
    incoming = materialize(events.groupBy(PAIR_KEY).agg(first_batch))
    existing = find_affected_rows(table, incoming).select(
        *PAIR_KEY, F.struct("batch_no").alias("held")
    )
    needs_upsert = F.col("held").isNull() | (F.col("batch_no") < F.col("held.batch_no"))
    return (
        shuffle_join(incoming, existing, PAIR_KEY, "left")
        .where(needs_upsert)
        .drop("held")
    )


def _store_by_batch(changes: DataFrame) -> DataFrame:
    path = scratch_path(changes.sparkSession, "changes")
    changes.write.partitionBy("batch_no").parquet(path)
    return changes.sparkSession.read.schema(changes.schema).parquet(path)
