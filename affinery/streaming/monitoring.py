"""Running counts over event streams. No watermark is set, so late rows are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinery.operators.cleaning import normalize_keys
from affinery.operators.profiling import audit_invalid_rows
from affinery.operators.upserts import find_affected_rows
from affinery.plans.preparation import get_valid_events
from affinery.settings import JobSettings
from affinery.sources.checkpoints import materialize
from affinery.sources.versioned import VersionedTable
from affinery.streaming.sinks import start_table_sink
from affinery.streaming.state import deduplicate_stream

AUDIENCE_KEY = ["play_date", "item"]


def audit_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of audit counters, keyed by `batch_no`."""
    return VersionedTable(spark, path, ["batch_no"])


def audience_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of audience counts, keyed by date and item."""
    return VersionedTable(spark, path, AUDIENCE_KEY)


def track_invalid_rows(
    events: DataFrame,
    table: VersionedTable,
    settings: JobSettings = JobSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain total and invalid row counts per `batch_no` in an `audit_table`."""
    normalized_events = normalize_keys(events, settings.entity_col, settings.item_col)
    counters = audit_invalid_rows(
        normalized_events, settings.validation, by=["batch_no"]
    )
    return start_table_sink(counters, table, table.upsert, interval)


def track_daily_audience(
    events: DataFrame,
    table: VersionedTable,
    settings: JobSettings = JobSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain distinct entity counts per item and `played_at` date in an `audience_table`.

    State is keyed by date, item and entity, so a popular item is spread across all partitions. A
    late row updates only the count for its own date and item.
    """

    def upsert_audience_counts(batch: DataFrame, tag: str) -> None:
        counts = batch.groupBy(*AUDIENCE_KEY).agg(F.count("*").alias("n_entities"))
        if table.exists():
            new_counts = materialize(counts)
            combined_counts = new_counts.unionByName(
                find_affected_rows(table, new_counts)
            )
            counts = combined_counts.groupBy(*AUDIENCE_KEY).agg(
                F.sum("n_entities").alias("n_entities")
            )
        table.upsert(counts, tag)

    dated_events = get_valid_events(events, settings).where(
        F.col("played_at").isNotNull()
    )
    daily_plays = dated_events.select(
        F.to_date("played_at").alias("play_date"), "item", "entity_id"
    )
    return start_table_sink(
        deduplicate_stream(daily_plays), table, upsert_audience_counts, interval
    )
