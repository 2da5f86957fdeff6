"""Track the items each entity has watched. No watermark is set, so state never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinery.plans.preparation import get_valid_events
from affinery.settings import JobSettings
from affinery.sources.tables import literal_table
from affinery.sources.versioned import VersionedTable
from affinery.streaming.sinks import start_table_sink
from affinery.streaming.state import deduplicate_stream


def deduplicate_pair_stream(
    events: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Emit the first occurrence of each valid `(entity_id, item)` pair in a stream."""
    return deduplicate_stream(
        get_valid_events(events, settings).select("entity_id", "item")
    )


def track_pairs(
    events: DataFrame,
    table: VersionedTable,
    settings: JobSettings = JobSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each distinct pair once to `table`, which can be read before any input arrives."""
    pairs = deduplicate_pair_stream(events, settings)
    if not table.exists():
        table.append(literal_table(table.spark, [], pairs.schema.toDDL()))
    return start_table_sink(pairs, table, table.append, interval)


def track_baskets(
    events: DataFrame,
    table: VersionedTable,
    settings: JobSettings = JobSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `(entity_id, items, n_rows, last_played_at)` in a `basket_table`.

    State and stored rows are keyed by entity and item, so a micro-batch reads and writes only the
    affected basket entries, and a hot key such as a shared ID is spread across all tasks.
    """
    grouped_events = get_valid_events(events, settings).groupBy("entity_id", "item")
    pair_stats = grouped_events.agg(
        F.count("*").alias("n_rows"), F.max("played_at").alias("last_played_at")
    )
    return start_table_sink(pair_stats, table, table.upsert, interval)
