"""Sessionize each entity's events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinery.operators.joins import LookupTable, find_skewed_slots, with_salt_factor
from affinery.sources.checkpoints import materialize_columns

SESSION_GAP = timedelta(minutes=30)


def sessionize(
    events: DataFrame, time_col: str = "played_at", gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return distinct `(entity_id, session_no, item)`; inactivity over `gap` starts a new session.

    Events with a null timestamp are ignored. Non-skewed entities are sessionized with a window in
    one shuffle. For skewed entities, which have too many rows for one task, events are bucketed
    into periods of length `gap`. Events in one period always share a session, so the window
    processes one row per period and the session numbers are joined back to the events.
    """
    event_times = events.select("entity_id", "item", F.col(time_col).alias("first_at"))
    valid_events = materialize_columns(event_times.where(F.col("first_at").isNotNull()))
    intervals = valid_events.withColumn("last_at", F.col("first_at"))
    columns = ["entity_id", "session_no", "item"]
    skewed_slots = find_skewed_slots(valid_events, ["entity_id"])
    if skewed_slots is None:
        return _number_sessions(intervals, gap).select(columns).distinct()
    intervals = with_salt_factor(intervals, ["entity_id"], skewed_slots)
    # Deduplicate before the union so the non-skewed branch can reuse the window's shuffle.
    non_skewed = (
        _number_sessions(intervals.where("n_ways = 1"), gap).select(columns).distinct()
    )
    skewed = (
        _number_sessions_by_period(intervals.where("n_ways > 1"), gap)
        .select(columns)
        .distinct()
    )
    return non_skewed.unionByName(skewed)


def _number_sessions_by_period(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add `session_no` by pre-aggregating to one row per entity and period."""
    keys = ["entity_id", "period"]
    period = F.window("first_at", f"{gap // timedelta(microseconds=1)} microseconds")[
        "start"
    ]
    intervals = intervals.withColumn("period", period)
    periods = intervals.groupBy(*keys).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    )
    session_lookup = LookupTable(
        _number_sessions(periods, gap).select(*keys, "session_no")
    )
    return session_lookup.join_to(intervals.select(*keys, "item"), keys)


def _number_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Add a zero-based `session_no` to activity intervals from `first_at` to `last_at`.

    An entity's intervals must not overlap or contain a session boundary.
    """
    entity_window = Window.partitionBy("entity_id").orderBy("first_at")
    previous_end = F.lag("last_at").over(entity_window)
    flagged = intervals.withColumn(
        "after_pause", F.col("first_at") - previous_end > F.lit(gap)
    )
    return flagged.withColumn(
        "session_no", F.count_if("after_pause").over(entity_window)
    )
