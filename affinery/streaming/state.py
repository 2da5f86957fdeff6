"""Stateful stream deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming `dropDuplicates` sends all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new while its first-seen and last-seen timestamps are
    equal. These are micro-batch timestamps, which Spark logs and reuses on replay.
    """
    return (
        stream.withColumn("seen_at", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )
