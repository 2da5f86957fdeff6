"""Exactly-once micro-batch writes to a versioned table.

The checkpoint is stored inside the target table's directory, so the two stay consistent and a query
restarted on the same table resumes. With an `interval` such as "5 minutes" the query runs until
stopped; otherwise it processes the available input and terminates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from affinery.sources.checkpoints import scratch_scope
from affinery.sources.versioned import VersionedTable

# Callback that takes a micro-batch and the tag it must be committed with.
BatchWriter = Callable[[DataFrame, str], None]


def start_table_sink(
    stream: DataFrame,
    table: VersionedTable,
    write_batch: BatchWriter,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream new and updated rows to `write_batch`, whose last write to `table` must use the tag.

    A batch committed just before the query stopped is not rewritten on replay. Intermediate tables
    are released at the end of each micro-batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        table.refresh()
        if table.has(tag := f"batch-{batch_id}"):
            # Spark saves the state of a replayed batch only if its rows are computed.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(table.spark):
            write_batch(batch, tag)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}/stream")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
