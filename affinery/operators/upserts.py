"""Helpers for upserts that depend on a table's existing rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from affinery.operators.joins import LookupTable, shuffle_join
from affinery.sources.versioned import VersionedTable


def find_affected_rows(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Return the rows of `table` whose key appears in `changes`.

    A small set of changed keys is broadcast to avoid shuffling the table.
    """
    changed_keys = LookupTable(changes.select(table.keys).distinct())
    if changed_keys.fits_broadcast:
        return changed_keys.join_to(table.stored_rows(), table.keys, "left_semi")
    # The join keys are unique on both sides, so there is no need to scan for skew.
    return shuffle_join(
        table.stored_rows(), changed_keys.table, table.keys, "left_semi"
    )
