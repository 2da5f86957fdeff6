"""Normalize, validate and deduplicate raw events into `(entity_id, item)` pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.functions.keys import (
    invalid_key_conditions,
    normalized_id,
    normalized_name,
    rejection_reason,
)
from affinery.settings import CATEGORY_COLUMN, VIEWER_COLUMN, Validation
from affinery.sources.tables import require_columns

# Optional event attributes. Operating-system column names are matched case-insensitively.
PLATFORM_COLUMN = "platform"
OS_COLUMNS = ("os", "operating_system")
MISSING_ATTRIBUTE = "Unknown"


def normalize_keys(
    events: DataFrame, entity_col: str = VIEWER_COLUMN, item_col: str = CATEGORY_COLUMN
) -> DataFrame:
    """Replace the two key columns with a trimmed `entity_id` and a trimmed, lower-cased `item`.

    Existing columns with these names are dropped. Raises `ValueError` with the column's name if a
    key column is missing.
    """
    require_columns(events.columns, [entity_col, item_col])
    keys = normalized_id(F.col(entity_col)), normalized_name(F.col(item_col))
    # A one-row generator computes the keys once. Catalyst would inline plain column expressions
    # into every downstream filter, repeating the trimming and lower-casing for each predicate.
    keyed = events.select("*", F.stack(F.lit(1), *keys).alias("entity_id", "item"))
    conflicting_cols = [
        name for name in events.columns if name.lower() in ("entity_id", "item")
    ]
    return keyed.drop(
        *(events[name] for name in (entity_col, item_col, *conflicting_cols))
    )


def filter_valid_rows(
    events: DataFrame, validation: Validation = Validation()
) -> DataFrame:
    """Keep the normalized events whose `entity_id` and `item` pass validation."""
    invalid_conditions = invalid_key_conditions(
        F.col("entity_id"), F.col("item"), validation
    )
    return events.where(~reduce(or_, invalid_conditions.values()))


def with_rejection_reason(
    events: DataFrame,
    entity_col: str = VIEWER_COLUMN,
    item_col: str = CATEGORY_COLUMN,
    validation: Validation = Validation(),
) -> DataFrame:
    """Add a `reason` column to the raw events: why the row fails validation, or null if valid."""
    require_columns(events.columns, [entity_col, item_col])
    keys = normalized_id(F.col(entity_col)), normalized_name(F.col(item_col))
    return events.select("*", rejection_reason(*keys, validation).alias("reason"))


def attribute_columns(events: DataFrame) -> list[str]:
    """Return the names of the platform and operating-system string columns in `events`."""
    return [
        name
        for name, dtype in events.dtypes
        if dtype == "string" and (name == PLATFORM_COLUMN or name.lower() in OS_COLUMNS)
    ]


def fill_missing_attributes(
    events: DataFrame,
    columns: Sequence[str] | None = None,
    value: str = MISSING_ATTRIBUTE,
) -> DataFrame:
    """Fill nulls in `columns` with `value`. Defaults to the attribute columns of `events`."""
    columns = attribute_columns(events) if columns is None else list(columns)
    return events.fillna(value, subset=columns) if columns else events


def count_pair_events(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Count events per entity and item as `n_events`, retaining the `keep` columns of one event.

    The event whose `keep` values sort first is used, so the result does not depend on row order.
    """
    pairs = events.groupBy("entity_id", "item")
    n_events = F.count("*").alias("n_events")
    if not keep:
        return pairs.agg(n_events)
    pair_counts = pairs.agg(n_events, F.min(F.struct(*keep)).alias("kept"))
    return pair_counts.select("entity_id", "item", "n_events", "kept.*")


def dedupe_pairs(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate events by entity and item, so that repeat views count only once."""
    return count_pair_events(events, keep).drop("n_events")
