"""Profiling and data quality metrics for a raw event log, before any filtering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.functions.keys import invalid_key_conditions
from affinery.functions.metrics import total
from affinery.settings import VIEWER_COLUMN, Validation
from affinery.sources.tables import literal_table, require_columns

# Maps each audit counter to the validation check whose failures it counts.
AUDIT_COUNTERS = {
    "null_watcher_id": "null_id",
    "null_category": "null_category",
    "empty_watcher_id": "empty_id",
    "invalid_category_value": "sentinel",
    "category_not_starting_with_letter": "not_letter",
}


def profile_table(df: DataFrame) -> DataFrame:
    """Return a single row with `n_rows` and `n_cols`."""
    return df.agg(F.count("*").alias("n_rows"), F.lit(len(df.columns)).alias("n_cols"))


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column: 1-based `position`, `column_name`, `type_name` and `nullable`."""
    columns = [
        (position, field.name, field.dataType.simpleString(), field.nullable)
        for position, field in enumerate(df.schema, start=1)
    ]
    schema = "position int, column_name string, type_name string, nullable boolean"
    return literal_table(df.sparkSession, columns, schema)


def approx_distinct_entities(
    events: DataFrame, column: str = VIEWER_COLUMN, rsd: float = 0.05
) -> DataFrame:
    """Return one row: `n_approx`, the non-null distinct count of `column`, relative error `rsd`."""
    require_columns(events.columns, [column])
    return events.agg(F.approx_count_distinct(column, rsd).alias("n_approx"))


def approx_item_frequency(events: DataFrame, precision: int = 12) -> DataFrame:
    """Return each item's exact `n_rows` and approximate distinct entity count, `n_approx`.

    Only one HyperLogLog sketch per item and task is shuffled. A sketch has up to `2 ** precision`
    registers and remains a short exact list for long-tail items.
    """
    n_entities = F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", precision))
    return events.groupBy("item").agg(
        F.count("*").alias("n_rows"), n_entities.alias("n_approx")
    )


def audit_counters(
    weight: Column, validation: Validation = Validation()
) -> dict[str, Column]:
    """Build aggregates for `n_rows` and each audit counter, counting a row as `weight` events."""
    checks = invalid_key_conditions(F.col("entity_id"), F.col("item"), validation)
    counters = {
        name: total(F.when(checks[check], weight))
        for name, check in AUDIT_COUNTERS.items()
    }
    return {"n_rows": total(weight), **counters}


def audit_invalid_rows(
    events: DataFrame, validation: Validation = Validation(), by: Sequence[str] = ()
) -> DataFrame:
    """Count the normalised `events` and those with each type of invalid key, overall or per `by`.

    The counters overlap and none covers short names, so their sum is not the number of rows that
    validation drops. Also supports streaming DataFrames.
    """
    counters = audit_counters(F.lit(1), validation)
    return events.groupBy(*by).agg(
        *(counter.alias(name) for name, counter in counters.items())
    )
