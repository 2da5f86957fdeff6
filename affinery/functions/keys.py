"""Normalization and validation of entity IDs and item names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinery.settings import Validation


def normalized_id(value: Column) -> Column:
    """Cast an ID to string and trim spaces, preserving case, leading zeros and tabs."""
    return F.trim(value.cast("string"))


def normalized_name(value: Column) -> Column:
    """Lowercase a name and trim leading and trailing spaces."""
    return F.lower(normalized_id(value))


def invalid_key_conditions(
    entity: Column, item: Column, validation: Validation = Validation()
) -> dict[str, Column]:
    """Return named failure conditions for a normalized `entity` and `item`, most basic first.

    Auditing, filtering and quarantining all share these conditions.
    """
    return {
        "null_id": entity.isNull(),
        "empty_id": entity == "",
        "null_category": item.isNull(),
        "sentinel": item.isin(*validation.invalid_values),
        "not_letter": ~item.rlike(validation.pattern),
        "too_short": F.length(item) < validation.min_length,
    }


def rejection_reason(
    entity: Column, item: Column, validation: Validation = Validation()
) -> Column:
    """Return the name of the first failed validation check, or null if all checks pass."""
    conditions = invalid_key_conditions(entity, item, validation)
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
