"""Item sets, stored as sorted arrays without nulls or duplicates so equal sets compare equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinery.functions.keys import normalized_name


def to_item_set(names: Column) -> Column:
    """Normalize an array of raw names into an item set. A null array becomes the empty set."""
    valid_names = F.filter(F.transform(names, normalized_name), lambda name: name != "")
    return F.coalesce(F.sort_array(F.array_distinct(valid_names)), F.array())


def collect_item_set(item: Column | str) -> Column:
    """Aggregate a group's items into an item set."""
    return F.sort_array(F.collect_set(item))


def set_union(left: Column | str, right: Column | str) -> Column:
    """Return the union of two item sets, treating null as the empty set."""
    return F.sort_array(
        F.array_union(F.coalesce(left, F.array()), F.coalesce(right, F.array()))
    )


def exclude_items(items: Column, excluded: Sequence) -> Column:
    """Remove a short list of literal values from an item set."""
    return F.array_except(items, F.lit(list(excluded))) if excluded else items


def is_subset(subset: Column | str, superset: Column | str) -> Column:
    """Check whether `superset` contains every item in `subset`."""
    return (F.size(subset) <= F.size(superset)) & (
        F.size(F.array_except(subset, superset)) == 0
    )


def subset_masks(items: Column | str) -> Column:
    """Return a bitmask for each non-empty subset. The set must contain 1 to 30 items."""
    return F.sequence(F.lit(1), F.pow(F.lit(2), F.size(items)).cast("int") - 1)


def subset_from_mask(items: Column | str, mask: Column | str) -> Column:
    """Select the items whose corresponding bits are set in `mask`."""
    return F.filter(items, lambda _, position: F.bit_get(mask, position) == 1)
