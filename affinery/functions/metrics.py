"""Ratios, quantiles and predicates for evaluating association rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinery.settings import Quality, Thresholds


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def count_quantile(column: str, quantile: float, relative_error: float = 0.0) -> Column:
    """Compute the discrete `quantile` of a count column.

    A positive `relative_error` uses an approximate sketch, which returns the maximum once
    `quantile + relative_error` reaches 1. The exact aggregate merges histograms of the few
    distinct counts, so it costs no more than the sketch.
    """
    if relative_error > 0:
        value = F.percentile_approx(column, float(quantile), round(1 / relative_error))
    else:
        value = F.expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY {column})")
    return value.cast("long")


def is_frequent(count: Column, n_baskets: Column, min_support: float) -> Column:
    """Check whether the support, `count / n_baskets`, is at least `min_support`."""
    return count / n_baskets >= min_support


def meets_thresholds(thresholds: Thresholds) -> Column:
    """Check whether a rule mined at lower support and confidence also meets `thresholds`."""
    return (F.col("support") >= thresholds.min_support) & (
        F.col("confidence") >= thresholds.min_confidence
    )


def is_quality(quality: Quality = Quality()) -> Column:
    """Check whether a rule meets the minimum lift and support count."""
    return (F.col("lift") >= quality.min_lift) & (
        F.col("support_count") >= quality.min_support_count
    )
