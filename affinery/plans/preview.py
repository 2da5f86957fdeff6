"""Approximate frequent itemsets from a sample of the baskets.

Pruning depends on absolute thresholds that cannot be evaluated on a sample, so it scans the full
log once. Mining then runs on a sample whose size depends on the error bound, not on the size of
the log.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.operators.itemsets import frequent_itemsets
from affinery.operators.splitting import sample_entities
from affinery.plans.preparation import prepare_baskets, materialize_pairs
from affinery.settings import JobSettings

log = logging.getLogger(__name__)


def required_sample_size(
    min_support: float, relative_error: float, failure_prob: float
) -> int:
    """Return the sample size that estimates a support of at least `min_support / 2` to within
    `relative_error` with probability at least `1 - failure_prob`, using the Chernoff bound.
    """
    required_count = (
        (2 + relative_error) * math.log(2 / failure_prob) / relative_error**2
    )
    return math.ceil(required_count / (min_support / 2))


def preview_itemsets(
    events: DataFrame,
    settings: JobSettings = JobSettings(),
    relative_error: float = 0.3,
    failure_prob: float = 1e-7,
) -> DataFrame:
    """Prune valid `events` and estimate `(items, approx_support)`; `failure_prob` is per itemset."""
    min_support = settings.thresholds.min_support
    baskets = prepare_baskets(materialize_pairs(events), settings.pruning).baskets
    fraction = min(
        required_sample_size(min_support, relative_error, failure_prob)
        / max(baskets.count(), 1),
        1.0,
    )
    log.info("Previewing with %.3g of the baskets", fraction)
    itemsets = frequent_itemsets(
        sample_entities(baskets, fraction, settings.split.seed), min_support
    )
    return itemsets.select(
        "items", (F.col("freq") / F.col("n_baskets")).alias("approx_support")
    )
