"""Transform a raw event log into clean entity-item pairs and baskets for mining."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.functions.item_sets import exclude_items
from affinery.functions.metrics import count_quantile, total
from affinery.operators.baskets import (
    MAX_LITERAL_ITEMS,
    basket_stats,
    build_baskets,
    filter_min_basket_size,
    find_dominant_items,
)
from affinery.operators.cleaning import (
    attribute_columns,
    dedupe_pairs,
    fill_missing_attributes,
    filter_valid_rows,
    normalize_keys,
    count_pair_events,
)
from affinery.operators.joins import LookupTable
from affinery.operators.profiling import audit_counters
from affinery.operators.pruning import (
    Vocabulary,
    drop_outlier_entities,
    entity_item_counts,
    find_giant_entities,
    find_outlier_entities,
    find_vocabulary,
)
from affinery.settings import JobSettings, Pruning, Validation
from affinery.sources.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_columns,
)
from affinery.sources.tables import require_columns

# Baskets up to this size fit safely in one row, so outliers can be filtered after aggregation.
MAX_OUTLIER_BASKET = 20_000


@dataclass(frozen=True)
class EntityActivity:
    """Materialised `n_items` per entity, with the entity count and the outlier cutoff."""

    counts: DataFrame
    n_entities: int
    cutoff: int | None

    @property
    def is_ordinary(self) -> Column:
        """Whether a row's `n_items` is within the cutoff."""
        return F.col("n_items") <= F.lit(self.cutoff)

    def outliers(self) -> DataFrame:
        """Return `(entity_id, n_items, cutoff)` for outlier entities (suspected bots)."""
        return find_outlier_entities(self.counts, self.cutoff)


@dataclass(frozen=True)
class PreparedBaskets:
    """Baskets for mining, with the intermediate results of each pruning step."""

    pruning: Pruning
    vocabulary: Vocabulary
    activity: EntityActivity
    dominant_items: list
    built: DataFrame

    @property
    def baskets(self) -> DataFrame:
        """Fully pruned `(entity_id, items)`; `built` only excludes rare items and outliers."""
        return filter_min_basket_size(self._without_dominant(), self.pruning.min_items)

    def stats(self) -> DataFrame:
        """Return a single row with `n_built`, `n_kept`, `n_removed` and `mean_size`."""
        return basket_stats(self._without_dominant(), self.pruning.min_items)

    def _without_dominant(self) -> DataFrame:
        return self.built.withColumn(
            "items", exclude_items(F.col("items"), self.dominant_items)
        )


@dataclass(frozen=True)
class CleanLog:
    """A preprocessed log: pairs with attributes, audit metrics and the cleaning report."""

    pairs: DataFrame
    audit: dict[str, int]
    report: DataFrame


def get_valid_events(
    events: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Return events with a valid, normalised `entity_id` and `item`. Supports streaming input."""
    keys = [settings.entity_col, settings.item_col]
    require_columns(events.columns, keys)
    # Filter nulls on the raw columns so the predicate is pushed down to the file scan.
    non_null_events = events.where(
        F.col(keys[0]).isNotNull() & F.col(keys[1]).isNotNull()
    )
    return filter_valid_rows(
        normalize_keys(non_null_events, *keys), settings.validation
    )


def materialize_pairs(events: DataFrame) -> DataFrame:
    """Materialise the distinct `(entity_id, item)` pairs so the log is scanned only once."""
    return materialize_columns(dedupe_pairs(events))


def materialize_and_audit_pairs(
    events: DataFrame, validation: Validation = Validation(), keep: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, int]]:
    """Return distinct valid pairs and audit metrics from a single scan of normalised events.

    The metrics are `n_rows`, the invalid-row counters and `n_entities_approx` (over trimmed ids).
    They are collected after the shuffle, where task retries are not double-counted.
    """
    return materialize_with_metrics(
        count_pair_events(events, keep),
        lambda counts: materialize_columns(
            filter_valid_rows(counts, validation).drop("n_events")
        ),
        **audit_counters(F.col("n_events"), validation),
        n_entities_approx=F.approx_count_distinct("entity_id"),
    )


def compute_entity_activity(
    pairs: DataFrame, pruning: Pruning = Pruning()
) -> EntityActivity:
    """Count items per entity in deduplicated `pairs` and compute the outlier cutoff."""
    return _materialize_activity(entity_item_counts(pairs), pruning)


def build_baskets_without_outliers(
    pairs: DataFrame, n_items: int | None, pruning: Pruning = Pruning()
) -> tuple[DataFrame, EntityActivity]:
    """Materialise baskets for non-outlier entities. `n_items` is the distinct item count, if known.

    A single shuffle builds the baskets and computes their sizes. Unless `n_items` rules it out,
    some baskets may be too large to build before the cutoff is known. These are sized by counting
    pair rows, and built only if they fall within the cutoff.
    """
    if n_items is not None and n_items <= MAX_OUTLIER_BASKET:
        activity = _materialize_activity(_build_baskets_with_size(pairs), pruning)
        return activity.counts.where(activity.is_ordinary).drop("n_items"), activity

    oversized = find_giant_entities(pairs, MAX_OUTLIER_BASKET)
    regular = _build_baskets_with_size(
        oversized.join_to(pairs, ["entity_id"], "left_anti")
    )
    activity = _materialize_activity(
        regular.unionByName(oversized.table, allowMissingColumns=True), pruning
    )
    baskets = activity.counts.where(
        activity.is_ordinary & F.col("items").isNotNull()
    ).drop("n_items")
    if (activity.cutoff or 0) > MAX_OUTLIER_BASKET:
        within_cutoff = LookupTable(oversized.table.where(activity.is_ordinary))
        oversized_baskets = build_baskets(
            within_cutoff.join_to(pairs, ["entity_id"], "left_semi")
        )
        baskets = baskets.unionByName(materialize(oversized_baskets))
    return baskets, activity


def prepare_baskets(pairs: DataFrame, pruning: Pruning = Pruning()) -> PreparedBaskets:
    """Prune rare items, outliers, dominant items, then small baskets from materialised `pairs`."""
    vocabulary = find_vocabulary(pairs, pruning.min_entities)
    pruned_pairs = vocabulary.restrict(pairs)
    baskets, activity = build_baskets_without_outliers(
        pruned_pairs, vocabulary.items.n_rows, pruning
    )
    dominant_items = _find_dominant_items(baskets, vocabulary, activity, pruning)
    return PreparedBaskets(pruning, vocabulary, activity, dominant_items, baskets)


def baskets_from_events(
    events: DataFrame, settings: JobSettings = JobSettings()
) -> DataFrame:
    """Build pruned baskets for mining from raw events.

    Item frequencies are skipped when the settings prune no items, since computing them for sparse
    items shuffles nearly all pairs.
    """
    pairs = materialize_pairs(get_valid_events(events, settings))
    pruning = settings.pruning
    if pruning.min_entities > 1 or pruning.max_share < 1:
        return prepare_baskets(pairs, pruning).baskets
    baskets, _ = build_baskets_without_outliers(pairs, None, pruning)
    return filter_min_basket_size(baskets, pruning.min_items)


def clean_log(events: DataFrame, settings: JobSettings = JobSettings()) -> CleanLog:
    """Normalise, fill, validate and deduplicate events, then drop rare items and suspected bots."""
    normalized = fill_missing_attributes(
        normalize_keys(events, settings.entity_col, settings.item_col)
    )
    pairs, audit = materialize_and_audit_pairs(
        normalized, settings.validation, attribute_columns(normalized)
    )
    vocabulary = find_vocabulary(pairs, settings.pruning.min_entities)
    pruned_pairs = vocabulary.restrict(pairs)
    activity = compute_entity_activity(pruned_pairs, settings.pruning)
    report = build_cleaning_report(vocabulary, activity, audit["n_rows"])
    return CleanLog(
        drop_outlier_entities(pruned_pairs, activity.outliers()), audit, report
    )


def build_cleaning_report(
    vocabulary: Vocabulary, activity: EntityActivity, n_events: int
) -> DataFrame:
    """Return a single-row summary of what preprocessing removed from a log of `n_events` rows."""
    cutoff = F.lit(activity.cutoff).cast("long")
    n_rows_before = F.lit(n_events).cast("long")
    is_outlier = F.col("n_items") > cutoff
    n_rows_after = total(F.when(~is_outlier, F.col("n_items")))
    return activity.counts.agg(
        F.lit(vocabulary.n_seen).cast("long").alias("n_items_before"),
        F.lit(vocabulary.items.n_rows).cast("long").alias("n_items_after"),
        cutoff.alias("cutoff"),
        F.count_if(is_outlier).alias("n_outliers"),
        n_rows_before.alias("n_rows_before"),
        n_rows_after.alias("n_rows_after"),
        F.try_divide(n_rows_after, n_rows_before).alias("retained_fraction"),
    )


def _build_baskets_with_size(pairs: DataFrame) -> DataFrame:
    return build_baskets(pairs).withColumn("n_items", F.size("items").cast("long"))


def _materialize_activity(counts: DataFrame, pruning: Pruning) -> EntityActivity:
    cutoff = count_quantile("n_items", pruning.outlier_quantile, pruning.quantile_error)
    materialized, metrics = materialize_with_metrics(
        counts, n_entities=F.count("*"), cutoff=cutoff
    )
    return EntityActivity(materialized, **metrics)


def _find_dominant_items(
    baskets: DataFrame,
    vocabulary: Vocabulary,
    activity: EntityActivity,
    pruning: Pruning,
) -> list:
    """Return the items that appear in more than `max_share` of `baskets`.

    Outliers are a small, bounded fraction of the entities, so frequencies computed before outlier
    removal are enough to classify most items. The baskets are rescanned only if an item is
    borderline or there are more than `MAX_LITERAL_ITEMS` candidates.
    """
    max_outliers = (
        1 - pruning.outlier_quantile + pruning.quantile_error
    ) * activity.n_entities + 1
    lower_bound = pruning.max_share * (activity.n_entities - max_outliers)
    if (vocabulary.items.metrics["max_entities"] or 0) <= lower_bound:
        return []
    candidates = vocabulary.items.table.where(F.col("n_entities") > lower_bound)
    rows = candidates.orderBy("item").take(MAX_LITERAL_ITEMS + 1)
    has_borderline_item = any(
        row.n_entities <= lower_bound + max_outliers for row in rows
    )
    if has_borderline_item or len(rows) > MAX_LITERAL_ITEMS:
        rows = find_dominant_items(baskets, pruning.max_share).collect()
    return sorted(row.item for row in rows)
