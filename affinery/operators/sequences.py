"""Mine sequential rules from each entity's item order using prefix growth (Pei et al., 2001).

A basket *supports* a sequence if it contains all its items at strictly increasing times, with gaps
allowed. If f(L) of N baskets support L, the rule A -> y has `support_count` f(A + y), `support`
f(A + y) / N and `confidence` f(A + y) / f(A).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.functions.metrics import is_frequent, total
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.settings import Thresholds
from affinery.sources.checkpoints import materialize, materialize_with_metrics


def build_timed_baskets(baskets: DataFrame, start_times: DataFrame) -> DataFrame:
    """Return `(entity_id, steps)`, with each basket as a time-ordered array of `(step, item)`.

    Items with equal timestamps share a step. `start_times` must have one row of
    `(entity_id, item, started_at)` with a non-null timestamp for each pair in `baskets`.
    """
    basket_items = baskets.select("entity_id", F.explode("items").alias("item"))
    sorted_events = F.sort_array(F.collect_list(F.struct("started_at", "item"))).alias(
        "timed"
    )
    steps = F.transform(
        "timed",
        lambda event: F.struct(
            F.array_position("timed.started_at", event["started_at"]).alias("step"),
            event["item"].alias("item"),
        ),
    )
    joined = shuffle_join(basket_items, start_times, ["entity_id", "item"], "inner")
    return (
        joined.groupBy("entity_id")
        .agg(sorted_events)
        .select("entity_id", steps.alias("steps"))
    )


def mine_sequential_rules(
    sequences: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Mine every rule that meets `thresholds` from the output of `build_timed_baskets`.

    Each `antecedent` is in viewing order. A row of the projected database represents `weight`
    baskets that support `prefix` and share the suffix `steps`. Each pass extends the prefixes by
    one item, keeps the frequent sequences, and merges identical projections.
    """
    projected, metrics = materialize_with_metrics(
        sequences.groupBy("steps").agg(F.count("*").alias("weight")),
        n_baskets=total("weight"),
    )
    n_baskets = F.lit(metrics["n_baskets"]).cast("long")
    projected = projected.withColumns(
        {"prefix": F.slice("steps.item", 1, 0), "n_prefix": n_baskets}
    )
    levels = []
    while True:
        extensions = projected.select("*", F.inline("steps"))
        counts = extensions.groupBy("prefix", "item", "n_prefix").agg(
            F.sum("weight").alias("freq"), F.count("*").alias("n_branches")
        )
        frequent = counts.where(
            is_frequent(F.col("freq"), n_baskets, thresholds.min_support)
        )
        level = LookupTable(frequent, demand="n_branches")
        levels.append(level.table)
        if not level.n_rows:
            break
        projected = materialize(
            level.select("prefix", "item", "freq")
            .join_to(extensions, ["prefix", "item"])
            .withColumn(
                "steps", F.filter("steps", lambda event: event["step"] > F.col("step"))
            )
            .where(F.size("steps") > 0)
            .groupBy(
                F.concat("prefix", F.array("item")).alias("prefix"),
                F.col("freq").alias("n_prefix"),
                "steps",
            )
            .agg(F.sum("weight").alias("weight"))
        )
    rules = reduce(DataFrame.unionByName, levels).select(
        F.col("prefix").alias("antecedent"),
        F.array("item").alias("consequent"),
        F.col("freq").alias("support_count"),
        (F.col("freq") / n_baskets).alias("support"),
        (F.col("freq") / F.col("n_prefix")).alias("confidence"),
    )
    meets_min_confidence = F.col("confidence") >= thresholds.min_confidence
    return rules.where((F.size("antecedent") > 0) & meets_min_confidence)
