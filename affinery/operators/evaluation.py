"""Offline evaluation of association rules on held-out items.

A *case* is a test basket from `leave_one_out`: the history in `items` and the target in `held_out`.
Coverage is the fraction of cases with at least one recommendation; hit rate is the fraction of all
cases whose held-out item is recommended. Both are 0 when there are no cases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.functions.metrics import share, total
from affinery.operators.baskets import BASKET_KEY, basket_item_frequency
from affinery.operators.joins import shuffle_join
from affinery.operators.pruning import entity_item_counts
from affinery.operators.recommending import match_rules, recommend, suggestions
from affinery.operators.rules import RULE_KEY
from affinery.sources.checkpoints import materialize


def evaluate(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `(*by, n_test, n_covered, n_hit, coverage, hit_rate)` for cases with `prediction`."""
    counts = predictions.groupBy(*by).agg(
        F.count("*").alias("n_test"),
        F.count_if(F.size("prediction") > 0).alias("n_covered"),
        F.count_if(F.array_contains("prediction", F.col("held_out"))).alias("n_hit"),
    )
    return _with_rates(counts)


def evaluate_rules(
    cases: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `evaluate` metrics for all recommendations from `rules` without building predictions.

    Duplicate cases are evaluated once, with no join back to the entities. Reads `cases` twice.
    """
    covered_cases = (
        suggestions(cases, rules.select(*by, *RULE_KEY), by, keep=["held_out"])
        .groupBy(*by, *BASKET_KEY, "held_out", "weight")
        .agg(F.bool_or(F.col("item") == F.col("held_out")).alias("is_hit"))
    )
    all_cases = cases.select(*by, F.lit(1).alias("n_test"))
    combined = all_cases.unionByName(covered_cases, allowMissingColumns=True)
    counts = combined.groupBy(*by).agg(
        total("n_test").alias("n_test"),
        total("weight").alias("n_covered"),
        total(F.when(F.col("is_hit"), F.col("weight"))).alias("n_hit"),
    )
    return _with_rates(counts)


def coverage(predictions: DataFrame) -> DataFrame:
    """Return a single row with `n_test`, `n_covered` and `coverage`."""
    return evaluate(predictions).select("n_test", "n_covered", "coverage")


def hit_rate(predictions: DataFrame) -> DataFrame:
    """Return a single row with `n_test`, `n_hit` and `hit_rate`."""
    return evaluate(predictions).select("n_test", "n_hit", "hit_rate")


def hit_rate_at_k(predictions: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Return `(k, n_test, n_hit, hit_rate)` for the top k items of a ranked `prediction`."""
    position = F.array_position("prediction", F.col("held_out"))
    per_k = [
        F.struct(
            F.lit(k).alias("k"),
            F.count("*").alias("n_test"),
            F.count_if(position.between(1, k)).alias("n_hit"),
        )
        for k in k_values
    ]
    counts = predictions.agg(F.array(*per_k).alias("per_k")).select(F.inline("per_k"))
    return counts.withColumn("hit_rate", share("n_hit", "n_test"))


def recommend_popular(cases: DataFrame, train_baskets: DataFrame, k: int) -> DataFrame:
    """Add a popularity baseline `prediction`: the `k` most frequent training items not in `items`.

    Collects only `k` items plus the longest history length, enough to cover excluding seen items.
    """
    max_basket_size = cases.agg(F.max(F.size("items"))).first()[0] or 0
    popularity = basket_item_frequency(train_baskets).orderBy(
        F.desc("n_entities"), "item"
    )
    top_items = F.lit([row.item for row in popularity.take(k + max_basket_size)])
    unseen_items = F.array_except(
        top_items.cast(cases.schema["items"].dataType), "items"
    )
    return cases.withColumn("prediction", F.slice(unseen_items, 1, k))


def compare_rule_sets(
    cases: DataFrame,
    rules: DataFrame,
    rule_sets: Mapping[tuple, Column],
    labels: Sequence[str],
) -> DataFrame:
    """Return `(*labels, n_rules, n_test, coverage, hit_rate)` for several subsets of `rules`.

    `rule_sets` maps the values of the `labels` columns to the filter condition for each subset.
    Cases are matched once for all rule sets. Reads both inputs twice.
    """
    n_test = F.lit(cases.count()).cast("long")
    n_rules = rules.agg(*map(F.count_if, rule_sets.values())).first()
    tagged_rules = rules.select(*RULE_KEY, F.array(*rule_sets.values()).alias("in_set"))
    is_hit = F.col("item") == F.col("held_out")

    # Per case and rule set: whether the held-out item is recommended, or null if nothing is.
    outcomes = [
        F.bool_or(F.when(F.col("in_set")[i], is_hit)) for i in range(len(rule_sets))
    ]
    per_case = (
        suggestions(cases, tagged_rules, keep=["held_out"])
        .groupBy(*BASKET_KEY, "held_out", "weight")
        .agg(F.array(*outcomes).alias("outcomes"))
    )

    def build_metrics(i: int, values: tuple) -> Column:
        outcome = F.col("outcomes")[i]
        weight = F.col("weight")
        return F.struct(
            *(
                F.lit(value).alias(label)
                for label, value in zip(labels, values, strict=True)
            ),
            F.lit(n_rules[i]).cast("long").alias("n_rules"),
            n_test.alias("n_test"),
            share(total(F.when(outcome.isNotNull(), weight)), n_test).alias("coverage"),
            share(total(F.when(outcome, weight)), n_test).alias("hit_rate"),
        )

    per_set = F.array(*(build_metrics(i, values) for i, values in enumerate(rule_sets)))
    return per_case.agg(per_set.alias("per_set")).select(F.inline("per_set"))


def hit_rate_by_item(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `(item, n_trials, n_hit, hit_rate)`, holding out each item of each basket in turn.

    Holding out y is a hit if and only if the full basket contains y and matches a rule for y whose
    antecedent excludes y, so baskets are matched once, not once per item. Reads `baskets` twice.
    """
    item = F.col("item")
    hits = (
        match_rules(baskets, rules.select(RULE_KEY))
        .where(F.array_contains("items", item) & ~F.array_contains("antecedent", item))
        .select(*BASKET_KEY, "item", "weight")
        .distinct()
        .groupBy("item")
        .agg(F.sum("weight").alias("n_hit"))
    )
    trials = basket_item_frequency(baskets).withColumnRenamed("n_entities", "n_trials")
    counts = shuffle_join(trials, hits, ["item"], "left").fillna(0, subset="n_hit")
    return counts.withColumn("hit_rate", share("n_hit", "n_trials"))


def backtest(
    baskets: DataFrame, rules: DataFrame, history: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Evaluate the recommendations for `baskets` against each entity's subsequent interactions.

    An entity's new items are its distinct `holdout` pairs that are not in the distinct `history`
    pairs. Only entities with a basket and a new item are evaluated. Returns a single row with
    `n_entities`; the item counts `n_suggested`, `n_new` and `n_matched`; and `hit_rate`, the
    fraction of entities with a match.
    """
    join_keys = ["entity_id", "item"]
    new_pairs = materialize(shuffle_join(holdout, history, join_keys, "left_anti"))
    new_counts = entity_item_counts(new_pairs).withColumnRenamed("n_items", "n_new")
    predictions = recommend(
        materialize(shuffle_join(baskets, new_counts, ["entity_id"], "inner")), rules
    )
    recommended = predictions.select("entity_id", F.explode("prediction").alias("item"))
    match_counts = entity_item_counts(
        shuffle_join(recommended, new_pairs, join_keys, "left_semi")
    )
    item_counts = predictions.select(
        "entity_id", "n_new", F.size("prediction").alias("n_suggested")
    )
    return shuffle_join(item_counts, match_counts, ["entity_id"], "left").agg(
        F.count("*").alias("n_entities"),
        total("n_suggested").alias("n_suggested"),
        total("n_new").alias("n_new"),
        total("n_items").alias("n_matched"),
        share(F.count("n_items"), F.count("*")).alias("hit_rate"),
    )


def _with_rates(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {"coverage": share("n_covered", "n_test"), "hit_rate": share("n_hit", "n_test")}
    )
