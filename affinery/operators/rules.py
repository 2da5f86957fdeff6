"""Derive, measure, filter and rank association rules.

A rule table has the item sets `antecedent` and `consequent`. If f(S) of N baskets contain S, rule
A -> C has `support_count` f(A + C), `support` f(A + C) / N, `confidence` f(A + C) / f(A) and `lift`
confidence / (f(C) / N). A lift above 1 means that A makes C more likely.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinery.functions.item_sets import set_union
from affinery.functions.metrics import is_quality, total
from affinery.operators.containment import count_containing_baskets, join_contained
from affinery.operators.itemsets import frequent_itemsets
from affinery.operators.joins import LookupTable, shuffle_join, spread
from affinery.settings import JobSettings, Quality, Thresholds

RULE_KEY = ["antecedent", "consequent"]
RULE_COLUMNS = [*RULE_KEY, "support_count", "support", "confidence", "lift"]


def association_rules(
    baskets: DataFrame, thresholds: Thresholds = Thresholds(), by: Sequence[str] = ()
) -> DataFrame:
    """Mine every single-consequent rule that meets `thresholds`, per segment `by` if given."""
    itemsets = frequent_itemsets(baskets, thresholds.min_support, by)
    return derive_rules(itemsets, thresholds.min_confidence, by)


def store_itemsets(itemsets: DataFrame) -> LookupTable:
    """Materialize the output of `frequent_itemsets` for callers that need both itemsets and rules.

    The `n_choices` metric counts candidate rules: one per item of each multi-item itemset.
    """
    return LookupTable(
        itemsets, n_choices=total(F.when(F.size("items") > 1, F.size("items")))
    )


def derive_rules(
    itemsets: DataFrame | LookupTable,
    min_confidence: float = Thresholds.min_confidence,
    by: Sequence[str] = (),
) -> DataFrame:
    """Derive rules from frequent itemsets, materialized or not, using each item as a consequent."""
    counts = itemsets if isinstance(itemsets, LookupTable) else store_itemsets(itemsets)
    # Consequents are single items, so their counts may be broadcastable when the full table is not.
    singletons = (
        counts
        if counts.fits_broadcast
        else LookupTable(counts.table.where(F.size("items") == 1))
    )
    rules = (
        spread(
            counts.table.where(F.size("items") > 1),
            counts.metrics["n_choices"],
            "items",
        )
        .withColumn("item", F.explode("items"))
        .select(
            *by,
            F.array_remove("items", F.col("item")).alias("antecedent"),
            F.array("item").alias("consequent"),
            F.col("freq").alias("support_count"),
            "n_baskets",
        )
    )
    for side, lookup in (("antecedent", counts), ("consequent", singletons)):
        side_counts = lookup.select(
            *by, F.col("items").alias(side), F.col("freq").alias(f"n_{side}")
        )
        rules = side_counts.join_to_computed(rules, [*by, side])
    rules = _with_metrics(rules, F.col("n_baskets"))
    return rules.where(F.col("confidence") >= min_confidence).select(*by, *RULE_COLUMNS)


def measure_rules(rules: DataFrame, baskets: DataFrame, n_baskets: int) -> DataFrame:
    """Compute rule metrics over a population of `n_baskets` baskets. Reads `rules` twice.

    Sets `n_antecedent`, `n_consequent` and the four metrics, which are null on division by zero.
    `baskets` may omit baskets that contain no item from any rule.
    """
    itemset_exprs = {
        "n_antecedent": F.col("antecedent"),
        "n_consequent": F.col("consequent"),
        "support_count": set_union("antecedent", "consequent"),
    }
    rule_itemsets = rules.select(
        F.explode(F.array(*itemset_exprs.values())).alias("itemset")
    )
    counts = LookupTable(count_containing_baskets(baskets, rule_itemsets, "itemset"))
    for name, itemset in itemset_exprs.items():
        joined = counts.join_to_computed(
            rules.withColumn("itemset", itemset), ["itemset"], "left"
        )
        rules = joined.withColumn(name, F.coalesce("freq", F.lit(0))).drop(
            "itemset", "freq"
        )
    return _with_metrics(rules, F.lit(n_baskets))


def add_support_count(rules: DataFrame, n_baskets: int) -> DataFrame:
    """Derive `support_count` for rules that only have `support`.

    The product is rounded to the nearest integer; truncating would often undercount by one.
    """
    return rules.withColumn(
        "support_count", F.round(F.col("support") * n_baskets).cast("long")
    )


def from_mllib_rules(rules: DataFrame, n_baskets: int) -> DataFrame:
    """Convert the `associationRules` of an MLlib `FPGrowthModel` fitted on `n_baskets` baskets."""
    normalized = rules.withColumn("antecedent", F.sort_array("antecedent"))
    return add_support_count(normalized, n_baskets).select(RULE_COLUMNS)


def filter_quality_rules(rules: DataFrame, quality: Quality = Quality()) -> DataFrame:
    """Keep rules with a clear positive association and a sufficient support count."""
    return rules.where(is_quality(quality))


def flag_quality_rules(rules: DataFrame, quality: Quality = Quality()) -> DataFrame:
    """Add an `is_quality` flag without filtering any rules."""
    return rules.withColumn("is_quality", is_quality(quality))


def flag_significant_rules(
    rules: DataFrame, n_tested: int, alpha: float = 0.05
) -> DataFrame:
    """Add an `evidence` score against independence and an `is_significant` flag.

    If the two sides were independent, a confidence this high would have a probability of at most
    exp(-evidence) (Hoeffding 1963). Unlike a chi-squared test, that bound holds for small counts.
    A rule is significant if the bound is at most `alpha / n_tested` (Bonferroni correction).
    """
    confidence = F.col("confidence")
    lift = F.col("lift")
    n_both = F.col("support_count")
    n_misses = n_both / confidence - n_both
    base_rate = confidence / lift
    miss_term = F.when(
        confidence < 1, n_misses * F.ln((1 - confidence) / (1 - base_rate))
    )
    evidence = F.when(lift > 1, n_both * F.ln(lift) + miss_term.otherwise(0)).otherwise(
        0
    )
    min_evidence = math.log(max(n_tested, 1) / alpha)
    return rules.withColumns(
        {"evidence": evidence, "is_significant": evidence >= min_evidence}
    )


def drop_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop each rule for which a more general rule has equal or higher confidence.

    A more general rule has the same consequent and a proper subset of the antecedent. Reads `rules`
    three times.
    """
    specific = rules.select(
        "consequent", F.col("antecedent").alias("items"), "confidence"
    )
    general = rules.select(*RULE_KEY, F.col("confidence").alias("simpler_confidence"))
    redundant = (
        join_contained(
            specific, general, "antecedent", by=["consequent"], keep=["confidence"]
        )
        .where(F.size("antecedent") < F.size("items"))
        .where(F.col("simpler_confidence") >= F.col("confidence"))
        .select(F.col("items").alias("antecedent"), "consequent")
        .distinct()
    )
    return shuffle_join(rules, redundant, RULE_KEY, "left_anti")


def with_previous_lift(rules: DataFrame, month_col: str = "month_start") -> DataFrame:
    """Add `previous_lift`, the rule's lift in the previous month, or null if it was absent."""
    rule_window = Window.partitionBy(*RULE_KEY).orderBy(month_col)
    is_consecutive = F.lag(month_col).over(rule_window) == F.add_months(month_col, -1)
    return rules.withColumn(
        "previous_lift", F.when(is_consecutive, F.lag("lift").over(rule_window))
    )


def top_rules(rules: DataFrame, k: int = JobSettings.top_k) -> DataFrame:
    """Return the top `k` rules by lift, confidence and support count, breaking ties by items."""
    return rules.orderBy(*_rule_sort_order(), *RULE_KEY).limit(k)


def best_rule(rules: DataFrame) -> DataFrame:
    """Return the top-ranked rule, or an empty DataFrame if there are no rules."""
    return top_rules(rules, 1)


def rank_readable_rules(rules: DataFrame, k: int = JobSettings.top_k) -> DataFrame:
    """Return the top `k` rules as `rank`, `if_items`, `then_items` and metrics.

    Ties are broken by the formatted item strings.
    """
    formatted = rules.select(
        F.concat_ws(", ", F.col("antecedent").cast("array<string>")).alias("if_items"),
        F.concat_ws(", ", F.col("consequent").cast("array<string>")).alias(
            "then_items"
        ),
        "confidence",
        "lift",
        "support_count",
    )
    sort_cols = [*_rule_sort_order(), "if_items", "then_items"]
    # Apply the limit first so the unpartitioned window processes only k rows.
    top_k = formatted.orderBy(*sort_cols).limit(k)
    return top_k.select(
        F.row_number().over(Window.orderBy(*sort_cols)).alias("rank"), "*"
    )


def format_recommendations(ranked_rules: DataFrame) -> DataFrame:
    """Format the confidence and lift from `rank_readable_rules` as strings with four decimals."""
    formatted_cols = {
        name: F.format_string("%.4f", name) for name in ("confidence", "lift")
    }
    return ranked_rules.withColumns(formatted_cols)


def _rule_sort_order() -> list[Column]:
    # A -> B and B -> A have the same lift; round so floating-point error cannot decide their order.
    return [F.round("lift", 9).desc(), F.desc("confidence"), F.desc("support_count")]


def _with_metrics(rule_counts: DataFrame, n_baskets: Column) -> DataFrame:
    confidence = F.try_divide("support_count", "n_antecedent")
    return rule_counts.withColumns(
        {
            "support": F.try_divide("support_count", n_baskets),
            "confidence": confidence,
            "lift": F.try_divide(confidence, F.try_divide("n_consequent", n_baskets)),
        }
    )
