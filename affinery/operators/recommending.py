"""Generate item recommendations from mined or hand-written association rules.

A rule recommends its consequent to every basket that contains its full antecedent, excluding items
already in the basket. Recommendations are computed once per distinct basket and joined back on the
numeric basket key, so the item array can be dropped as soon as the rules have been matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinery.functions.item_sets import to_item_set, collect_item_set
from affinery.operators.baskets import BASKET_KEY, build_baskets, with_basket_key
from affinery.operators.containment import join_contained
from affinery.operators.joins import LookupTable
from affinery.operators.rules import RULE_KEY
from affinery.sources.checkpoints import materialize


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Convert both sides of hand-written rules to item sets and drop rules with an empty side."""
    normalized = rules.withColumns(
        {side: to_item_set(F.col(side)) for side in RULE_KEY}
    )
    return normalized.where((F.size("antecedent") > 0) & (F.size("consequent") > 0))


def request_baskets(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by id and normalize each `basket`, returning `(request_id, items)`."""
    deduplicated = requests.select("request_id", "basket").dropDuplicates(
        ["request_id"]
    )
    return deduplicated.select(
        "request_id", to_item_set(F.col("basket")).alias("items")
    )


def baskets_for_rules(pairs: DataFrame, rules: DataFrame) -> DataFrame:
    """Build each entity's basket from only the items that appear in a rule.

    Other items cannot trigger or suppress a recommendation, so results are exact for unpruned
    entities, while basket size is bounded by the rule vocabulary even for a shared id.
    """
    rule_items = rules.select(F.explode(F.concat(*RULE_KEY)).alias("item")).distinct()
    return build_baskets(LookupTable(rule_items).join_to(pairs, ["item"], "left_semi"))


def match_rules(
    baskets: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per distinct basket, rule whose antecedent it contains, and consequent `item`.

    Rules that share an antecedent are matched together. Their other columns are passed through.
    """
    passthrough_cols = [name for name in rules.columns if name not in (*by, *RULE_KEY)]
    rules_by_antecedent = (
        rules.withColumn("item", F.explode("consequent"))
        .groupBy(*by, "antecedent")
        .agg(F.collect_set(F.struct("item", *passthrough_cols)).alias("offers"))
    )
    matches = join_contained(baskets, rules_by_antecedent, "antecedent", by, keep)
    return matches.select("*", F.inline("offers")).drop("offers")


def suggestions(
    baskets: DataFrame,
    rules: DataFrame,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `match_rules` rows whose item is not already in the basket."""
    return match_rules(baskets, rules, by, keep).where(
        ~F.array_contains("items", F.col("item"))
    )


def recommend(
    baskets: DataFrame, rules: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add `prediction`, the set of all recommended items (empty if there are none).

    With `by`, each basket is matched only against rules in its own segment. Reads `baskets` twice.
    """
    candidates = suggestions(baskets, rules.select(*by, *RULE_KEY), by)
    predictions = candidates.groupBy(*by, *BASKET_KEY).agg(
        collect_item_set("item").alias("prediction")
    )
    return _with_prediction(baskets, predictions, by)


def recommend_top(
    baskets: DataFrame, rules: DataFrame, k: int, score_col: str = "confidence"
) -> DataFrame:
    """Add `prediction`, up to `k` recommended items in rank order. Reads `baskets` twice."""
    ranked_items = F.sort_array(F.collect_list(F.struct("rank", "item")))["item"]
    top_k = _best_suggestions(baskets, rules, k, score_col)
    return _with_prediction(
        baskets, top_k.groupBy(BASKET_KEY).agg(ranked_items.alias("prediction"))
    )


def rank_suggestions(
    baskets: DataFrame,
    rules: DataFrame,
    k: int,
    explain: bool = False,
    keep_unserved: bool = False,
) -> DataFrame:
    """Return the top `k` recommendations per basket as rows with `rank`, `item` and `confidence`.

    Items are ranked by the highest confidence among their matching rules, then by name. `explain`
    adds the `antecedent` of that rule. With `keep_unserved`, a basket without recommendations gets
    one row of nulls. Reads `baskets` twice.
    """
    if explain:
        recommendations = _explained_suggestions(baskets, rules, k)
    else:
        recommendations = _best_suggestions(baskets, rules, k, "confidence")
    return _join_to_baskets(
        baskets, recommendations, "left" if keep_unserved else "inner"
    )


def rank_for_entities(
    pairs: DataFrame, rules: DataFrame, k: int, explain: bool = False
) -> DataFrame:
    """Run `rank_suggestions` for every `entity_id` in the unpruned, deduplicated `pairs`."""
    baskets = materialize(baskets_for_rules(pairs, rules))
    return rank_suggestions(baskets, rules, k, explain).drop("items")


def recommendation_reach(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Count, per item, baskets containing it, rules predicting it and baskets it is recommended to.

    Returns `(item, n_holders, n_rules, n_suggested)`. Reads both inputs twice.
    """
    recommended = suggestions(baskets, rules.select(RULE_KEY)).select(
        *BASKET_KEY, "weight", "item"
    )
    partial_counts = (
        baskets.select(F.explode("items").alias("item"), F.lit(1).alias("n_holders"))
        .unionByName(
            rules.select(
                F.explode("consequent").alias("item"), F.lit(1).alias("n_rules")
            ),
            allowMissingColumns=True,
        )
        .unionByName(
            recommended.distinct().select("item", F.col("weight").alias("n_suggested")),
            allowMissingColumns=True,
        )
    )
    count_cols = ["n_holders", "n_rules", "n_suggested"]
    totals = partial_counts.groupBy("item").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return totals.fillna(0, subset=count_cols)


def _best_suggestions(
    baskets: DataFrame, rules: DataFrame, k: int, score_col: str, *extra_cols: str
) -> DataFrame:
    """Rank the top `k` items per BASKET_KEY by max `score_col`, with the maxima of `extra_cols`."""
    item_scores = (
        suggestions(baskets, rules.select(*RULE_KEY, score_col, *extra_cols))
        .groupBy(*BASKET_KEY, "item")
        .agg(*(F.max(name).alias(name) for name in (score_col, *extra_cols)))
    )
    rank_window = Window.partitionBy(BASKET_KEY).orderBy(F.desc(score_col), "item")
    ranked = item_scores.withColumn("rank", F.row_number().over(rank_window))
    return ranked.where(F.col("rank") <= k).select(
        *BASKET_KEY, "rank", "item", score_col, *extra_cols
    )


def _explained_suggestions(baskets: DataFrame, rules: DataFrame, k: int) -> DataFrame:
    """Rank the top `k` items per basket by confidence, with the best rule's `antecedent` for each.

    Rules are assigned ids once, in ascending confidence order, so the best matching rule is a
    numeric max. Taking the max of a struct would require sorting all matches.
    """
    sorted_rules = rules.select(*RULE_KEY, "confidence").orderBy(
        "confidence", "antecedent"
    )
    rule_lookup = LookupTable(
        sorted_rules.withColumn("rule_no", F.monotonically_increasing_id())
    )
    top_k = _best_suggestions(baskets, rule_lookup.table, k, "confidence", "rule_no")
    antecedents = rule_lookup.select("rule_no", "antecedent")
    return antecedents.join_to_computed(top_k, ["rule_no"]).drop("rule_no")


def _join_to_baskets(
    baskets: DataFrame, recommendations: DataFrame, how: str, by: Sequence[str] = ()
) -> DataFrame:
    joined = LookupTable(recommendations).join_to(
        with_basket_key(baskets), [*by, *BASKET_KEY], how
    )
    return joined.drop(*BASKET_KEY)


def _with_prediction(
    baskets: DataFrame, predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    prediction = F.coalesce("prediction", F.array()).alias("prediction")
    return _join_to_baskets(baskets, predictions, "left", by).select(
        *baskets.columns, prediction
    )
