"""Cross-validation and hyperparameter tuning for association rule models."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinery.functions.metrics import meets_thresholds
from affinery.operators.baskets import BASKET_KEY, collapse_baskets
from affinery.operators.evaluation import compare_rule_sets, evaluate_rules
from affinery.operators.recommending import recommend_top, suggestions
from affinery.operators.rules import RULE_KEY, association_rules
from affinery.operators.splitting import assign_folds, leave_one_out, split_baskets
from affinery.settings import Split, Thresholds
from affinery.sources.checkpoints import materialize
from affinery.sources.tables import literal_table

# SQL expressions for ranking rules. "cautious" penalises rules with low antecedent support.
RANKINGS = {
    "confidence": "confidence",
    "cautious": "support_count / (support_count / confidence + 20)",
    "lift": "lift",
}

# Use a different seed from the test split, whose hash is not uniform within the training set.
VALIDATION_SPLIT = Split(seed=7)


@dataclass(frozen=True)
class Candidate:
    """A candidate recommender configuration: thresholds and a ranking method."""

    thresholds: Thresholds
    ranking: str

    def score(self) -> Column:
        """Return the rule score, or null if the rule does not meet the thresholds."""
        return F.when(meets_thresholds(self.thresholds), F.expr(RANKINGS[self.ranking]))


# The first candidate is the baseline that the others are compared against.
CANDIDATES = tuple(
    Candidate(Thresholds(min_support, min_confidence), ranking)
    for ranking in RANKINGS
    for min_support in (0.001, 0.0005, 0.005)
    for min_confidence in (0.10, 0.02)
)


@dataclass(frozen=True)
class TunedRecommender:
    """The chosen settings, each candidate's validation hit rate, and the scored rules."""

    chosen: Candidate
    validation_hit_rates: dict[Candidate, float]
    rules: DataFrame
    k: int

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Add a `prediction` column with up to `k` items, ordered by descending score."""
        return recommend_top(baskets, self.rules, self.k, "score")


def sweep_thresholds(
    training: DataFrame, test: DataFrame, grid: Sequence[Thresholds]
) -> DataFrame:
    """Return the rule count and metrics per `grid` point, mining and matching only once."""
    rules = materialize(association_rules(training, _min_thresholds(grid)))
    rule_sets = {
        (point.min_support, point.min_confidence): meets_thresholds(point)
        for point in grid
    }
    label_cols = ["min_support", "min_confidence"]
    return compare_rule_sets(leave_one_out(test), rules, rule_sets, label_cols)


def cross_validate(
    baskets: DataFrame,
    thresholds: Thresholds = Thresholds(),
    n_folds: int = 5,
    seed: int = Split.seed,
) -> DataFrame:
    """Run k-fold cross-validation and return `(fold, n_test, n_rules, coverage, hit_rate)`.

    All training sets are mined in a single run, grouped by fold. Only distinct baskets are
    replicated across folds.
    """
    baskets_with_fold = assign_folds(baskets, n_folds, seed)
    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(n_folds - 1)), F.col("fold")
    )
    training = collapse_baskets(baskets_with_fold, ["fold"]).withColumn(
        "fold", F.explode(other_folds)
    )
    rules = materialize(association_rules(training, thresholds, by=["fold"]))
    metrics = evaluate_rules(leave_one_out(baskets_with_fold), rules, by=["fold"])
    rule_counts = rules.groupBy("fold").agg(F.count("*").alias("n_rules"))
    folds = literal_table(
        baskets.sparkSession, [(fold,) for fold in range(n_folds)], "fold int"
    )
    results = (
        folds.join(metrics, "fold", "left").join(rule_counts, "fold", "left").fillna(0)
    )
    return results.select("fold", "n_test", "n_rules", "coverage", "hit_rate")


def tune_recommender(
    training: DataFrame, k: int = 3, candidates: Sequence[Candidate] = CANDIDATES
) -> TunedRecommender:
    """Select the candidate with the best hit rate at `k` and refit it on all of `training`.

    Candidates are compared on a validation split of `training`. To avoid selecting on noise, the
    baseline (the first candidate) is kept unless another beats it by more than one standard error.
    """
    train_split, validation = split_baskets(training, VALIDATION_SPLIT)
    rules = association_rules(
        train_split, _min_thresholds([c.thresholds for c in candidates])
    )
    n_cases = max(validation.count(), 1)
    hits = _count_hits(leave_one_out(validation), rules, candidates, k)
    hit_rates = {
        candidate: hits.get(i, 0) / n_cases for i, candidate in enumerate(candidates)
    }

    baseline = candidates[0]
    best = max(candidates, key=hit_rates.get)
    std_error = math.sqrt(hit_rates[baseline] * (1 - hit_rates[baseline]) / n_cases)
    chosen = best if hit_rates[best] > hit_rates[baseline] + std_error else baseline
    scored_rules = association_rules(training, chosen.thresholds).withColumn(
        "score", chosen.score()
    )
    return TunedRecommender(chosen, hit_rates, scored_rules, k)


def _min_thresholds(grid: Sequence[Thresholds]) -> Thresholds:
    return Thresholds(
        min(t.min_support for t in grid), min(t.min_confidence for t in grid)
    )


def _count_hits(
    cases: DataFrame, rules: DataFrame, candidates: Sequence[Candidate], k: int
) -> dict[int, int]:
    """Count the cases whose held-out item ranks in the top `k`, keyed by candidate index."""
    scored_rules = rules.select(
        *RULE_KEY, F.array(*(c.score() for c in candidates)).alias("scores")
    )
    best_scores = F.array(*(F.max(F.col("scores")[i]) for i in range(len(candidates))))
    rank_window = Window.partitionBy(*BASKET_KEY, "held_out", "candidate")
    hits = (
        suggestions(cases, scored_rules, keep=["held_out"])
        .groupBy(*BASKET_KEY, "held_out", "weight", "item")
        .agg(best_scores.alias("scores"))
        .select("*", F.posexplode("scores").alias("candidate", "score"))
        .where(F.col("score").isNotNull())
        .withColumn(
            "rank", F.row_number().over(rank_window.orderBy(F.desc("score"), "item"))
        )
        .where((F.col("rank") <= k) & (F.col("item") == F.col("held_out")))
        .groupBy("candidate")
        .agg(F.sum("weight").alias("n_hit"))
    )
    return {row.candidate: row.n_hit for row in hits.collect()}
