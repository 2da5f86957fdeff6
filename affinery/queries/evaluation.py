"""Queries that evaluate category rules on held-out viewers and on later watch events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.metrics import is_quality
from affinery.operators import evaluation
from affinery.operators.cleaning import dedupe_pairs
from affinery.operators.recommending import recommend, recommend_top
from affinery.operators.rules import (
    RULE_KEY,
    association_rules,
    filter_quality_rules,
    measure_rules,
)
from affinery.operators.splitting import (
    leave_latest_out,
    leave_one_out,
    mark_training,
    split_baskets,
    split_by_train_flag,
)
from affinery.plans import model_selection
from affinery.plans.preparation import prepare_baskets
from affinery.plans.reporting import render_row
from affinery.queries.inputs import (
    load_delivered_events,
    load_genre_baskets,
    load_genre_events,
    load_genre_pairs,
    build_genre_rules_and_test_set,
)
from affinery.settings import Split, Thresholds
from affinery.sources.checkpoints import materialize, materialize_columns

log = logging.getLogger(__name__)

LIST_LENGTHS = (1, 3, 5)

SWEEP_GRID = tuple(
    Thresholds(min_support, min_confidence)
    for min_support in (0.01, 0.001, 0.0005, 0.0001)
    for min_confidence in (0.05, 0.1, 0.5)
)


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test viewer's history, held-out category and recommendations."""
    rules, test = build_genre_rules_and_test_set(spark, data_dir)
    return recommend(leave_one_out(test), rules)


def evaluate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coverage and hit rate using all mined rules."""
    rules, test = build_genre_rules_and_test_set(spark, data_dir)
    return evaluation.evaluate_rules(leave_one_out(test), rules)


def evaluate_latest_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rules with each test viewer's most recently started category held out."""
    grouped_plays = load_genre_events(spark, data_dir).groupBy("entity_id", "item")
    first_plays = materialize_columns(
        grouped_plays.agg(F.min("played_at").alias("started_at"))
    )
    training, test = split_baskets(prepare_baskets(first_plays).baskets)
    cases = materialize(leave_latest_out(test, first_plays))
    return evaluation.evaluate_rules(cases, association_rules(training))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of test viewers with at least one recommendation."""
    return evaluation.coverage(holdout_predictions(spark, data_dir))


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of test viewers whose held-out category is recommended."""
    return evaluation.hit_rate(holdout_predictions(spark, data_dir))


def compare_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare coverage and hit rate with and without the rule quality filter."""
    rules, test = build_genre_rules_and_test_set(spark, data_dir)
    rule_sets = {("all",): F.lit(True), ("quality",): is_quality()}
    cases = leave_one_out(test)
    return evaluation.compare_rule_sets(
        cases, materialize(rules), rule_sets, ["rule_set"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rule counts and metrics over a grid of support and confidence thresholds."""
    training, test = split_baskets(load_genre_baskets(spark, data_dir))
    return model_selection.sweep_thresholds(training, test, SWEEP_GRID).drop("n_test")


def hit_rate_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hit rate per category, avoiding the bias of holding out only the one sorted last."""
    rules, test = build_genre_rules_and_test_set(spark, data_dir)
    return evaluation.hit_rate_by_item(test, rules)


def hit_rate_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hit rate at k of rule-based recommendations with a popularity baseline."""
    training, test = split_baskets(load_genre_baskets(spark, data_dir))
    cases = leave_one_out(test)
    max_k = max(LIST_LENGTHS)
    predictions_by_method = {
        "rules": recommend_top(cases, association_rules(training), max_k),
        "popular": evaluation.recommend_popular(cases, training, max_k),
    }
    rule_metrics, baseline_metrics = (
        evaluation.hit_rate_at_k(df, LIST_LENGTHS).select(
            F.lit(method).alias("method"), "*"
        )
        for method, df in predictions_by_method.items()
    )
    return rule_metrics.unionByName(baseline_metrics)


def cross_validate_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation to assess the stability of the metrics."""
    return model_selection.cross_validate(load_genre_baskets(spark, data_dir))


def rule_holdout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each quality rule on the test set to check that it generalizes."""
    rules, test = build_genre_rules_and_test_set(spark, data_dir)
    train_confidence = F.col("confidence").alias("train_confidence")
    quality_rules = filter_quality_rules(rules).select(*RULE_KEY, train_confidence)
    return measure_rules(materialize(quality_rules), test, test.count()).select(
        *quality_rules.columns,
        F.col("n_antecedent").alias("n_test_antecedent"),
        F.col("support_count").alias("n_test_both"),
        F.col("confidence").alias("test_confidence"),
        F.col("lift").alias("test_lift"),
    )


def backtest_on_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest recommendations from the watch log against categories in later deliveries."""
    pairs = load_genre_pairs(spark, data_dir)
    baskets = prepare_baskets(pairs).baskets
    delivered_pairs = dedupe_pairs(load_delivered_events(spark, data_dir))
    return evaluation.backtest(
        baskets, association_rules(baskets), pairs, delivered_pairs
    )


def random_split_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label baskets with a seeded random train/test split and add predictions for the test set.

    Logs the training and test set sizes, coverage and hit rate.
    """
    flagged_baskets = mark_training(
        load_genre_baskets(spark, data_dir), Split(method="random")
    )
    training, test = split_by_train_flag(flagged_baskets)
    predictions = recommend(leave_one_out(test), association_rules(training))
    log.info(
        "n_train: %d\n%s",
        training.count(),
        render_row(evaluation.evaluate(predictions)),
    )
    test_results = predictions.select(
        "entity_id",
        F.array_append("items", F.col("held_out")).alias("items"),
        F.lit(False).alias("is_train"),
        "prediction",
    )
    return flagged_baskets.where("is_train").unionByName(
        test_results, allowMissingColumns=True
    )


def tuned_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three recommendations per test viewer, tuning on the training set only.

    Logs the selected hyperparameters and the test hit rate.
    """
    training, test = split_baskets(load_genre_baskets(spark, data_dir))
    model = model_selection.tune_recommender(training)
    predictions = model.predict(leave_one_out(test))
    log.info("Chose %s\n%s", model.chosen, render_row(evaluation.hit_rate(predictions)))
    return predictions
