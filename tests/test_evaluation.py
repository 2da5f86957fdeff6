"""Tests for metrics, threshold sweeps, cross-validation and tuning against brute-force results."""

import pytest
from pyspark.sql import functions as F

from affinery.functions.metrics import is_quality
from affinery.operators import evaluation
from affinery.operators.recommending import recommend
from affinery.operators.rules import association_rules
from affinery.operators.splitting import assign_folds, leave_one_out, split_baskets
from affinery.plans import model_selection
from affinery.plans.model_selection import Candidate
from affinery.settings import Quality, Thresholds
from tests.support import (
    TEST,
    TRAINING,
    make_baskets_df,
    brute_force_ranking,
    brute_force_rules,
    to_sorted_tuples,
    make_pairs_df,
    random_baskets,
    rows,
)


@pytest.fixture(scope="module")
def rules(spark):
    return association_rules(
        make_baskets_df(spark, TRAINING), Thresholds(0.2, 0.5)
    ).checkpoint()


@pytest.fixture(scope="module")
def cases(spark):
    return leave_one_out(make_baskets_df(spark, TEST))


def brute_force_scores(training, test, thresholds, k=None):
    """Return the expected rule count, coverage and hit rate."""
    rules = brute_force_rules(
        training, thresholds.min_support, thresholds.min_confidence
    )
    predictions = [
        (brute_force_ranking(basket[:-1], rules)[:k], basket[-1]) for basket in test
    ]
    n_covered = sum(bool(recommended) for recommended, _ in predictions)
    n_hits = sum(held_out in recommended for recommended, held_out in predictions)
    return len(rules), n_covered / len(test), n_hits / len(test)


def test_uncovered_cases_count_as_misses(cases, rules):
    predictions_df = recommend(cases, rules)
    assert rows(evaluation.coverage(predictions_df)) == [(6, 5, 5 / 6)]
    assert rows(evaluation.hit_rate(predictions_df)) == [(6, 3, 3 / 6)]
    assert rows(evaluation.evaluate(predictions_df.limit(0))) == [(0, 0, 0, 0.0, 0.0)]


def test_evaluate_rules_matches_prediction_based_metrics(cases, rules, either_join):
    duplicated_df = cases.union(cases)
    assert rows(evaluation.evaluate_rules(duplicated_df, rules)) == [
        (12, 10, 6, 5 / 6, 3 / 6)
    ]
    assert rows(evaluation.evaluate_rules(cases, rules.limit(0))) == [
        (6, 0, 0, 0.0, 0.0)
    ]
    assert rows(evaluation.evaluate_rules(cases.limit(0), rules)) == [
        (0, 0, 0, 0.0, 0.0)
    ]


def test_compare_rule_sets_scores_each_set(cases, rules):
    rule_sets = {
        ("all",): F.lit(True),
        ("none",): F.lit(False),
        ("quality",): is_quality(Quality(min_support_count=3)),
    }
    assert rows(
        evaluation.compare_rule_sets(cases, rules, rule_sets, ["rule_set"])
    ) == [
        ("all", 13, 6, 5 / 6, 3 / 6),
        ("none", 0, 6, 0.0, 0.0),
        ("quality", 4, 6, 4 / 6, 2 / 6),
    ]


def test_popularity_baseline_excludes_items_in_history(spark, cases):
    baseline_df = evaluation.recommend_popular(
        cases, make_baskets_df(spark, TRAINING), 3
    )
    predictions = dict(rows(baseline_df.select("entity_id", "prediction")))
    assert predictions["v1"] == ("movies", "kids", "sports")
    assert predictions["v5"] == ("sports", "tv show", "champions")
    assert rows(evaluation.hit_rate_at_k(baseline_df, [1, 3])) == [
        (1, 6, 0, 0.0),
        (3, 6, 3, 0.5),
    ]


def test_hit_rate_by_item_matches_brute_force_leave_one_out(spark, rules):
    rule_rows, hits_by_item = rows(rules), {}
    for basket in TEST.values():
        for held_out in basket:
            history = [item for item in basket if item != held_out]
            hits_by_item.setdefault(held_out, []).append(
                held_out in brute_force_ranking(history, rule_rows)
            )
    expected = [
        (item, len(hits), sum(hits), sum(hits) / len(hits))
        for item, hits in hits_by_item.items()
    ]
    assert rows(
        evaluation.hit_rate_by_item(make_baskets_df(spark, TEST), rules)
    ) == to_sorted_tuples(expected)


def test_backtest_scores_only_unseen_items(spark, rules):
    baskets = {
        "hit": ["kids"],
        "miss": ["champions"],
        "repeat": ["kids"],
        "idle": ["kids"],
    }
    seen_items = baskets | {"repeat": ["kids", "news"]}
    future_items = {
        "hit": ["vlog", "opera"],
        "miss": ["vlog"],
        "repeat": ["news"],
        "newcomer": ["vlog"],
    }
    result_df = evaluation.backtest(
        make_baskets_df(spark, baskets),
        rules,
        make_pairs_df(spark, seen_items),
        make_pairs_df(spark, future_items),
    )
    assert rows(result_df) == [(2, 4, 3, 1, 0.5)]


def test_threshold_sweep_matches_brute_force_at_each_grid_point(spark):
    training = random_baskets(1)
    test = random_baskets(2, 60)
    grid = [Thresholds(0.1, 0.1), Thresholds(0.02, 0.5), Thresholds(0.9, 0.9)]
    splits = make_baskets_df(spark, training), make_baskets_df(spark, test)
    sweep_df = model_selection.sweep_thresholds(*splits, grid)
    assert rows(sweep_df.drop("n_test")) == to_sorted_tuples(
        (
            t.min_support,
            t.min_confidence,
            *brute_force_scores(training.values(), test.values(), t),
        )
        for t in grid
    )


def test_cross_validation_matches_brute_force_per_fold(spark):
    baskets_df = make_baskets_df(spark, random_baskets(3))
    thresholds = Thresholds(0.03, 0.2)
    fold_rows = rows(assign_folds(baskets_df, 3))
    expected = []
    for fold in range(3):
        training = [
            items for _, items, assigned_fold in fold_rows if assigned_fold != fold
        ]
        test = [items for _, items, assigned_fold in fold_rows if assigned_fold == fold]
        expected.append(
            (fold, len(test), *brute_force_scores(training, test, thresholds))
        )
    assert (
        rows(model_selection.cross_validate(baskets_df, thresholds, n_folds=3))
        == expected
    )


def test_empty_folds_are_reported(spark):
    result_df = model_selection.cross_validate(
        make_baskets_df(spark, {"u01": ["a", "b"]}), n_folds=2
    )
    assert rows(result_df) == [(0, 0, 2, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]


def test_tuning_keeps_baseline_unless_clearly_outperformed(spark):
    baskets_df = make_baskets_df(spark, random_baskets(4, 600))
    weak, strong, comparable = (
        Candidate(Thresholds(s, 0.1), "confidence") for s in (0.5, 0.01, 0.009)
    )
    result = model_selection.tune_recommender(baskets_df, 3, [weak, strong])
    assert result.chosen == strong
    assert (
        model_selection.tune_recommender(baskets_df, 3, [comparable, strong]).chosen
        == comparable
    )

    splits = split_baskets(baskets_df, model_selection.VALIDATION_SPLIT)
    training, validation = (
        [items for _, items in rows(split_df)] for split_df in splits
    )
    _, _, hit_rate = brute_force_scores(training, validation, strong.thresholds, k=3)
    assert result.validation_hit_rates == {weak: 0, strong: hit_rate}
