"""Test recommendations from mined and hand-written rules against MLlib and brute force."""

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from affinery.operators import recommending
from affinery.operators.rules import association_rules
from affinery.settings import Thresholds
from tests.support import (
    make_baskets_df,
    brute_force_ranking,
    to_sorted_tuples,
    make_pairs_df,
    random_baskets,
    rows,
)

TRAINING_BASKETS = random_baskets(11)
SERVING_BASKETS = random_baskets(12, n_items=14) | {"empty": [], "stranger": ["opera"]}


@pytest.fixture(scope="module")
def rules(spark):
    return association_rules(
        make_baskets_df(spark, TRAINING_BASKETS), Thresholds(0.02, 0.2)
    ).checkpoint()


def test_predictions_match_mllib(spark, rules, either_join):
    serving_df = make_baskets_df(spark, SERVING_BASKETS | {"null": None})
    model = FPGrowth(minSupport=0.02, minConfidence=0.2).fit(
        make_baskets_df(spark, TRAINING_BASKETS)
    )
    expected = model.transform(serving_df).withColumn(
        "prediction", F.sort_array("prediction")
    )
    assert rows(recommending.recommend(serving_df, rules)) == rows(expected)


def test_empty_rules_produce_empty_predictions(spark, rules):
    predictions = recommending.recommend(
        make_baskets_df(spark, SERVING_BASKETS), rules.limit(0)
    )
    assert rows(predictions) == to_sorted_tuples(
        (entity, items, []) for entity, items in SERVING_BASKETS.items()
    )


def test_top_k_recommendations_match_brute_force(spark, rules):
    rule_rows = rows(rules)
    expected = [
        (e, items, brute_force_ranking(items, rule_rows)[:3])
        for e, items in SERVING_BASKETS.items()
    ]
    assert rows(
        recommending.recommend_top(make_baskets_df(spark, SERVING_BASKETS), rules, 3)
    ) == to_sorted_tuples(expected)


def test_ranking_for_unpruned_entities_restricts_baskets_to_rule_items(
    spark, rules, either_join
):
    serving_baskets = SERVING_BASKETS | {
        "shared": ["genre 03", *(f"tag {i}" for i in range(3000))]
    }
    pairs = make_pairs_df(spark, serving_baskets)
    rule_rows = rows(rules)
    assert dict(rows(recommending.baskets_for_rules(pairs, rules)))["shared"] == (
        "genre 03",
    )

    ranked = rows(recommending.rank_for_entities(pairs, rules, 2, explain=True))
    assert to_sorted_tuples(row[:3] for row in ranked) == to_sorted_tuples(
        (entity, rank, item)
        for entity, items in serving_baskets.items()
        for rank, item in enumerate(brute_force_ranking(items, rule_rows)[:2], start=1)
    )
    confidences = {(rule[0], rule[1][0]): rule[4] for rule in rule_rows}
    for entity, _, item, confidence, antecedent in ranked:
        assert set(antecedent) <= set(serving_baskets[entity])
        assert confidences[antecedent, item] == confidence


def test_hand_written_rules_and_requests_are_normalized_to_sets(spark):
    # Synthetic examples of malformed input from rule editors and client apps.
    rule_rows = [
        (["Kids ", "kids", None], ["Vlog", " CARTOONS"]),
        (["vlog"], ["travel"]),
        (["kids", "news"], ["news", "science"]),
        ([], ["for everyone"]),
        (None, ["for everyone"]),
        (["kids"], [" "]),
    ]
    request_rows = [
        (1, ["KIDS", ""]),
        (1, ["KIDS", ""]),
        (2, ["news", "kids", "vlog"]),
        (3, None),
    ]
    request_rows += [(4, ["kids\t", None])]
    rules = spark.createDataFrame(
        rule_rows, "antecedent array<string>, consequent array<string>"
    )
    requests = spark.createDataFrame(
        request_rows, "request_id long, basket array<string>"
    )
    predictions = recommending.recommend(
        recommending.request_baskets(requests), recommending.normalize_rules(rules)
    )
    assert rows(predictions.drop("items")) == [
        (1, ("cartoons", "vlog")),
        (2, ("cartoons", "science", "travel")),
        (3, ()),
        (4, ()),
    ]


def test_reach_counts_each_basket_once(spark, rules):
    rule_rows = rows(rules)
    baskets = TRAINING_BASKETS.values()
    rankings = [brute_force_ranking(basket, rule_rows) for basket in baskets]
    expected = [
        (
            item,
            sum(item in basket for basket in baskets),
            sum(rule[1] == (item,) for rule in rule_rows),
            sum(item in ranking for ranking in rankings),
        )
        for item in {item for basket in baskets for item in basket}
    ]
    reach = recommending.recommendation_reach(
        make_baskets_df(spark, TRAINING_BASKETS), rules
    )
    assert rows(reach) == to_sorted_tuples(expected)


def test_oversized_basket_is_matched_across_partitions_with_exact_results(spark):
    titles = [f"title {i:04}" for i in range(2000)]
    chained_rules = [
        ([a], [b], (i + 1) / 2000) for i, (a, b) in enumerate(zip(titles, titles[1:]))
    ]
    schema = "antecedent array<string>, consequent array<string>, confidence double"
    rules = spark.createDataFrame(chained_rules, schema).checkpoint()
    serving_baskets = {
        "crawler": [title for title in titles if not title.endswith("50")],
        "fan": titles[:1],
    }

    matches = recommending.match_rules(
        make_baskets_df(spark, serving_baskets), rules
    ).where(F.size("items") > 1)
    assert len(set(rows(matches.select(F.spark_partition_id())))) > 1
    assert rows(
        recommending.rank_for_entities(make_pairs_df(spark, serving_baskets), rules, 2)
    ) == [
        ("crawler", 1, "title 1950", 0.975),
        ("crawler", 2, "title 1850", 0.925),
        ("fan", 1, "title 0001", 0.0005),
    ]
