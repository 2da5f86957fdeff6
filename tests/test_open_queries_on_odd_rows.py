"""Test approximate, randomized and tuned queries against brute force on a small, dirty log."""

import math
from collections import Counter

import pytest

from affinery.queries import cleaning, evaluation, jobs, mining
from tests.support import (
    brute_force_baskets,
    brute_force_itemsets,
    brute_force_ranking,
    brute_force_rules,
    to_sorted_tuples,
    is_hashed_to_training,
    random_baskets,
    rows,
)

WATCHED = random_baskets(21, n_baskets=3500, n_items=14, max_size=7)
WATCHED["shared"] = [f"genre {i:02}" for i in range(14)] + [
    f"tag {i}" for i in range(300)
]
PLAYS = [(entity, item) for entity, items in WATCHED.items() for item in items]

# Synthetic dirty data: duplicate plays, case and whitespace variants, and invalid keys.
DUPLICATE_PLAYS = PLAYS[:500] + [("shared", "genre 01")] * 5000
UNNORMALIZED_PLAYS = [
    (f" {entity} ", f"{item.upper()}  ") for entity, item in DUPLICATE_PLAYS
]
INVALID_PLAYS = [
    (None, None),
    (None, "art"),
    (" ", "art"),
    ("u1", None),
    ("u1", "N/A"),
    ("u2", "tv"),
]
LOG = PLAYS + UNNORMALIZED_PLAYS + INVALID_PLAYS

BASKETS = brute_force_baskets(WATCHED)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    log_df = spark.createDataFrame(LOG, "hash_watcher_id string, category_name string")
    log_df.write.parquet(str(tables_dir / "watch_log.parquet"))

    lines = [
        "hash_watcher_id,category_name",
        "",
        *(f"{e or ''},{i or ''}" for e, i in LOG),
    ]
    csv_rows = [
        ("plays.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    csv_df = spark.createDataFrame(
        csv_rows, "file_name string, line_no long, line_text string"
    )
    csv_df.write.parquet(str(tables_dir / "watch_csv_lines.parquet"))
    return str(tables_dir)


def test_log_round_trips_through_csv_exports(spark, tables):
    assert rows(jobs.read_events_csv(spark, tables)) == to_sorted_tuples(LOG)


def test_approx_distinct_entities_counts_unnormalized_ids(spark, tables):
    exact = len({entity for entity, _ in LOG if entity is not None})
    estimate = cleaning.approx_distinct_entities(spark, tables).first().n_approx
    assert estimate == pytest.approx(exact, rel=0.15)


def test_duplicates_increase_row_count_but_not_entity_count(spark, tables):
    n_entities, n_rows = (
        Counter(item for _, item in plays) for plays in (PLAYS, PLAYS + DUPLICATE_PLAYS)
    )
    expected = [
        (item, n_rows[item], pytest.approx(n, rel=0.1))
        for item, n in n_entities.items()
    ]
    assert rows(cleaning.approx_item_frequency(spark, tables)) == to_sorted_tuples(
        expected
    )


def test_only_tight_cutoff_flags_shared_id_as_outlier(spark, tables):
    sizes = sorted(
        sum(item.startswith("genre") for item in items) for items in WATCHED.values()
    )
    n = len(sizes)
    loose, tight = rows(cleaning.approx_activity_cutoff(spark, tables))
    _, n_entities, cutoff, n_outliers = tight
    assert loose == ("loose", n, 14, 0)
    assert cutoff in sizes[math.floor(0.989 * n) - 1 : math.ceil(0.991 * n)]
    assert (n_entities, n_outliers) == (n, sum(size > cutoff for size in sizes))


def test_preview_is_exact_for_small_log(spark, tables):
    exact = brute_force_itemsets(BASKETS.values(), 0.001)
    expected = [(items, freq / len(BASKETS)) for items, freq in exact.items()]
    assert rows(mining.approx_frequent_itemsets(spark, tables)) == to_sorted_tuples(
        expected
    )


def test_random_split_recommender_fits_on_training_rows_only(spark, tables):
    result = rows(evaluation.random_split_recommender(spark, tables))
    assert [row[:2] for row in result] == to_sorted_tuples(BASKETS.items())
    training = [items for _, items, is_train, _ in result if is_train]
    assert len(training) == pytest.approx(
        0.8 * len(BASKETS), abs=2 * math.sqrt(len(BASKETS))
    )
    rules = brute_force_rules(training, 0.001, 0.1)
    for _, items, is_train, prediction in result:
        expected = (
            None if is_train else tuple(sorted(brute_force_ranking(items[:-1], rules)))
        )
        assert prediction == expected


def test_tuned_hit_rate_is_comparable_to_default_settings(spark, tables):
    training = [
        items for entity, items in BASKETS.items() if is_hashed_to_training(entity)
    ]
    test = {
        entity: items
        for entity, items in BASKETS.items()
        if not is_hashed_to_training(entity)
    }
    result = rows(evaluation.tuned_recommender(spark, tables))
    assert [row[:3] for row in result] == to_sorted_tuples(
        (e, b[:-1], b[-1]) for e, b in test.items()
    )

    rules = brute_force_rules(training, 0.001, 0.1)
    baseline_hits = sum(
        b[-1] in brute_force_ranking(b[:-1], rules)[:3] for b in test.values()
    )
    assert (
        sum(held_out in prediction for _, _, held_out, prediction in result)
        >= 0.9 * baseline_hits
        > 0
    )
