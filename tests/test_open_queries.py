"""Tests that approximate, randomized and model-based queries stay within their expected bounds."""

import math

import pytest

from affinery.queries import (
    baskets_sql,
    cleaning,
    cleaning_sql,
    evaluation,
    jobs,
    jobs_sql,
    mining,
)
from tests.support import (
    brute_force_itemsets,
    brute_force_ranking,
    brute_force_rules,
    to_sorted_tuples,
    rows,
)


@pytest.fixture(scope="module")
def split(duck):
    """Return `(entity_id, items, is_train)` for each basket in the sample log."""
    return to_sorted_tuples(duck.sql(baskets_sql.SPLIT_BASKETS_SQL).fetchall())


def test_approx_distinct_entities_is_within_tolerance(spark, duck, data_dir):
    [(exact,)] = duck.sql(
        "SELECT count(DISTINCT hash_watcher_id) FROM watch_log"
    ).fetchall()
    estimate = cleaning.approx_distinct_entities(spark, data_dir).first().n_approx
    assert estimate == pytest.approx(exact, rel=0.15)


def test_approx_item_frequency_has_exact_row_counts_and_close_distinct_counts(
    spark, duck, data_dir
):
    exact = duck.sql(cleaning_sql.FILTER_VALID_ROWS_SQL).aggregate(
        "item, count(*), count(DISTINCT entity_id)"
    )
    expected = [
        (*row[:2], pytest.approx(row[2], rel=0.1))
        for row in to_sorted_tuples(exact.fetchall())
    ]
    assert rows(cleaning.approx_item_frequency(spark, data_dir)) == expected


def test_approx_cutoffs_are_within_rank_error_bounds(spark, duck, data_dir):
    counts = sorted(
        n for _, n in duck.sql(cleaning_sql.ENTITY_ITEM_COUNTS_SQL).fetchall()
    )
    estimates = rows(cleaning.approx_activity_cutoff(spark, data_dir))
    assert [estimate[0] for estimate in estimates] == ["loose", "tight"]
    for (_, n, cutoff, n_outliers), error in zip(estimates, (0.01, 0.001), strict=True):
        min_rank = math.floor((0.99 - error) * n)
        max_rank = math.ceil((0.99 + error) * n)
        assert n == len(counts)
        assert cutoff in counts[min_rank - 1 : max_rank]
        assert n_outliers == sum(count > cutoff for count in counts)


def test_approx_itemsets_are_exact_for_small_input(spark, data_dir, split):
    exact = brute_force_itemsets([items for _, items, _ in split], 0.001)
    expected = [(items, freq / len(split)) for items, freq in exact.items()]
    assert rows(mining.approx_frequent_itemsets(spark, data_dir)) == to_sorted_tuples(
        expected
    )


def test_random_split_predictions_match_brute_force_on_same_training_rows(
    spark, data_dir, split
):
    result = rows(evaluation.random_split_recommender(spark, data_dir))
    assert [row[:2] for row in result] == [row[:2] for row in split]
    training = [items for _, items, is_train, _ in result if is_train]
    assert len(training) == pytest.approx(
        0.8 * len(split), abs=2 * math.sqrt(len(split))
    )
    rules = brute_force_rules(training, 0.001, 0.1)
    for _, items, is_train, prediction in result:
        expected = (
            None if is_train else tuple(sorted(brute_force_ranking(items[:-1], rules)))
        )
        assert prediction == expected


def test_tuned_recommender_is_competitive_with_baseline_on_test_set(
    spark, data_dir, split
):
    result = rows(evaluation.tuned_recommender(spark, data_dir))
    cases = [
        (entity, items[:-1], items[-1])
        for entity, items, is_train in split
        if not is_train
    ]
    assert [row[:3] for row in result] == cases
    for _, history, _, prediction in result:
        assert len(set(prediction) - set(history)) == len(prediction) <= 3

    rules = brute_force_rules(
        [items for _, items, is_train in split if is_train], 0.001, 0.1
    )
    baseline_hits = sum(
        held_out in brute_force_ranking(items, rules)[:3]
        for _, items, held_out in cases
    )
    assert (
        sum(held_out in prediction for _, _, held_out, prediction in result)
        >= 0.9 * baseline_hits
    )


def test_schema_inference_preserves_records_and_string_values(spark, duck, data_dir):
    columns = [
        "play_id",
        "hash_watcher_id",
        "playback_speed",
        "title",
        "category_name",
        "os",
    ]
    expected = duck.sql(jobs_sql.INGEST_WATCH_CSV_SQL).select(*columns).fetchall()
    assert rows(
        jobs.read_events_csv(spark, data_dir).select(columns)
    ) == to_sorted_tuples(expected)


def test_estimated_job_retains_bot_and_finds_expected_rules(spark, tmp_path):
    genre_pairs = [["Art", "Opera"], ["Golf", "News"]]
    baskets = {f"u{i}": genre_pairs[i % 2] for i in range(2000)} | {
        "bot": sum(genre_pairs, [])
    }
    records = [
        f"{entity},{item}" for entity, items in baskets.items() for item in items
    ]
    # Synthetic bad input: a blank line, a truncated record, a missing ID and a duplicate.
    lines = ["hash_watcher_id,category_name", *records, "", "u1", ",Art", records[0]]
    line_rows = [
        ("plays.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = spark.createDataFrame(
        line_rows, "file_name string, line_no long, line_text string"
    )
    lines_df.write.parquet(str(tmp_path / "watch_csv_lines.parquet"))

    summary = jobs.genre_affinity_job_estimated(spark, str(tmp_path)).first()
    assert summary.n_baskets == summary.n_train + summary.n_test == 2001
    assert summary.n_train == pytest.approx(1600, abs=2 * math.sqrt(2001))
    assert (summary.n_itemsets, summary.n_rules, summary.n_quality_rules) == (6, 4, 4)
    assert summary.coverage == summary.hit_rate == 1
