"""Tests for normalizing, auditing, validating and deduplicating raw events."""

import pytest

from affinery.operators import cleaning, profiling
from affinery.plans.preparation import materialize_and_audit_pairs, get_valid_events
from affinery.settings import Validation
from tests.support import to_sorted_tuples, explain_plan, rows

# Synthetic events, one for each kind of data quality issue.
DIRTY_ROWS = [
    ("u1", "Movies", "web", "Android"),
    (" u1 ", " movies ", "app", "iOS"),
    ("u1", "TV Show", None, None),
    (None, "Sports", "web", "iOS"),
    ("  ", "Sports", "web", "iOS"),
    ("u2", None, "web", "iOS"),
    ("u2", "UNKNOWN", "web", "iOS"),
    ("u2", "-", "web", "iOS"),
    ("u2", "  ", "web", "iOS"),
    ("u2", "4K", "web", "iOS"),
    ("u2", "tv", "web", "iOS"),
    ("u3", "Édu", "web", "iOS"),
    ("u3", "Kids", "", None),
    ("U3", "kids", "web", "iOS"),
]
EXPECTED_PAIRS = [("u1", "movies"), ("u1", "tv show"), ("u3", "kids"), ("U3", "kids")]
EXPECTED_AUDIT = {
    "n_rows": 14,
    "null_watcher_id": 1,
    "null_category": 1,
    "empty_watcher_id": 1,
    "invalid_category_value": 3,
    "category_not_starting_with_letter": 4,
}


@pytest.fixture(scope="module")
def events(spark):
    schema = "hash_watcher_id string, category_name string, platform string, OS string"
    return spark.createDataFrame(DIRTY_ROWS, schema).checkpoint()


def test_normalize_keys_trims_only_ascii_spaces_and_is_idempotent(spark):
    records = [(" 007 ", " ÉVEIL "), ("Ab\t", "\xa0A  B"), (None, "  ")]
    raw_df = spark.createDataFrame(records, "u string, c string")
    normalized_df = cleaning.normalize_keys(raw_df, "u", "c")
    assert rows(normalized_df) == to_sorted_tuples(
        [("007", "éveil"), ("Ab\t", "\xa0a  b"), (None, "")]
    )
    assert rows(cleaning.normalize_keys(normalized_df, "entity_id", "item")) == rows(
        normalized_df
    )


def test_numeric_ids_are_cast_to_string(spark):
    raw_df = spark.createDataFrame([(12, "Brand#1")], "order_no long, brand string")
    assert rows(cleaning.normalize_keys(raw_df, "order_no", "brand")) == [
        ("12", "brand#1")
    ]


@pytest.mark.parametrize("column", ["hash_watcher_id", "category_name"])
def test_missing_key_column_raises_with_column_name(events, column):
    with pytest.raises(ValueError, match=column):
        get_valid_events(events.drop(column))


def test_valid_events_retain_duplicates_until_deduplicated(events):
    assert get_valid_events(events).count() == 5
    assert rows(cleaning.dedupe_pairs(get_valid_events(events))) == to_sorted_tuples(
        EXPECTED_PAIRS
    )


def test_sentinels_match_whole_items_and_never_ids(spark):
    valid_rows = [("null", "unknown genre"), ("-", "zoo")]
    invalid_rows = [("u", "none"), ("u", "\tromance"), ("u", "né")]
    pairs_df = spark.createDataFrame(
        valid_rows + invalid_rows, "entity_id string, item string"
    )
    assert rows(cleaning.filter_valid_rows(pairs_df)) == to_sorted_tuples(valid_rows)


def test_validation_rules_can_be_relaxed(events):
    permissive = Validation(invalid_values=(), pattern="", min_length=1)
    assert (
        cleaning.filter_valid_rows(cleaning.normalize_keys(events), permissive).count()
        == 10
    )


def test_audit_counters_overlap(events):
    assert (
        profiling.audit_invalid_rows(cleaning.normalize_keys(events)).first().asDict()
        == EXPECTED_AUDIT
    )


def test_audit_of_empty_input_is_all_zeros(events):
    empty_df = cleaning.normalize_keys(events.limit(0))
    assert rows(profiling.audit_invalid_rows(empty_df)) == [(0,) * 6]


def test_materialize_and_audit_dedupes_pairs_but_counts_duplicate_rows(events):
    pairs_df, audit = materialize_and_audit_pairs(
        cleaning.normalize_keys(events.union(events))
    )
    assert rows(pairs_df) == to_sorted_tuples(EXPECTED_PAIRS)
    assert {name: audit[name] for name in EXPECTED_AUDIT} == {
        name: 2 * n for name, n in EXPECTED_AUDIT.items()
    }


def test_rejected_rows_report_first_failed_check_and_keep_raw_values(events):
    reasons = [None] * 3 + ["null_id", "empty_id", "null_category"] + ["sentinel"] * 3
    reasons += ["not_letter", "too_short", "not_letter", None, None]
    expected = [
        (*event, reason) for event, reason in zip(DIRTY_ROWS, reasons, strict=True)
    ]
    assert rows(cleaning.with_rejection_reason(events)) == to_sorted_tuples(expected)


def test_dedupe_takes_filled_attributes_from_single_event(events):
    filled_df = cleaning.fill_missing_attributes(get_valid_events(events))
    assert rows(
        cleaning.dedupe_pairs(filled_df, keep=["platform", "OS"])
    ) == to_sorted_tuples(
        [
            ("u1", "movies", "app", "iOS"),
            ("u1", "tv show", "Unknown", "Unknown"),
            ("u3", "kids", "", "Unknown"),
            ("U3", "kids", "web", "iOS"),
        ]
    )


def test_normalize_keys_replaces_columns_with_conflicting_names(spark):
    schema = "entity_id int, brand string, Item string, price int"
    raw_df = spark.createDataFrame([(7, " Acme", "kettle", 30)], schema)
    normalized_df = cleaning.normalize_keys(raw_df, "entity_id", "brand")
    assert normalized_df.columns == ["price", "entity_id", "item"]
    assert rows(cleaning.dedupe_pairs(normalized_df)) == [("7", "acme")]


def test_only_string_attribute_columns_are_filled(spark):
    schema = "Platform string, os int, Operating_System string, title string"
    df = spark.createDataFrame([(None, None, None, None)], schema)
    assert rows(cleaning.fill_missing_attributes(df)) == [(None, None, "Unknown", None)]
    no_attributes_df = df.select("title")
    assert cleaning.fill_missing_attributes(no_attributes_df) is no_attributes_df


def test_profile_and_schema(events):
    assert rows(profiling.profile_table(events)) == [(14, 4)]
    assert rows(profiling.approx_distinct_entities(events)) == [(6,)]
    assert rows(profiling.describe_schema(events))[3] == (4, "OS", "string", True)


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, data_dir):
    watch_log_df = spark.read.parquet(f"{data_dir}/watch_log.parquet")
    plan = explain_plan(cleaning.dedupe_pairs(get_valid_events(watch_log_df)))
    assert "ReadSchema: struct<hash_watcher_id:string,category_name:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(hash_watcher_id), IsNotNull(category_name)]" in plan
    )
    assert plan.count("lower(") == 1
