"""Test queries on small logs against hand-computed results."""

from datetime import date, datetime

import pytest

from affinery import JobSettings, Pruning
from affinery.plans.preparation import clean_log
from affinery.queries import baskets, evaluation, mining
from tests.support import is_hashed_to_training, rows

LOG_SCHEMA = "hash_watcher_id string, category_name string, platform string, played_at timestamp_ntz"
NOON = datetime(2025, 1, 6, 12)


def viewers(id_prefix, n_viewers, items, platform="tv", at=NOON):
    return [
        (f"{id_prefix}{i}", item, platform, at)
        for i in range(n_viewers)
        for item in items
    ]


def make_bidirectional_rules(item_a, item_b, *metrics):
    return [((item_a,), (item_b,), *metrics), ((item_b,), (item_a,), *metrics)]


@pytest.fixture
def tables(spark, tmp_path):
    def write_table(records, name="watch_log", schema=LOG_SCHEMA):
        spark.createDataFrame(records, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
        return str(tmp_path)

    return write_table


def test_min_item_frequency_is_counted_across_platforms(spark, tables):
    log = viewers("a", 25, ["art", "opera"], "tv") + viewers(
        "a", 25, ["art", "opera"], None
    )
    log += viewers("k", 75, ["kids", "vlog"], "tv") + viewers(
        "g", 49, ["golf", "news"], "web"
    )
    assert rows(mining.rules_by_platform(spark, tables(log))) == [
        *(
            ("Unknown", *rule)
            for rule in make_bidirectional_rules(
                "art", "opera", 25, 1.0, 1.0, 1.0, False
            )
        ),
        ("tv", ("art",), ("opera",), 25, 0.25, 1.0, 4.0, False),
        ("tv", ("kids",), ("vlog",), 75, 0.75, 1.0, 4 / 3, True),
        ("tv", ("opera",), ("art",), 25, 0.25, 1.0, 4.0, False),
        ("tv", ("vlog",), ("kids",), 75, 0.75, 1.0, 4 / 3, True),
    ]


def test_previous_lift_uses_only_preceding_calendar_month(spark, tables):
    log = viewers("k", 60, ["kids", "vlog"]) + viewers(
        "undated", 90, ["art", "kids"], at=None
    )
    for month in (1, 2, 4):
        log += viewers("a", 20, ["art", "opera"], at=datetime(2025, month, 28))
    drift = mining.monthly_rule_drift(spark, tables(log)).where(
        "antecedent = array('art')"
    )
    assert rows(drift.select("month_start", "lift", "previous_lift")) == [
        (date(2025, 1, 1), 4.0, None),
        (date(2025, 2, 1), 1.0, 4.0),
        (date(2025, 4, 1), 1.0, None),
    ]


def test_session_rules_use_one_basket_per_session(spark, tables):
    play_times = {"art": (12, 0), "opera": (12, 30), "kids": (13, 1), "vlog": (13, 2)}
    log = []
    for item, (hour, minute) in play_times.items():
        log += viewers("u", 50, [item], at=NOON.replace(hour=hour, minute=minute))
    metrics = 50, 0.5, 1.0, 2.0
    expected = make_bidirectional_rules(
        "art", "opera", *metrics
    ) + make_bidirectional_rules("kids", "vlog", *metrics)
    assert rows(mining.session_rules(spark, tables(log))) == sorted(expected)


def test_brand_rules_use_one_basket_per_order(spark, tables):
    brands = [
        (1, "Brand#A"),
        (2, "Brand#A"),
        (3, "Brand#B"),
        (4, "Brand#C"),
        (5, "Brand#D"),
    ]
    tables(brands, "part", "p_partkey long, p_brand string")
    orders = [[1, 2, 3]] * 80 + [[4, 5, 9]] * 120
    line_items = [(order, part) for order, parts in enumerate(orders) for part in parts]
    tables_dir = tables(line_items, "lineitem", "l_orderkey long, l_partkey long")
    rules = mining.brand_association_rules(spark, tables_dir)
    support_count, n_training = (
        sum(map(is_hashed_to_training, range(n))) for n in (80, 200)
    )
    metrics = (
        support_count,
        support_count / n_training,
        1.0,
        1 / (support_count / n_training),
        True,
    )
    assert rows(rules)[:2] == make_bidirectional_rules("brand#a", "brand#b", *metrics)
    assert rules.count() == 4


def test_clip_mining_accepts_any_nonblank_code_without_frequency_pruning(spark, tables):
    views = [
        ("u1", "7"),
        ("u1", " NULL"),
        ("u2", "7"),
        ("u2", "null"),
        ("u3", "7"),
        ("u3", " "),
    ]
    tables_dir = tables(views, "clip_views", "hash_watcher_id string, clip_code string")
    assert rows(mining.mine_with_fallback(spark, tables_dir)) == [
        (1, 0.001, 0.1, 3, 2, True)
    ]


def test_clean_log_accounts_for_every_row(spark):
    log = viewers("u", 3, ["Art", "art "], None) + viewers(
        "bot", 1, ["art", "kids", "own tag"]
    )
    log += viewers("k", 1, ["kids", "N/A"]) + [
        (None, "art", "tv", NOON),
        (" ", "7up", "tv", NOON),
    ]
    settings = JobSettings(pruning=Pruning(min_entities=2, outlier_quantile=0.8))
    cleaned = clean_log(spark.createDataFrame(log, LOG_SCHEMA), settings)
    assert rows(cleaned.pairs.select("entity_id", "item", "platform")) == [
        ("k0", "kids", "tv"),
        *((f"u{i}", "art", "Unknown") for i in range(3)),
    ]
    assert rows(cleaned.report) == [(3, 2, 1, 1, 13, 4, 4 / 13)]
    assert list(cleaned.audit.values()) == [13, 1, 0, 1, 1, 1, 6]


def test_blocklist_matches_whole_names_case_insensitively(spark, tables):
    tables(
        [(" NEWS",), ("news",), (None,), ("kid",)],
        "blocked_categories",
        "category_name string",
    )
    request_rows = [(1, ["News", "news ", "Kids", "art"])] * 2 + [
        (2, ["news", "art"]),
        (3, None),
    ]
    request_rows += [(4, ["news\t", "art", None])]
    tables_dir = tables(
        request_rows, "basket_requests", "request_id long, basket array<string>"
    )
    assert rows(baskets.remove_blocked_items(spark, tables_dir)) == [
        (1, ("art", "kids"), 1),
        (4, ("art", "news\t"), 0),
    ]


def test_holdout_metrics_use_only_test_viewers(spark, tables):
    entities = [f"u{i}" for i in range(300)]
    training = [entity for entity in entities if is_hashed_to_training(entity)]
    test = [entity for entity in entities if entity not in training]
    basket_rows = [*zip(training, [["art", "opera"]] * 50 + [["kids", "vlog"]] * 50)]
    basket_rows += zip(test, [["art", "opera"]] + [["art", "kids"]] * 3)
    log = [
        (entity, item, "tv", NOON) for entity, items in basket_rows for item in items
    ]
    assert rows(evaluation.rule_holdout_check(spark, tables(log))) == [
        (("art",), ("opera",), 1.0, 4, 1, 0.25, 1.0),
        (("kids",), ("vlog",), 1.0, 3, 0, 0.0, None),
        (("opera",), ("art",), 1.0, 1, 1, 1.0, 1.0),
        (("vlog",), ("kids",), 1.0, 0, 0, None, None),
    ]
