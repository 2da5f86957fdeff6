"""Test publishing of models, rule tables, recommendations and quarantined rows."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from affinery.operators.rules import association_rules
from affinery.plans import publishing
from affinery.settings import JobSettings, Pruning, Quality, Thresholds
from affinery.sources.versioned import VersionedTable
from tests.support import (
    TEST,
    TRAINING,
    Stopped,
    make_baskets_df,
    brute_force_rules,
    make_events_df,
    to_sorted_tuples,
    make_pairs_df,
    rows,
)

THRESHOLDS = Thresholds(0.2, 0.5)
SETTINGS = JobSettings(pruning=Pruning(min_entities=1), ladder=(THRESHOLDS,))


def test_interrupted_run_keeps_previous_model_and_resumes(spark, tmp_path):
    path = str(tmp_path)
    events = make_events_df(spark, TRAINING)
    publishing.publish_rule_model(make_events_df(spark, TEST), path, "march", SETTINGS)

    with patch.object(publishing, "derive_rules", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        publishing.publish_rule_model(events, path, "april", SETTINGS)
    assert publishing.load_rule_model(spark, path).n_baskets == len(TEST)

    with (
        patch.object(publishing, "baskets_from_events", side_effect=AssertionError),
        patch.object(publishing, "frequent_itemsets", side_effect=AssertionError),
    ):
        publishing.publish_rule_model(events, path, "april", SETTINGS)
        publishing.publish_rule_model(events, path, "april", SETTINGS)
    model = publishing.load_rule_model(spark, path)
    assert (model.thresholds, model.n_baskets, model.itemsets.count()) == (
        THRESHOLDS,
        10,
        13,
    )
    assert rows(model.baskets) == to_sorted_tuples(TRAINING.items())
    assert rows(model.rules) == brute_force_rules(TRAINING.values(), 0.2, 0.5)


def test_changed_settings_do_not_reuse_completed_stages(spark, tmp_path):
    path = str(tmp_path)
    events = make_events_df(spark, TRAINING)
    for settings in (SETTINGS, replace(SETTINGS, ladder=(Thresholds(0.1, 0.5),))):
        publishing.publish_rule_model(events, path, "april", settings)
    published_rules = publishing.load_rule_model(spark, path).rules
    assert rows(published_rules) == brute_force_rules(TRAINING.values(), 0.1, 0.5)


def test_refresh_inserts_updates_and_deletes_rules(spark, tmp_path):
    before = association_rules(
        make_baskets_df(spark, TRAINING), THRESHOLDS
    ).checkpoint()
    after = association_rules(
        make_baskets_df(spark, TRAINING | TEST), Thresholds(0.15, 0.35)
    )
    after = after.where("size(antecedent) = 1").checkpoint()
    table = publishing.rule_table(spark, str(tmp_path))
    table.replace(before)
    changes = rows(publishing.refresh_rules(table, after))

    assert rows(publishing.rule_table(spark, str(tmp_path)).read()) == rows(after)
    old, new = ({rule[:2] for rule in rows(rules)} for rules in (before, after))
    for status, expected in {
        "added": new - old,
        "dropped": old - new,
        "kept": old & new,
    }.items():
        assert expected
        assert {change[:2] for change in changes if change[2] == status} == expected


def test_publishing_overwrites_previous_recommendations(spark, tmp_path):
    rules = association_rules(make_baskets_df(spark, TRAINING), THRESHOLDS)
    table = VersionedTable(spark, str(tmp_path))
    quality = Quality(min_support_count=3)
    for serving_baskets in ({"old": ["movies"]}, {"new": ["champions"]}):
        publishing.publish_recommendations(
            make_pairs_df(spark, serving_baskets), rules, table, quality=quality
        )
    assert rows(table.read()) == [("new", 1, "sports", 1.0, ("champions",))]


def test_union_of_valid_and_quarantined_rows_equals_input(spark, tmp_path):
    events = make_events_df(
        spark, {"u1": ["Kids", "Kids", "tv", "tv", None], None: ["Kids"]}
    )
    valid, quarantine = (
        VersionedTable(spark, str(tmp_path / name)) for name in ("ok", "bad")
    )
    publishing.quarantine_invalid_rows(events, valid, quarantine)
    assert rows(valid.read()) == [("u1", "Kids")] * 2
    assert rows(valid.read().union(quarantine.read().drop("reason"))) == rows(events)
