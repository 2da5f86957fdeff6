"""Streaming queries must match batch results across incremental input, failures and restarts."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from affinery import cli
from affinery.plans.deliveries import basket_table
from affinery.plans.publishing import rule_table
from affinery.settings import JobSettings, Pruning, Quality, Thresholds
from affinery.sources.tables import stream_table
from affinery.sources.versioned import VersionedTable
from affinery.sources.watch_csv import stream_watch_csv
from affinery.streaming import monitoring, uptake
from affinery.streaming.baskets import track_baskets, track_pairs
from affinery.streaming.rules import serve_recommendations, track_quality_rules
from tests.support import (
    Stopped,
    brute_force_rules,
    to_sorted_tuples,
    rows,
    count_rows_by_folder,
)

PLAYS_SCHEMA = "hash_watcher_id string, category_name string, played_at timestamp_ntz, batch_no int"
MONDAY = datetime(2025, 1, 6, 23, 59)
TUESDAY = datetime(2025, 1, 7, 0, 1)

INITIAL_EVENTS = [
    ("u1", "Kids", TUESDAY, 1),
    ("u1", "kids ", TUESDAY, 1),
    ("u2", "Kids", MONDAY, 2),
    ("u3", "News", None, 2),
    (None, "-", MONDAY, 2),
]
LATE_EVENTS = [
    ("u1", "Art", MONDAY, 2),
    ("u2", "Kids", MONDAY, 3),
    ("u4", "Kids", MONDAY, 3),
    (" ", None, MONDAY, 3),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    """Reduce shuffle partitions, since each query start opens one state store per partition."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture
def arrive(spark, tmp_path):
    """Append rows to the input table and return it as a streaming DataFrame."""

    def append_records(records, schema=PLAYS_SCHEMA):
        batch_df = spark.createDataFrame(records, schema)
        batch_df.write.mode("append").parquet(str(tmp_path / "input.parquet"))
        return stream_table(spark, str(tmp_path), "input")

    return append_records


@pytest.fixture(params=["before the write", "after the write"])
def run_with_a_kill(request, monkeypatch):
    """Start a query, inject a failure before or after its next table commit, then restart it."""
    original_commit = VersionedTable._commit

    def failing_commit(*args):
        if request.param == "after the write":
            original_commit(*args)
        raise Stopped

    def fail_and_restart(start_query):
        with monkeypatch.context() as patched:
            patched.setattr(VersionedTable, "_commit", failing_commit)
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return fail_and_restart


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_audit_counters_accumulate_across_restarts(
    spark, arrive, run_with_a_kill, path
):
    def start_query():
        return monitoring.track_invalid_rows(
            stream, monitoring.audit_table(spark, path)
        )

    stream = arrive(INITIAL_EVENTS)
    start_query().awaitTermination()
    arrive(LATE_EVENTS)
    run_with_a_kill(start_query)
    arrive([("u1", "Kids", MONDAY, 3)])
    start_query().awaitTermination()
    assert rows(monitoring.audit_table(spark, path).read()) == [
        (1, 2, 0, 0, 0, 0, 0),
        (2, 4, 1, 0, 0, 1, 1),
        (3, 4, 0, 1, 1, 0, 0),
    ]


def test_late_events_update_past_daily_audience(spark, arrive, run_with_a_kill, path):
    def start_query():
        return monitoring.track_daily_audience(
            stream, monitoring.audience_table(spark, path)
        )

    stream = arrive(INITIAL_EVENTS)
    start_query().awaitTermination()
    arrive(LATE_EVENTS)
    run_with_a_kill(start_query)
    assert rows(monitoring.audience_table(spark, path).read()) == [
        (date(2025, 1, 6), "art", 1),
        (date(2025, 1, 6), "kids", 2),
        (date(2025, 1, 7), "kids", 1),
    ]


def test_baskets_count_each_row_exactly_once(spark, arrive, run_with_a_kill, path):
    def start_query():
        return track_baskets(stream, basket_table(spark, path))

    stream = arrive(INITIAL_EVENTS)
    start_query().awaitTermination()
    arrive(LATE_EVENTS)
    run_with_a_kill(start_query)
    assert rows(basket_table(spark, path).read()) == [
        ("u1", ("art", "kids"), 3, TUESDAY),
        ("u2", ("kids",), 2, MONDAY),
        ("u3", ("news",), 1, None),
        ("u4", ("kids",), 1, MONDAY),
    ]


def test_new_events_drop_stale_rules_and_restore_pruned_items(
    spark, arrive, run_with_a_kill, path
):
    settings = JobSettings(
        pruning=Pruning(min_entities=2),
        ladder=(Thresholds(0.25, 0.1),),
        quality=Quality(1.2, 2),
    )

    def start_query():
        return track_quality_rules(stream, rule_table(spark, path), settings)

    def make_plays(baskets):
        return [
            (entity, item, None, 1)
            for entity, items in baskets.items()
            for item in items
        ]

    declining = ["art", "opera"]
    stable = ["kids", "vlog"]
    rising = ["golf", "news"]
    first_batch = {
        "a": declining,
        "b": declining,
        "c": stable,
        "d": stable,
        "e": rising,
    }
    second_batch = {"a": declining, "f": rising, "g": rising, "h": rising, "i": stable}

    stream = arrive(make_plays(first_batch))
    start_query().awaitTermination()
    published = rule_table(spark, path).read()
    assert rows(published) == brute_force_rules(
        [declining, declining, stable, stable], 0.25, 0.1
    )
    arrive(make_plays(second_batch))
    run_with_a_kill(start_query)
    published = rows(rule_table(spark, path).read())
    assert published == brute_force_rules(
        (first_batch | second_batch).values(), 0.25, 0.1
    )
    assert {rule[0][0] for rule in published} == {*stable, *rising}


def test_retried_requests_are_deduplicated(
    spark, tmp_path, arrive, run_with_a_kill, path
):
    rules = rule_table(spark, str(tmp_path / "rules"))
    rule_schema = (
        "antecedent array<string>, consequent array<string>, confidence double"
    )
    request_schema = "request_id long, basket array<string>"

    def start_query():
        return serve_recommendations(stream, rules.path, VersionedTable(spark, path))

    tied_rules = [(["kids"], ["vlog"], 0.5), (["kids"], ["art"], 0.5)]
    rules.replace(spark.createDataFrame(tied_rules, rule_schema))
    stream = arrive([(1, ["Kids"]), (1, ["Kids"]), (2, None)], request_schema)
    start_query().awaitTermination()
    rules.replace(spark.createDataFrame([(["kids"], ["news"], 0.9)], rule_schema))
    arrive([(1, ["Kids"]), (3, ["kids"])], request_schema)
    run_with_a_kill(start_query)
    responses_df = VersionedTable(spark, path).read()
    assert rows(responses_df) == [(1, "art", 0.5), (2, None, None), (3, "news", 0.9)]


def test_answer_command_resumes_after_compaction(spark, tmp_path, arrive, path, capsys):
    def run_cli(*argv):
        args = cli.build_parser().parse_args(argv)
        args.command(spark, args)

    rules = rule_table(spark, str(tmp_path / "rules"))
    rule_schema = (
        "antecedent array<string>, consequent array<string>, confidence double"
    )
    rules.replace(spark.createDataFrame([(["kids"], ["art"], 0.5)], rule_schema))
    for request_id in (1, 2, 3):
        arrive(
            [(1, ["Kids"]), (request_id, ["Kids"])],
            "request_id long, basket array<string>",
        )
        run_cli("answer", str(tmp_path / "input.parquet"), rules.path, path)
        if request_id == 2:
            run_cli("compact", path)
    assert rows(VersionedTable(spark, path).read()) == [
        (i, "art", 0.5) for i in (1, 2, 3)
    ]
    assert len(capsys.readouterr().out.splitlines()) == 2
    with pytest.raises(FileNotFoundError):
        run_cli("compact", str(tmp_path / "missing"))


def test_pairs_are_deduplicated_across_batches(spark, tmp_path, run_with_a_kill, path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream = stream_watch_csv(
        spark, str(input_dir), "hash_watcher_id string, category_name string"
    )
    track_pairs(stream, VersionedTable(spark, path)).awaitTermination()
    assert rows(VersionedTable(spark, path).read()) == []
    for i, lines in enumerate(
        ["007,Kids\n007,kids\n\n7,Kids", "u1,tv", " 007,KIDS\nu1,Art"]
    ):
        (input_dir / f"{i}.csv").write_text(f"hash_watcher_id,category_name\n{lines}\n")
        run_with_a_kill(lambda: track_pairs(stream, VersionedTable(spark, path)))
    pairs_df = VersionedTable(spark, path).read()
    assert rows(pairs_df) == to_sorted_tuples(
        [("007", "kids"), ("7", "kids"), ("u1", "art")]
    )


@pytest.mark.parametrize(("max_bytes", "n_batches"), [(1, 2), (None, 1)])
def test_backlog_yields_same_baskets_for_any_micro_batch_size(
    spark, tmp_path, path, max_bytes, n_batches
):
    for records in (INITIAL_EVENTS, LATE_EVENTS):
        batch_df = spark.createDataFrame(records, PLAYS_SCHEMA).coalesce(1)
        batch_df.write.mode("append").parquet(str(tmp_path / "input.parquet"))
    backlog = stream_table(spark, str(tmp_path), "input", max_bytes)
    query = track_baskets(backlog, basket_table(spark, path))
    query.awaitTermination()
    assert query.lastProgress.batchId + 1 == n_batches
    counts_df = basket_table(spark, path).read().select("entity_id", "n_rows")
    assert rows(counts_df) == [("u1", 3), ("u2", 2), ("u3", 1), ("u4", 1)]


def test_query_keeps_running_with_trigger_interval(spark, arrive, path):
    query = track_baskets(
        arrive(INITIAL_EVENTS), basket_table(spark, path), interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        arrive(LATE_EVENTS)
        query.processAllAvailable()
    finally:
        query.stop()
    assert basket_table(spark, path).read().count() == 4


def test_hot_key_event_updates_one_state_row_and_one_table_row(
    spark, tmp_path, arrive, path
):
    columns = ["'shared'", "concat('tag ', id)", "timestamp_ntz '2025-01-01'", "1"]
    history_df = (
        spark.range(100_000)
        .selectExpr(*columns)
        .toDF(*PLAYS_SCHEMA.replace(",", "").split()[::2])
    )
    history_df.write.parquet(str(tmp_path / "input.parquet"))
    track_baskets(arrive([]), basket_table(spark, path)).awaitTermination()
    query = track_baskets(
        arrive([("shared", "Art", MONDAY, 2)]), basket_table(spark, path)
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1
    assert sorted(count_rows_by_folder(spark, path).values()) == [1, 100_000]
    assert rows(basket_table(spark, path).read().selectExpr("size(items)")) == [
        (100_001,)
    ]


def test_skips_rule_mining_when_baskets_are_unchanged(spark, arrive, path):
    settings = JobSettings(pruning=Pruning(min_entities=2))
    for records in (INITIAL_EVENTS, INITIAL_EVENTS, [("u1", "Rare tag", None, 3)]):
        track_quality_rules(
            arrive(records), rule_table(spark, path), settings
        ).awaitTermination()
        assert rule_table(spark, path).version == 1


def test_uptake_counts_plays_that_arrive_before_or_after_their_request(
    spark, tmp_path, arrive, run_with_a_kill, path
):
    rules = rule_table(spark, str(tmp_path / "rules"))
    rule_schema = "antecedent array<string>, consequent array<string>"
    rules.replace(
        spark.createDataFrame([(["kids"], ["art"]), (["kids"], ["vlog"])], rule_schema)
    )
    # The one-week window spans the start of daylight saving time in the session time zone.
    requested_at = datetime(2025, 3, 5, 12)
    week = timedelta(hours=168)
    epsilon = timedelta(microseconds=1)

    def append_requests(*requests):
        columns = "request_id long, hash_watcher_id string, requested_at timestamp_ntz"
        requests_df = spark.createDataFrame(
            requests, f"{columns}, basket array<string>"
        )
        requests_df.write.mode("append").parquet(str(tmp_path / "requests.parquet"))

    def start_query():
        requests = stream_table(spark, str(tmp_path), "requests")
        return uptake.track_uptake(
            requests, plays, rules.path, uptake.outcome_table(spark, path)
        )

    append_requests((1, " u1", requested_at, ["Kids"]), (2, "u2", requested_at, None))
    append_requests((3, "", requested_at, []), (4, "u1", None, []))
    plays = arrive(
        [("u1", "Art", requested_at, 1), ("u3", "Art", requested_at + epsilon, 1)]
    )
    start_query().awaitTermination()
    append_requests(
        (1, " u1", requested_at, ["Kids"]), (5, "u3", requested_at, ["kids", "vlog"])
    )
    arrive(
        [
            ("u1", "Vlog", requested_at + week, 2),
            ("u1", "Art", requested_at + week + epsilon, 2),
        ]
    )
    run_with_a_kill(start_query)

    outcomes_df = uptake.outcome_table(spark, path).read()
    assert rows(outcomes_df.select("request_id", "suggested", "taken")) == [
        (1, ("art", "vlog"), ("vlog",)),
        (2, (), ()),
        (5, ("art",), ("art",)),
    ]
    assert rows(uptake.uptake_report(outcomes_df)) == [(3, 2 / 3, 2 / 3)]
