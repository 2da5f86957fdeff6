"""Track recommendation uptake: which suggested items the requesting entity later plays.

Time is bucketed into periods the length of the horizon, and only the first and last play per
entity, item and period are stored. A suggestion is taken if and only if the last play in its period
follows the request, or the first play in the next period is within the horizon. Each suggestion
therefore joins to at most two rows, even for a shared ID with millions of requests and plays.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinery.functions.item_sets import to_item_set, collect_item_set
from affinery.functions.keys import normalized_id
from affinery.functions.metrics import share
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.operators.recommending import recommend
from affinery.operators.upserts import find_affected_rows
from affinery.plans.preparation import get_valid_events
from affinery.plans.publishing import rule_table
from affinery.settings import JobSettings
from affinery.sources.checkpoints import materialize
from affinery.sources.versioned import VersionedTable
from affinery.streaming.sinks import start_table_sink

UPTAKE_HORIZON = timedelta(hours=168)

SPAN_KEY = ["entity_id", "item", "period"]
REQUEST_COLUMNS = ["request_id", "entity_id", "period", "asked_at", "suggested"]


def outcome_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the versioned table of `suggested` and `taken` items, keyed by request."""
    return VersionedTable(spark, path, ["request_id"])


def track_uptake(
    requests: DataFrame,
    plays: DataFrame,
    rules_path: str,
    table: VersionedTable,
    settings: JobSettings = JobSettings(),
    horizon: timedelta = UPTAKE_HORIZON,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each request's outcome in an `outcome_table`, regardless of which stream lags.

    Suggestions come from the rules published when the request first arrives. A suggestion is taken
    if the entity plays it after the request and no more than `horizon` later. Rows without an
    entity or timestamp are ignored. No watermark is set, so late rows are always counted.
    """
    span_table = VersionedTable(table.spark, f"{table.path}/spans", SPAN_KEY)
    horizon_seconds = horizon // timedelta(seconds=1)

    def upsert_outcomes(batch: DataFrame, tag: str) -> None:
        batch = materialize(batch)
        play_spans = batch.where(F.col("item").isNotNull()).select(
            *SPAN_KEY, "first_at", "last_at"
        )
        if not span_table.has(tag):
            span_table.upsert(play_spans, tag)
        batch_requests = batch.where(F.col("item").isNull()).withColumnRenamed(
            "first_at", "asked_at"
        )
        rules = rule_table(table.spark, rules_path).read()
        affected_requests = materialize(
            _get_affected_requests(batch_requests, play_spans, rules, table)
        )
        table.upsert(
            _with_taken_items(affected_requests, span_table, horizon_seconds), tag
        )

    request_events = requests.select(
        "request_id",
        normalized_id(F.col(settings.entity_col)).alias("entity_id"),
        to_item_set(F.col("basket")).alias("items"),
        _to_epoch_seconds("requested_at").alias("at"),
    )
    played_at = _to_epoch_seconds("played_at").alias("at")
    play_events = get_valid_events(plays, settings).select(
        "entity_id", "item", played_at
    )
    event_spans = (
        request_events.unionByName(play_events, allowMissingColumns=True)
        .where((F.col("entity_id") != "") & F.col("at").isNotNull())
        .withColumn("period", F.floor(F.floor("at").cast("long") / horizon_seconds))
        .groupBy("request_id", "items", *SPAN_KEY)
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
    )
    return start_table_sink(event_spans, table, upsert_outcomes, interval)


def uptake_report(outcomes: DataFrame) -> DataFrame:
    """Return one row with `n_requests` and the shares with any item suggested and any taken."""
    return outcomes.agg(
        F.count("*").alias("n_requests"),
        share(F.count_if(F.size("suggested") > 0), F.count("*")).alias(
            "suggested_share"
        ),
        share(F.count_if(F.size("taken") > 0), F.count("*")).alias("taken_share"),
    )


def _get_affected_requests(
    requests: DataFrame, play_spans: DataFrame, rules: DataFrame, table: VersionedTable
) -> DataFrame:
    """Return new requests with their suggestions, plus stored ones that `play_spans` may affect."""

    def add_suggestions(df: DataFrame) -> DataFrame:
        recommendations = recommend(df, rules).withColumnRenamed(
            "prediction", "suggested"
        )
        return recommendations.select(REQUEST_COLUMNS)

    if not table.exists():
        return add_suggestions(requests)
    new_requests = materialize(
        shuffle_join(
            requests, find_affected_rows(table, requests), ["request_id"], "left_anti"
        )
    )
    affected_keys = play_spans.select("entity_id", _explode_periods(-1)).distinct()
    open_requests = (
        table.read()
        .where(F.size("taken") < F.size("suggested"))
        .select(REQUEST_COLUMNS)
    )
    return add_suggestions(new_requests).unionByName(
        LookupTable(affected_keys).join_to(
            open_requests, affected_keys.columns, "left_semi"
        )
    )


def _with_taken_items(
    requests: DataFrame, span_table: VersionedTable, horizon_seconds: int
) -> DataFrame:
    suggestions = requests.withColumn("item", F.explode("suggested")).select(
        "request_id", "asked_at", "entity_id", "item", _explode_periods(1)
    )
    requested_at = F.col("asked_at")
    taken_items = (
        LookupTable(find_affected_rows(span_table, suggestions))
        .join_to(suggestions, SPAN_KEY)
        .where(
            (F.col("last_at") > requested_at)
            & (F.col("first_at") <= requested_at + horizon_seconds)
        )
        .groupBy("request_id")
        .agg(collect_item_set("item").alias("taken"))
    )
    outcomes = shuffle_join(requests, taken_items, ["request_id"], "left")
    return outcomes.withColumn("taken", F.coalesce("taken", F.array()))


def _explode_periods(offset: int) -> Column:
    return F.explode(F.array("period", F.col("period") + offset)).alias("period")


def _to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a timestamp to exact epoch seconds in wall-clock time, ignoring daylight saving."""
    elapsed = F.col(timestamp_col).cast("timestamp_ntz") - F.lit("1970-01-01").cast(
        "timestamp_ntz"
    )
    return elapsed.cast("decimal(18, 6)")
