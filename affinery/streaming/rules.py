"""Publish association rules from an event stream and serve recommendations to a request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from affinery.operators.recommending import rank_suggestions, request_baskets
from affinery.operators.rules import association_rules, filter_quality_rules
from affinery.plans.publishing import rule_table
from affinery.plans.running_baskets import IncrementalBaskets
from affinery.settings import JobSettings
from affinery.sources.checkpoints import (
    materialize,
    materialize_with_metrics,
    materialize_columns,
)
from affinery.sources.versioned import VersionedTable
from affinery.streaming.baskets import deduplicate_pair_stream
from affinery.streaming.sinks import start_table_sink
from affinery.streaming.state import deduplicate_stream

# The request columns needed to compute a recommendation.
REQUEST_SCHEMA = "request_id bigint, basket array<string>"


def track_quality_rules(
    events: DataFrame,
    table: VersionedTable,
    settings: JobSettings = JobSettings(),
    interval: str | None = None,
) -> StreamingQuery:
    """After each micro-batch, overwrite `table` with quality rules mined from all events so far.

    Each micro-batch updates `IncrementalBaskets` for the affected entities. New rows can shift any
    pruning threshold, so the distinct weighted baskets are then pruned and mined from scratch:
    rules that no longer qualify are dropped, and dropped rules can qualify again. Mining is skipped
    if no basket changed. Leave the batch size unlimited so that a backlog is mined only once.
    """
    baskets = IncrementalBaskets(table.spark, table.path, settings.pruning)

    def publish_rules(batch: DataFrame, tag: str) -> None:
        pairs, metrics = materialize_with_metrics(
            batch, materialize_columns, n_pairs=F.count("*")
        )
        if (metrics["n_pairs"] or not table.exists()) and baskets.add(pairs, tag):
            rules = association_rules(baskets.pruned(), settings.thresholds)
            table.replace(filter_quality_rules(rules, settings.quality), tag)

    return start_table_sink(
        deduplicate_pair_stream(events, settings), table, publish_rules, interval
    )


def serve_recommendations(
    requests: DataFrame,
    rules_path: str,
    table: VersionedTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one `(request_id, suggestion, confidence)` per request, ignoring even late retries.

    A retry has the same request ID and basket. Each micro-batch uses the latest rules published at
    `rules_path`. The highest-confidence suggestion is written, or null if no rule applies.
    """

    def append_recommendations(batch: DataFrame, tag: str) -> None:
        rules = rule_table(table.spark, rules_path).read()
        top_suggestions = rank_suggestions(
            materialize(request_baskets(batch)), rules, 1, keep_unserved=True
        )
        recommendations = top_suggestions.select(
            "request_id", F.col("item").alias("suggestion"), "confidence"
        )
        table.append(recommendations, tag)

    new_requests = deduplicate_stream(requests.select("request_id", "basket"))
    return start_table_sink(new_requests, table, append_recommendations, interval)
