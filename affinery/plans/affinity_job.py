"""End-to-end job: clean an event log, build baskets, split, mine, rank, evaluate and summarise."""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.operators.cleaning import (
    fill_missing_attributes,
    filter_valid_rows,
    normalize_keys,
)
from affinery.operators.evaluation import evaluate_rules
from affinery.operators.recommending import recommend
from affinery.operators.rules import filter_quality_rules
from affinery.operators.splitting import leave_one_out, split_baskets
from affinery.plans.mining import RuleModel, mine_with_fallback
from affinery.plans.preparation import (
    PreparedBaskets,
    prepare_baskets,
    materialize_and_audit_pairs,
)
from affinery.settings import JobSettings
from affinery.sources.checkpoints import materialize
from affinery.sources.watch_csv import read_watch_csv


@dataclass(frozen=True)
class AffinityRun:
    """The outputs of one job run. Use `plans.reporting` to format or save them."""

    settings: JobSettings
    events: DataFrame
    audit: dict[str, int]
    valid_events: DataFrame
    prepared: PreparedBaskets
    attempts: list[RuleModel]
    quality_rules: DataFrame
    cases: DataFrame
    summary: DataFrame
    seconds: float

    @property
    def model(self) -> RuleModel:
        """The itemsets and rules of the final mining attempt."""
        return self.attempts[-1]

    def predictions(self) -> DataFrame:
        """Return each test case with the recommendations used to evaluate it."""
        return recommend(self.cases, self.model.rules)


def run_csv_job(
    spark: SparkSession,
    path: str,
    settings: JobSettings = JobSettings(),
    infer_types: bool = False,
) -> AffinityRun:
    """Run the job on a CSV file with a header row, or a directory of such files."""
    events = read_watch_csv(
        spark, path, [settings.entity_col, settings.item_col], infer_types
    )
    return run_affinity_job(events, settings)


def run_affinity_job(
    events: DataFrame, settings: JobSettings = JobSettings()
) -> AffinityRun:
    """Run the job on any event table, scanning it once.

    Evaluation uses all mined rules; the quality filter only affects which rules are reported.
    """
    start_time = time.perf_counter()
    normalized = fill_missing_attributes(
        normalize_keys(events, settings.entity_col, settings.item_col)
    )
    pairs, audit = materialize_and_audit_pairs(normalized, settings.validation)
    prepared = prepare_baskets(pairs, settings.pruning)
    train_baskets, test_baskets = split_baskets(prepared.baskets, settings.split)
    attempts = mine_with_fallback(train_baskets, settings.ladder)
    quality_rules = filter_quality_rules(attempts[-1].rules, settings.quality)
    test_cases = leave_one_out(test_baskets)
    summary = materialize(
        build_run_summary(prepared, attempts[-1], quality_rules, test_cases)
    )
    return AffinityRun(
        settings=settings,
        events=events,
        audit=audit,
        valid_events=filter_valid_rows(normalized, settings.validation),
        prepared=prepared,
        attempts=attempts,
        quality_rules=quality_rules,
        cases=test_cases,
        summary=summary,
        seconds=time.perf_counter() - start_time,
    )


def build_run_summary(
    prepared: PreparedBaskets,
    model: RuleModel,
    quality_rules: DataFrame,
    test_cases: DataFrame,
) -> DataFrame:
    """Return one row of basket, itemset and rule counts, evaluation scores and final thresholds."""
    scores = evaluate_rules(test_cases, model.rules)
    return scores.withColumn(
        "baskets", prepared.stats().select(F.struct("*")).scalar()
    ).select(
        F.col("baskets.n_built").alias("n_baskets_built"),
        F.col("baskets.n_kept").alias("n_baskets"),
        "baskets.mean_size",
        (F.col("baskets.n_kept") - F.col("n_test")).alias("n_train"),
        "n_test",
        F.lit(model.n_itemsets).cast("long").alias("n_itemsets"),
        F.lit(model.n_rules).cast("long").alias("n_rules"),
        quality_rules.agg(F.count("*")).scalar().alias("n_quality_rules"),
        "coverage",
        "hit_rate",
        F.lit(float(model.thresholds.min_support)).alias("min_support"),
        F.lit(float(model.thresholds.min_confidence)).alias("min_confidence"),
    )
