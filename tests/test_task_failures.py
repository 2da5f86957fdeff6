"""Task failures and retries must not affect any count or result."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from affinery import (
    JobSettings,
    Pruning,
    Split,
    Thresholds,
    render_report,
    run_affinity_job,
)
from tests.support import before_storing, make_events_df, random_baskets, rows


def collect_job_results(events_df, settings):
    run = run_affinity_job(events_df, settings)
    return run.audit, rows(run.summary), rows(run.model.rules), rows(run.cases)


@pytest.mark.parametrize("method", ["hash", "random"])
def test_results_are_unchanged_when_every_materialization_task_is_retried(
    spark, method
):
    events_df = make_events_df(spark, random_baskets(8, 400))
    settings = JobSettings(
        pruning=Pruning(min_entities=30),
        split=Split(method=method),
        ladder=(Thresholds(0.02),),
    )
    expected = collect_job_results(events_df, settings)

    n_retried_rows = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        n_retried_rows.add(1)
        return True

    flaky_udf = fail_first_attempt.asNondeterministic()
    with before_storing(spark, lambda df: df.where(flaky_udf())):
        assert collect_job_results(events_df, settings) == expected
    assert n_retried_rows.value > 0


def test_source_is_not_rescanned_when_all_shuffle_output_is_lost(spark):
    events_df = make_events_df(spark, random_baskets(8, 400))
    n_scanned = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_scanned_row(name):
        n_scanned.add(1)
        return name

    def drop_shuffle_outputs(df):
        env = spark._jvm.org.apache.spark.SparkEnv.get()
        env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
        return df

    with before_storing(spark, drop_shuffle_outputs):
        run = run_affinity_job(
            events_df.withColumn("category_name", count_scanned_row("category_name"))
        )
    render_report(run)
    assert run.predictions().count() == run.summary.first().n_test > 0
    assert n_scanned.value == events_df.count()
