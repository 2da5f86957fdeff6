"""Tests for checkpoint directories, materialization metrics and scratch table cleanup."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from affinery.sources import checkpoints
from tests.support import Stopped, explain_plan, list_scratch_tables


def session_without_checkpoint_dir(master, configured_dir):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = configured_dir
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session_without_checkpoint_dir("yarn", "hdfs:///shared/checkpoints")
    checkpoints.ensure_checkpoint_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared/checkpoints"
    )


def test_cluster_requires_shared_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoints.ensure_checkpoint_folder(
            session_without_checkpoint_dir("yarn", None)
        )


def test_local_mode_defaults_to_temp_checkpoint_dir():
    spark = session_without_checkpoint_dir("local[4]", None)
    checkpoints.ensure_checkpoint_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (checkpoints.scratch_path(spark, "rules") for _ in range(2))
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())


@pytest.mark.parametrize("n", [0, 100])
@pytest.mark.parametrize(
    "store", [checkpoints.materialize, checkpoints.materialize_columns]
)
def test_materialize_collects_metrics_and_truncates_lineage(spark, n, store):
    shuffled_df = spark.range(n).distinct()
    materialized_df, metrics = checkpoints.materialize_with_metrics(
        shuffled_df, store, n=F.count("*")
    )
    assert metrics == {"n": n}
    assert materialized_df.count() == n
    assert "Range" not in explain_plan(materialized_df)


def test_materialize_columns_supports_column_pruning(spark):
    materialized_df = checkpoints.materialize_columns(
        spark.range(10).withColumn("item", F.lit("kids"))
    )
    assert "ReadSchema: struct<item:string>" in explain_plan(
        materialized_df.groupBy("item").count()
    )


def test_scratch_scope_cleans_up_and_transfers_kept_tables_to_parent(spark):
    existing_df = checkpoints.materialize_columns(spark.range(3))
    tables_before = list_scratch_tables(spark)
    with checkpoints.scratch_scope(spark):
        with checkpoints.scratch_scope(spark) as inner_scope:
            retained_df = inner_scope.keep(
                checkpoints.materialize(checkpoints.materialize_columns(existing_df))
            )
        assert len(list_scratch_tables(spark) - tables_before) == 1
        assert retained_df.count() == 3
    assert list_scratch_tables(spark) <= tables_before
    assert existing_df.count() == 3


def test_scratch_scope_cleans_up_on_failure(spark):
    tables_before = list_scratch_tables(spark)
    with pytest.raises(Stopped), checkpoints.scratch_scope(spark):
        checkpoints.materialize_columns(spark.range(3))
        raise Stopped
    assert list_scratch_tables(spark) <= tables_before
