"""Tests that multi-step jobs do not depend on executor-local state."""

import pytest

from cohortlens.queries import clustering, segments, statistics
from tests.comparing import assert_same_rows, collect_dicts


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as losing every executor would."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keys()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        statistics.iqr_outliers_by_district,
        clustering.ward_clusters,
        segments.cluster_scores,
    ],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, monkeypatch, awkward_dir, query
):
    expected = collect_dicts(query(spark, awkward_dir))
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpoints = []

    def checkpoint_with_executor_loss(df):
        checkpoints.append(original_checkpoint(df))
        simulate_executor_loss(spark)
        return checkpoints[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_with_executor_loss)
    assert_same_rows(query(spark, awkward_dir), expected)
    assert len(checkpoints) > 1
