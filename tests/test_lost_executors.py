"""Test that multi-step jobs return the same result when executors are lost between steps."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.helpers import assert_matches_sql
from tests.test_plans import QUERIES, STATEMENTS


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    env = java_context.sc().env()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in java_context.getPersistentRDDs().keySet().toArray():
        env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "merge_snapshot_revisions",
        "requested_usage_rankings",
        "stream_fetch_windows",
        "stream_ingest_snapshots",
        "teammate_groups",
    ],
)
def test_query_recovers_from_executor_loss(spark, awkward_data, monkeypatch, name):
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result = QUERIES[name](spark, awkward_data)
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_data, STATEMENTS[name])
