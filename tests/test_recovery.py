"""Tests for recovery from executor loss and from failures in concurrent steps."""

import time

import pytest

from resow.plans.catalog import QUERIES
from resow.session import run_concurrently
from tests.compare import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when a worker node is lost."""
    spark_context = spark.sparkContext._jsc.sc()
    block_manager = spark_context.env().blockManager()
    spark_context.env().mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("name", ["contact_order_sequence", "scoring_dataset"])
def test_ranks_and_salted_joins_are_deterministic_after_executor_loss(
    spark, odd_dir, without_broadcasts, name
):
    result_df = QUERIES[name](spark, odd_dir)
    expected = [row.asDict() for row in result_df.collect()]
    simulate_executor_loss(spark)
    assert_same_rows([row.asDict() for row in result_df.collect()], expected)


def test_failed_step_cancels_concurrent_steps(spark):
    def long_running_step() -> None:
        spark.range(10**15, numPartitions=1).selectExpr("max(xxhash64(id))").collect()

    def failing_step() -> None:
        time.sleep(1)
        raise OSError("disk full")

    with pytest.raises(OSError):
        run_concurrently(
            spark, lambda: run_concurrently(spark, long_running_step), failing_step
        )
    assert run_concurrently(spark, spark.range(1).count, spark.range(2).count) == [1, 2]
