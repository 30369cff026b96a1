"""Tables bucketed by customer return the same rows without shuffling on the customer key."""

import pytest

from resow import DEFAULTS
from resow.cli import main
from resow.operators.datasets import build_histories_by_shard
from resow.plans.catalog import QUERIES
from resow.sources.tables import Tables
from tests.compare import explain_plan
from tests.odd import HOT_FARM


@pytest.fixture(scope="module")
def bucketed(spark, odd_dir, tmp_path_factory) -> Tables:
    output_dir = str(tmp_path_factory.mktemp("bucketed") / "the tables")
    assert main(["bucket", "5", "--tables", odd_dir, "--to", output_dir]) == 0
    return Tables(spark, output_dir)


def test_histories_and_flags_are_built_and_joined_without_an_exchange(
    bucketed, without_broadcasts
):
    bucketed_shard, _ = bucketed.shares
    plan = explain_plan(
        build_histories_by_shard([bucketed_shard], DEFAULTS.judged_seasons, DEFAULTS)
    )
    assert (
        "Join" in plan and plan.count("Bucketed: true") == 2 and "Exchange" not in plan
    )


def test_all_hot_key_rows_are_excluded_from_buckets(bucketed):
    bucketed_keys, hot_keys = (
        {row[0] for row in [*orders.collect(), *contacts.collect()]}
        for orders, contacts in bucketed.shares
    )
    assert HOT_FARM in hot_keys and len(hot_keys) < 5 and not hot_keys & bucketed_keys
    assert len(bucketed.shares[0].orders.inputFiles()) == 5


def test_bucketing_refuses_to_overwrite_and_leaves_catalog_empty(
    spark, bucketed, odd_dir
):
    assert main(["bucket", "5", "--tables", odd_dir, "--to", bucketed.folder.path]) == 1
    assert bucketed.orders.count() == Tables(spark, odd_dir).orders.count()
    assert spark.catalog.listTables() == [] and Tables(spark, odd_dir).shares is None
