"""The store overwrites each season atomically, and the maintenance jobs are idempotent."""

from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from resow import DEFAULTS
from resow.operators.ledger import customer_ledger
from resow.sources.tables import Tables, create_local_df
from resow.storage.files import Folder
from resow.storage.scratch import (
    SHUFFLE_CLEANUP_SETTING,
    materialize,
    new_scratch_dir,
    scratch_dir,
    staged,
    temporary_tables,
)
from resow.storage.store import NotStoredError, Store
from resow.upkeep import load_totals, update_ledger
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "the store"))


def test_write_overwrites_only_target_season(spark, store):
    for season, num_rows in [(2018, 1), (2019, 2), (2019, 3)]:
        store.write("numbers", season, spark.range(num_rows))
    assert store.seasons("numbers") == [2018, 2019]
    assert [store.read("numbers", season).count() for season in (2018, 2019)] == [1, 3]
    with pytest.raises(NotStoredError):
        store.read("numbers", 2020)


def test_failed_write_preserves_existing_data(spark, store):
    store.write("numbers", 2019, spark.range(3))
    failing_df = spark.range(100, numPartitions=4).selectExpr("1 DIV (99 - id) AS id")
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        store.write("numbers", 2019, failing_df)
    assert store.read("numbers", 2019).count() == 3


def test_write_interrupted_before_commit_is_not_published(spark, store):
    with pytest.raises(KeyboardInterrupt), store.publishing("numbers", 2019) as staging:
        staging.write(spark.range(9))
        raise KeyboardInterrupt
    assert store.seasons("numbers") == []
    store.write("numbers", 2019, spark.range(2))
    assert store.read("numbers", 2019).count() == 2


def test_csv_round_trips_strings_doubles_and_arrays(spark, store):
    texts = [
        "007",
        " padded ",
        "",
        "null",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "\\",
        "#1",
        "Ö🌽",
    ]
    rows = [(text, 0.1 * n + 1e-300, texts[:n], text) for n, text in enumerate(texts)]
    df = create_local_df(
        spark, rows, "first string, qty double, flags array<string>, last string"
    )
    store.write("texts", 2019, df, csv=True)
    assert sorted(store.read("texts", 2019, csv=True).collect()) == sorted(rows)


def test_reloading_season_without_order_lines_clears_its_totals(spark, store, odd_dir):
    orders = Tables(spark, odd_dir).orders
    expected = collect_rows(
        load_totals(store, orders, DEFAULTS, load_no=1).filter("season <> 2019")
    )
    actual = load_totals(
        store, orders.filter("season < 2015"), DEFAULTS, load_no=2, season=2019
    )
    assert_same_rows(actual, expected)


def test_incremental_ledger_updates_match_full_rebuild(spark, store, odd_dir):
    orders = Tables(spark, odd_dir).orders
    update_ledger(store, orders, DEFAULTS.as_of(2015))
    for season in (2016, 2017, 2017, 2018, 2019, 2019):
        ledger = update_ledger(
            store, orders.filter(f"season = {season}"), DEFAULTS.as_of(season)
        )
    assert_same_rows(ledger, customer_ledger(orders, DEFAULTS))


def test_materialized_dataframe_is_not_recomputed(spark):
    uuid_df = materialize(
        spark.range(5).selectExpr("reflect('java.util.UUID', 'randomUUID') AS id")
    )
    assert sorted(uuid_df.collect()) == sorted(uuid_df.select("id").collect())


def test_scratch_dirs_are_under_shared_checkpoint_dir(spark):
    assert scratch_dir(spark) == spark.sparkContext.getCheckpointDir()
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_dir(spark)
    first = new_scratch_dir(spark, "store")
    second = new_scratch_dir(spark, "store")
    assert first != second and first.startswith(scratch_dir(spark))


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    scratch_dir(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_context_exit_deletes_temporary_tables_and_keeps_staged_tables(spark):
    with temporary_tables(spark) as stage:
        temp_df = stage(spark.range(5))
        staged_df = staged(temp_df.filter("id > 2"))
    folders = [
        Folder(spark, df.inputFiles()[0].rpartition("/")[0])
        for df in (temp_df, staged_df)
    ]
    assert [folder.is_folder() for folder in folders] == [False, True]
    assert staged_df.count() == 2 and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"
