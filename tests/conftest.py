import os
from collections.abc import Callable, Iterator
from itertools import count

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from resow.scaling import hot_keys
from resow.session import start_session
from tests.odd import make_edge_case_tables
from tests.rows import write_tables

# Each Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark", max_examples=10, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = start_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory and returns its path."""
    root = tmp_path_factory.mktemp("tables")
    dir_ids = count()
    return lambda **rows_by_table: write_tables(
        root / str(next(dir_ids)), **rows_by_table
    )


@pytest.fixture
def without_broadcasts(spark, monkeypatch) -> Iterator[None]:
    """Force large-data query plans by disabling broadcast joins and salting every hot key."""
    monkeypatch.setattr(hot_keys, "HARMLESS_ROWS", 1)
    threshold_keys = (
        "spark.resow.broadcastBytes",
        "spark.sql.autoBroadcastJoinThreshold",
    )
    for key in threshold_keys:
        spark.conf.set(key, "-1")
    yield
    for key in threshold_keys:
        spark.conf.unset(key)
