"""Tests that skew-handling utilities return exact results and spread hot keys across partitions."""

import random
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow import DEFAULTS
from resow.operators.history import RETAILER, full_history
from resow.scaling import grouping, hot_keys
from resow.scaling.grouping import sorted_aggregate, summarize_by
from resow.scaling.hot_keys import HotKeys
from resow.scaling.lookup import Lookup, broadcast_if_small
from resow.scaling.ordering import with_row_number, with_running_totals
from resow.scaling.quantiles import exact_quantiles
from resow.session import changed_setting
from resow.sources.tables import Tables, create_local_df
from tests.compare import assert_same_rows, explain_plan
from tests.rows import order

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where 50% of rows are duplicates with key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 5000 END AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        key_expr, "id % 2 * (id % 7) AS item"
    )


@pytest.fixture
def many_partitions(spark):
    """Use 32 shuffle partitions and disable AQE so that partition coalescing cannot hide skew."""
    overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {setting: spark.conf.get(setting) for setting in overrides}
    for setting, value in overrides.items():
        spark.conf.set(setting, value)
    yield
    for setting, value in original_conf.items():
        spark.conf.set(setting, value)


def max_partition_rows(df: DataFrame) -> int:
    counts_df = df.select(F.spark_partition_id().alias("part")).groupBy("part").count()
    return counts_df.agg(F.max("count")).first()[0]


def test_detects_hot_keys_only_in_skewed_data(spark, skewed):
    detected = HotKeys.find(skewed, ["key"])
    hot_key_values = {
        key
        for (key,) in skewed.filter(detected.is_hot).select("key").distinct().collect()
    }
    assert {0, None} <= hot_key_values and len(hot_key_values) < 20
    assert not HotKeys.find(spark.range(NUM_ROWS), ["id"])
    assert not HotKeys.find(spark.range(0), ["id"])


def test_isolating_hot_keys_preserves_aggregation_results(skewed):
    def summarize(df: DataFrame) -> DataFrame:
        item_counts_df = df.groupBy("key", "item").count()
        return sorted_aggregate(
            item_counts_df, ["key"], {"items": "count(*)", "most": "max(count)"}
        )

    assert_same_rows(summarize_by(skewed, "key", summarize), summarize(skewed))


def test_hot_key_is_not_shuffled_to_a_single_partition(skewed, many_partitions):
    assert max_partition_rows(skewed.repartition("key")) > NUM_ROWS / 2
    assert (
        max_partition_rows(summarize_by(skewed, "key", lambda df: df)) < NUM_ROWS / 10
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, skewed, without_broadcasts, how):
    lookup_df = spark.range(2500).selectExpr("id AS key", "string(id) AS name")
    joined_df = Lookup.of(lookup_df).join_to(skewed, ["key"], how)
    assert "Broadcast" not in explain_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, skewed, without_broadcasts, many_partitions
):
    lookup_df = spark.range(2500).selectExpr("id AS key", "string(id) AS name")
    assert (
        max_partition_rows(Lookup.of(lookup_df).join_to(skewed, ["key"])) < NUM_ROWS / 6
    )


def test_lookup_size_includes_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS a", "array_repeat(0D, 500) AS b"
    )
    assert Lookup.of(wide_df).size >= 10 * (1000 + 8 * 500)
    assert Lookup.of(wide_df.filter("id < 0")).size == 0


def test_broadcasts_table_only_if_file_size_is_within_threshold(
    spark, odd_dir, without_broadcasts
):
    tables = Tables(spark, odd_dir)

    def explain_join() -> str:
        spellings_df = broadcast_if_small(tables.spellings)
        return explain_plan(
            tables.orders.join(spellings_df, F.expr("state_name = spelling"), "left")
        )

    assert "Broadcast" not in explain_join()
    spark.conf.unset("spark.resow.broadcastBytes")
    assert "BroadcastHashJoin" in explain_join()


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    rows = sorted(
        (rng.choice("aaaabc"), position, rng.randint(-5, 9)) for position in range(3000)
    )
    df = create_local_df(
        spark, rng.sample(rows, len(rows)), "area string, place int, qty bigint"
    )
    totals_df = with_running_totals(df, ["area"], ["place"], {"total": F.col("qty")})
    expected = [
        total
        for area in "abc"
        for total in accumulate(q for a, _, q in rows if a == area)
    ]
    assert [row.total for row in sorted(totals_df.collect())] == expected


def test_row_numbering_spreads_large_group_across_partitions(spark, many_partitions):
    df = spark.range(NUM_ROWS).withColumn("area", F.lit("a"))
    ranked_df = with_row_number(df, "rank", ["area"], [F.desc("id")])
    assert ranked_df.filter(f"rank = {NUM_ROWS} - id").count() == NUM_ROWS
    assert max_partition_rows(ranked_df.filter("rank > 0")) < NUM_ROWS / 5


@given(
    st.lists(st.floats(-1e12, 1e12) | st.integers(0, 5).map(float), min_size=1)
    | st.lists(st.floats(1000, 1000.001), min_size=20)
)
def test_exact_quantiles_match_numpy(spark, values):
    probabilities = [0, 0.25, 0.75, 1]
    df = create_local_df(spark, [(value,) for value in [*values, None]], "qty double")
    expected = np.quantile(values, probabilities)
    assert exact_quantiles(df, "qty", probabilities) == pytest.approx(
        expected, rel=1e-13
    )


def test_exact_quantiles_are_none_for_empty_input(spark):
    assert exact_quantiles(spark.range(0), "id", [0.25, 0.75]) == [None, None]


def test_aggregation_partition_size_stays_bounded_as_input_grows(spark):
    for row_count in (3_000_000, 6_000_000):
        df = spark.range(row_count).selectExpr("id DIV 10 AS key")
        assert max_partition_rows(summarize_by(df, "key", lambda df: df)) < 275_000


@pytest.mark.parametrize(
    "key, most", [("id", 275_000), ("IF(id % 5 = 0, 0, id)", 750_000)]
)
def test_large_join_scales_beyond_configured_shuffle_partitions(
    spark, without_broadcasts, key, most
):
    df = spark.range(3_000_000, numPartitions=12).selectExpr(f"{key} % 50000 AS key")
    lookup_df = spark.range(50_000).selectExpr("id AS key", "string(id) AS name")
    with changed_setting(spark, "spark.sql.shuffle.partitions", "2"):
        joined_df = Lookup.of(lookup_df).join_to(df, ["key"], "inner")
        partition_sizes = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        ).values()
    assert sum(partition_sizes) == 3_000_000 and max(partition_sizes) < most


def test_key_exceeding_task_row_limit_is_hot_regardless_of_share(spark):
    bucket_counts_df = spark.range(1024).selectExpr(
        "int(id)", "IF(id = 7, 600000, 100000)"
    )
    assert HotKeys.from_counts(F.col("bucket"), bucket_counts_df).tasks_needed == {7: 2}


def test_retailer_history_partitions_scale_with_order_line_count(
    spark, tables, monkeypatch
):
    lines = [order(f"NE{n}", 2018, retailer_id=str(n % 300)) for n in range(900)]
    orders_df = Tables(spark, tables(order_lines=lines)).orders
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 30)
    monkeypatch.setattr(hot_keys, "ROWS_PER_TASK", 30)
    history_df = full_history(orders_df, RETAILER, DEFAULTS)
    assert history_df.filter("history[2018].customers = 3").count() == 300
    assert max_partition_rows(history_df) < 30
