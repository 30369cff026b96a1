"""Tests for key sets too large to broadcast: join results and Bloom filter shuffle reduction."""

import pytest
from resow.plans.catalog import QUERIES
from resow.scaling.key_sets import PAGE_BYTES, BloomFilter, KeySet
from resow.scaling.lookup import BROADCAST_BYTES_CONFIG_KEY
from tests.compare import assert_same_rows, count_shuffled_rows


@pytest.fixture
def only_filters_fit(spark, without_broadcasts) -> None:
    spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, str(2 * PAGE_BYTES))


def make_customer_ids(spark, start: int, end: int):
    return spark.range(start, end).selectExpr("'NE' || id AS customer_id")


@pytest.mark.parametrize(("pages", "passing"), [(100, 0.01), (2, 0.3)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, pages, passing
):
    bloom_filter = BloomFilter.of(
        make_customer_ids(spark, 0, 20_000), pages * PAGE_BYTES
    )
    assert bloom_filter.pages.count() == min(pages, 10)
    assert bloom_filter.possible(make_customer_ids(spark, 0, 20_000)).count() == 20_000
    assert (
        bloom_filter.possible(make_customer_ids(spark, 20_000, 70_000)).count()
        < passing * 50_000
    )


def test_bloom_filter_is_skipped_if_it_would_saturate(spark):
    assert BloomFilter.of(make_customer_ids(spark, 0, 40_000), PAGE_BYTES) is None


def test_unmatched_rows_bypass_the_shuffle(spark, only_filters_fit):
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 <> 1 THEN 'NE' || id % 20000 END"
    )
    df = spark.range(60_000).selectExpr(f"{key_expr} AS customer_id", "id")
    key_set = KeySet.of(make_customer_ids(spark, 0, 2000), "customer_id")
    for filtered_df, how in (
        (key_set.keep(df), "left_semi"),
        (key_set.drop(df), "left_anti"),
    ):
        baseline_df = df.join(key_set.keys.table, "customer_id", how)
        assert_same_rows(filtered_df, baseline_df)
        assert (
            count_shuffled_rows(filtered_df)
            < 7000
            < 50_000
            < count_shuffled_rows(baseline_df)
        )
    with pytest.raises(TypeError):
        key_set.keep(spark.range(1).toDF("customer_id"))
