"""Tests for product lifecycles, top regions and succession."""

import pytest

from resow.operators import succession
from resow.plans.products import queries
from resow.plans.statements import build_statement
from tests.compare import (
    assert_same_rows,
    rows_by_key,
    column_by_key,
    run_reference_sql,
)
from tests.rows import OTHER_TERRITORY, order, orders_from_quantities

PRODUCT_LIFECYCLE = {
    "qty": [0, 100, 0, 65, 100, 120, 90],
    "age": [0, 1, 2, 3, 4, 5, 6],
    "top_season": [None, 2014, 2014, 2014, 2014, 2018, 2018],
    "vs_top": [None, 1, 0, 0.65, 1, 1, 0.75],
    "vs_top_phase": [None, 1, -1, -1, 1, 1, 1],
    "phase": [None, 1, -1, -1, 1, 1, -1],
    "vs_others": [None, 100, None, 100, 100, 100, 100],
}


def test_lifecycle_handles_sales_gap_tied_peak_and_threshold_boundary(spark, tables):
    data_dir = tables(
        order_lines=orders_from_quantities({"NE1": PRODUCT_LIFECYCLE["qty"]})
    )
    rows = queries.product_lifecycle(spark, data_dir).orderBy("season").collect()
    assert {
        measure: [row[measure] for row in rows] for measure in PRODUCT_LIFECYCLE
    } == PRODUCT_LIFECYCLE


def test_product_shares_sum_to_100_per_season(spark, odd_dir):
    totals_df = (
        queries.product_lifecycle(spark, odd_dir).groupBy("season").sum("vs_others")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([100] * 7)


def test_top_region_is_ranked_by_order_line_count_not_quantity(spark, tables):
    lines = [
        order("NE1", 2018, qty=1),
        order("NE2", 2018, qty=900, **OTHER_TERRITORY),
        order("NE2", 2019, **OTHER_TERRITORY),
        order("NE2", 2019, product="Birch", sales_region=None),
    ]
    assert set(
        queries.product_top_region(spark, tables(order_lines=lines)).collect()
    ) == {
        ("Alder", 2018, "North", 1, "South"),
        ("Alder", 2019, "South", 1, "South"),
        ("Birch", 2018, "", 0, ""),
        ("Birch", 2019, "", 0, ""),
    }


def test_succession_resolves_maximum_length_chain(spark, tables):
    lines = [order("NE1", season, product=f"P{season}") for season in range(2013, 2020)]
    succession_df = queries.product_succession(spark, tables(order_lines=lines))
    assert set(column_by_key(succession_df, "final_product", "product").values()) == {
        "P2019"
    }
    assert column_by_key(succession_df, "hops", "launch") == {
        s: 2019 - s for s in range(2013, 2020)
    }


def test_switch_counts_once_per_customer_and_only_if_product_is_dropped(spark, tables):
    baskets_by_customer = {
        "NE1": ["A", "Z", "A", "Z"],
        "NE2": ["A", "B"],
        "NE3": ["A", "AZ"],
        "NE4": ["A", "", "Z"],
    }
    lines = [
        order(customer, season, product=product)
        for customer, baskets in baskets_by_customer.items()
        for season, basket in enumerate(baskets, start=2013)
        for product in basket
    ]
    product_a = rows_by_key(
        queries.product_succession(spark, tables(order_lines=lines)), "product"
    )["A"]
    assert (product_a["successor"], product_a["movers"]) == ("B", 1)


def test_succession_with_small_blocks_matches_reference_sql(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(succession, "PRODUCTS_PER_BLOCK", 2)
    expected = run_reference_sql(build_statement("product_succession"), odd_dir)
    assert_same_rows(queries.product_succession(spark, odd_dir), expected)
