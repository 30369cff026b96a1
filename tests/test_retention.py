"""Example-based and property-based tests for customer status and derived retention metrics."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from resow import Settings
from resow.plans.retention import queries
from tests.compare import assert_same_rows, rows_by_key, column_by_key
from tests.rows import order, orders_from_quantities

# Each customer's quantity in the seasons 2013 to 2019.
ORDER_HISTORIES = {
    "NE1": [10, 10, 10, 10, 10, 10, 10],
    "NE2": [5, 0, 5, 0, 5, 0, 5],
    "NE3": [0, 0, 0, 0, 0, 0, 8],
    "NE4": [0, 0, 4, 6, 0, 12, 0],
    "NE5": [0, 0, 0, 20, 30, 15, 45],
}
HISTORY_STRATEGY = st.lists(
    st.sampled_from([0, 0, -2, 1, 4.5, 30]), min_size=7, max_size=7
)
ORDER_HISTORIES_STRATEGY = st.dictionaries(
    st.text("NE1 ", max_size=3), HISTORY_STRATEGY, min_size=3, max_size=20
)


@pytest.fixture(scope="module")
def books(tables) -> str:
    return tables(order_lines=orders_from_quantities(ORDER_HISTORIES))


def test_customer_status_transitions_across_purchase_gap(spark, books):
    status_df = queries.customer_status(spark, books).filter("customer_id = 'NE4'")
    assert column_by_key(status_df, "status", "season") == {
        2015: "new",
        2016: "retained",
        2017: "churn",
        2018: "regained",
        2019: "churn",
    }


def test_customer_status_ignores_non_qualifying_order_lines(spark, tables, books):
    non_qualifying_lines = [
        order("NE4", 2019, qty=0),
        order("NE4", 2018, qty=-12),
        order("NE4", 2019, qty=None),
        order("NE4", 2019, product_group="corn"),
        order("NE4", 2019, product_group=None),
        order("NE3", 2012),
        order("NE3", 2020),
        order("NE3", None),
        order(None, 2019),
    ]
    noisy_dir = tables(
        order_lines=non_qualifying_lines + orders_from_quantities(ORDER_HISTORIES)[::-1]
    )
    assert_same_rows(
        queries.customer_status(spark, noisy_dir), queries.customer_status(spark, books)
    )


def test_company_kpis(spark, books):
    kpis_by_season = rows_by_key(queries.company_kpis(spark, books), "season")
    assert set(kpis_by_season[2013].values()) == {2013, None}
    expected = {
        "retained_count": 2,
        "retained_qty": 55,
        "retained_qty_growth": 1.2,
        "churn_qty": 12,
        "new_count_growth": None,
        "churn_vs_retained": 0.5,
        "churn_vs_others": 0.25,
    }
    assert {name: kpis_by_season[2019][name] for name in expected} == pytest.approx(
        expected
    )


def test_customer_status_respects_custom_season_range_and_product_group(spark, tables):
    lines = [order("NE1", season, product_group="Rye") for season in (2000, 2002, 2004)]
    settings = Settings(first_season=2001, run_season=2003, focus_group="Rye")
    status_df = queries.customer_status(spark, tables(order_lines=lines), settings)
    assert column_by_key(status_df, "status", "season") == {2002: "new", 2003: "churn"}


@given(ORDER_HISTORIES_STRATEGY)
def test_status_totals_reconcile_with_buyer_counts_and_volume(
    spark, tables, quantities
):
    data_dir = tables(order_lines=orders_from_quantities(quantities))
    purchased_qty = np.array(list(quantities.values())).clip(min=0)
    buyer_counts = dict(enumerate((purchased_qty > 0).sum(axis=0), start=2013))
    for row in (
        queries.company_kpis(spark, data_dir)
        .fillna(0)
        .filter("season > 2013")
        .collect()
    ):
        assert (
            row.new_count + row.retained_count + row.regained_count
            == buyer_counts[row.season]
        )
        assert row.retained_count + row.churn_count == buyer_counts[row.season - 1]
    for row in queries.volume_bridge(spark, data_dir).collect():
        gained_qty = row.new_qty + row.regained_qty + row.expansion
        assert (
            row.qty == row.previous_qty + gained_qty - row.contraction - row.churn_qty
        )
        assert row.qty == purchased_qty[:, row.season - 2013].sum()


def test_continuous_cohort_retention_excludes_customers_after_first_gap(spark, books):
    cohort_by_season = rows_by_key(
        queries.cohort_retention(spark, books).filter("cohort = 2013"), "season"
    )
    assert [cohort_by_season[season]["active"] for season in range(2013, 2017)] == [
        2,
        1,
        2,
        1,
    ]
    assert [cohort_by_season[season]["unbroken"] for season in range(2013, 2017)] == [
        2,
        1,
        1,
        1,
    ]


def test_projected_customer_base_grows_by_new_customer_count(spark, books):
    totals_df = queries.customer_base_projection(spark, books).groupBy("season").sum()
    totals_by_season = column_by_key(totals_df, "sum(expected_customers)", "season")
    assert totals_by_season == pytest.approx(
        {2019 + horizon: 5 + horizon for horizon in range(1, 11)}
    )


def test_retailer_retention_distinguishes_switching_from_churn(spark, tables):
    lines = [order(f"NE{n}", 2018, qty=n) for n in (1, 2, 4, 8)] + [
        order("NE1", 2019),
        order("NE2", 2019, retailer_id="0100"),
        order("NE4", 2019, retailer_id=None),
    ]
    (row,) = queries.retailer_retention(spark, tables(order_lines=lines)).collect()
    assert tuple(row) == ("100", 2019, 4, 1, 2, 1, 0.25, 14)
