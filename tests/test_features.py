"""Tests for customer and retailer features and the datasets built from them."""

from dataclasses import replace

import pytest

from resow import DEFAULTS, Settings
from resow.operators.packing import get_measure_names, unpack_measures
from resow.plans.features import queries
from tests.compare import assert_same_rows, rows_by_key, column_by_key
from tests.odd import make_edge_case_tables
from tests.rows import OTHER_TERRITORY, contact, order, orders_from_quantities

ORDER_HISTORIES = {
    "NE1": [10, 10, 10, 10, 10, 10, 10],
    "NE4": [0, 0, 4, 6, 0, 12, 0],
    "NE5": [0, 0, 0, 20, 30, 15, 45],
}
# One customer-season with two values per dimension, where the value that sorts last
# is not the one with the highest volume.
MIXED_SEASON_ORDERS = [
    order("NE6", 2018, 45, retailer_id="10", order_date="1.9.2017"),
    order("NE6", 2018, 45, retailer_id="10", order_date="11.09.2017"),
    order(
        "NE6",
        2018,
        10,
        retailer_id="9",
        order_date="1.10.2017",
        product="Zinnia",
        **OTHER_TERRITORY,
    ),
    order(
        "NE6",
        2018,
        1,
        retailer_id=None,
        order_date="soon",
        product=None,
        sales_region=None,
    ),
    order("NE6", 2016, 7, retailer_id="9", product_group="Rye"),
]
CONTACTS = [
    contact("NE1", "31.08.2018", phone="Call"),
    contact("NE1", "01.09.2018", visit="Farm Visit; Farm Visit", mail="Call"),
]


@pytest.fixture(scope="module")
def books(tables) -> str:
    return tables(
        order_lines=orders_from_quantities(ORDER_HISTORIES) + MIXED_SEASON_ORDERS,
        crm_contacts=CONTACTS,
    )


@pytest.fixture(scope="module")
def latest(spark, books) -> dict:
    return collect_2019_features(spark, books, DEFAULTS)


def collect_2019_features(spark, data_dir: str, settings: Settings) -> dict:
    training_df = unpack_measures(queries.training_dataset(spark, data_dir, settings))
    return rows_by_key(training_df.filter("season = 2019"), "customer_id")


def values(row: dict, *columns: str) -> list:
    return [row[column] for column in columns]


@pytest.mark.parametrize(
    ("feature", "expected"),
    {
        "is_active": [1, 0, 1],
        "active_seasons": [6, 3, 3],
        "total_qty": [60, 22, 65],
        "max_qty": [10, 12, 30],
        "qty_diff_lag1": [10, 12, 15],
        "qty_diff_lag2": [0, -12, 15],
        "peak_share_lag1": [1, 1, 0.5],
        "qty_ratio": [1, 1, 0.5],
        "longest_streak": [6, 2, 3],
        "presence_streak": [4, 0, 2],
        "arrival_count": [0, 1, 1],
        "ret_customers_lag1": [3, 3, 3],
        "product_age": [6, 6, 6],
        "kpi_regained_qty": [12, 12, 12],
    }.items(),
)
def test_features_match_hand_calculated_values(latest, feature, expected):
    assert [latest[customer_id][feature] for customer_id in ORDER_HISTORIES] == expected


def test_favourites_and_territory_default_to_last_value_in_sort_order(latest):
    row = latest["NE6"]
    assert values(row, "fav_product", "fav_retailer", "fav_month") == [
        "Zinnia",
        "9",
        10,
    ]
    assert values(row, "fav_product_qty", "fav_retailer_qty", "fav_month_qty") == [
        90,
        90,
        90,
    ]
    assert values(row, "main_region", "products_lag1", "lines_lag1") == ["South", 2, 4]
    assert values(row, "mean_days", "max_days") == pytest.approx([40 / 3, 30])
    assert values(row, "other_volume", "ret_other_volume") == [0, 1]


def test_activity_flags_use_same_season_contacts(latest):
    assert latest["NE1"]["flags"] == ["mail_Call", "visit_Farm_Visit"]
    assert latest["NE4"]["flags"] == []


def test_settings_enable_alternative_feature_definitions(spark, books):
    settings = Settings(
        favourites_by_volume=True,
        territory_by_frequency=True,
        whole_other_volume=True,
        recent_streaks=True,
        activity_lag=1,
    )
    rows = collect_2019_features(spark, books, settings)
    assert values(rows["NE6"], "fav_product", "fav_retailer", "fav_month") == [
        "Alder",
        "10",
        9,
    ]
    assert values(rows["NE6"], "main_region", "other_volume") == ["North", 7]
    assert values(rows["NE4"], "current_streak", "lapse_count") == [1, 1]
    assert rows["NE1"]["flags"] == ["phone_Call"]


def test_lagged_qty_is_zero_when_inactive_and_null_before_first_season(spark, books):
    row = rows_by_key(
        queries.customer_lag_panel(spark, books), "customer_id", "season"
    )["NE4", 2016]
    assert [row[f"qty_lag{k}"] for k in range(1, 7)] == [4, 0, 0, None, None, None]
    assert [row[f"active_lag{k}"] for k in range(1, 7)] == [1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize(
    ("inclusive", "tiers"), [(False, [0, None, 1, None, 3]), (True, [0, 1, 1, 1, 3])]
)
def test_size_tiers_at_quartile_boundaries(spark, tables, inclusive, tiers):
    data_dir = tables(
        order_lines=[order(f"NE{qty}", 2012 + qty, qty) for qty in range(1, 6)]
    )
    tiers_df = queries.size_tiers(spark, data_dir, Settings(inclusive_tiers=inclusive))
    assert column_by_key(tiers_df, "size_tier", "previous_qty") == dict(
        enumerate(tiers, start=1)
    )


def test_features_do_not_leak_target_season_orders(spark, tables, odd_dir):
    edge_case_tables = make_edge_case_tables()
    prior_orders = [
        line for line in edge_case_tables["order_lines"] if (line["season"] or 0) < 2017
    ]
    truncated_dir = tables(
        order_lines=prior_orders, crm_contacts=edge_case_tables["crm_contacts"]
    )
    # Exclude size tiers because their quartiles are computed across all seasons.
    full_df, truncated_df = (
        queries.training_dataset(spark, data_dir)
        .filter("season = 2017")
        .drop("is_active", "size_tier")
        for data_dir in (odd_dir, truncated_dir)
    )
    assert not truncated_df.isEmpty()
    assert_same_rows(truncated_df, full_df)


def test_scoring_schema_matches_training_schema(spark, books):
    training_df = queries.training_dataset(spark, books)
    scoring_df = queries.scoring_dataset(spark, books)
    names = get_measure_names(training_df)
    assert len(names) == 174 and names == sorted(names) == get_measure_names(scoring_df)
    assert scoring_df.dtypes == training_df.drop("is_active").dtypes
    assert column_by_key(unpack_measures(scoring_df), "qty_lag1", "customer_id") == {
        "NE1": 10,
        "NE5": 45,
    }


@pytest.mark.parametrize(("full_context", "churned"), [(False, 0), (True, 2)])
def test_scoring_counts_churned_customers_only_in_full_context(
    spark, books, full_context, churned
):
    scoring_df = queries.scoring_dataset(
        spark, books, Settings(score_in_full_context=full_context)
    )
    assert unpack_measures(scoring_df).first().kpi_churn_count == churned


@pytest.mark.parametrize(("lags", "total_qty"), [(2, 45), (9, 65)])
def test_lag_count_is_configurable(spark, books, lags, total_qty):
    row = collect_2019_features(spark, books, replace(DEFAULTS, lags=lags))["NE5"]
    assert f"qty_lag{lags}" in row and f"qty_lag{lags + 1}" not in row
    assert row["total_qty"] == total_qty


def test_single_season_history_yields_scoring_rows_but_no_training_rows(spark, books):
    settings = Settings(first_season=2019)
    assert queries.training_dataset(spark, books, settings).isEmpty()
    assert queries.scoring_dataset(spark, books, settings).count() == 2
