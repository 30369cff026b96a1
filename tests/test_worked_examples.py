"""Query results on a small order dataset match hand-computed expected values."""

import pytest

from resow import Settings
from resow.operators.packing import unpack_measures
from resow.plans.catalog import QUERIES
from resow.sources.schemas import ORDERS
from tests.compare import rows_by_key
from tests.rows import (
    OTHER_TERRITORY,
    contact,
    export_line,
    numbered_lines,
    order,
    upload,
)

EXAMPLE_SETTINGS = Settings(first_season=2016)
OTHER_ORDER_FIELDS = OTHER_TERRITORY | {
    "retailer_id": "20",
    "outlet_id": "20-1",
    "product": "Birch",
}
#        2016       2017                  2018      2019
# NE1    Alder 10   Alder 2+2, Birch 6    Birch 8
# NE2    Alder 10                                   Alder 1
# NE3               Alder 2
ORDER_LINES = [
    order("NE1", 2016, 10),
    order("NE1", 2017, 2),
    order("NE1", 2017, 2),
    order("NE1", 2017, 6, **OTHER_ORDER_FIELDS),
    order("NE1", 2018, 8, **OTHER_ORDER_FIELDS, order_date="3.10.2017"),
    order("NE2", 2016, 10, order_date="1.2.2016"),
    order("NE2", 2019, 1),
    order("NE3", 2017, 2, outlet_id="100-2"),
    order("NE3", 2018, -2),
    order("NE3", 2018, 5, product_group="Rapeseed"),
]
CONTACTS = [
    contact("NE1", "1.3.2017", visit="Farm Visit", **OTHER_TERRITORY),
    contact("NE2", "1.3.2017", visit="Farm Visit"),
    contact("NE3", "1.3.2017", visit="Farm Visit", phone="Farm Visit"),
    contact("NE3", "2.3.2017", visit="Farm Visit"),
    contact("NE4", "1.3.2017", visit="Farm Visit; Guided Planting"),
    contact("NE4", "2.3.2017", visit="Farm Visit", sales_area="N2"),
    contact("NE4", "3.3.2017", visit="Farm Visit", state_name="Lowland"),
]


@pytest.fixture(scope="module")
def answer(spark, tables):
    data_dir = tables(
        order_lines=ORDER_LINES,
        crm_contacts=CONTACTS,
        uploads=[upload(1, input_year="2018")],
        upload_lines=numbered_lines(
            {1: [export_line(x, ORDERS.fields).encode() for x in ORDER_LINES]}
        ),
    )
    return lambda name: QUERIES[name](spark, data_dir, EXAMPLE_SETTINGS)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_territory_activity_counts_distinct_farms_per_contact_territory(answer):
    visits = (
        answer("territory_activity")
        .filter("token = 'Farm_Visit'")
        .drop("season", "token")
    )
    assert rows(visits) == [
        ("area", "*", "N1", 5, 3),
        ("area", "*", "N2", 1, 1),
        ("area", "*", "S1", 1, 1),
        ("region", "North", "*", 6, 3),
        ("region", "South", "*", 1, 1),
        ("region_area", "North", "N1", 5, 3),
        ("region_area", "North", "N2", 1, 1),
        ("region_area", "South", "S1", 1, 1),
    ]


def test_campaign_reach_counts_fact_rows_excluding_churned_customers(answer):
    assert rows(
        answer("campaign_reach").filter("reached > 0 AND sales_region = 'North'")
    ) == [
        ("region", "North", "*", 2017, "Farm_Visit", 4),
        ("region", "North", "*", 2017, "Guided_Planting", 1),
        ("region_area", "North", "N1", 2017, "Farm_Visit", 3),
        ("region_area", "North", "N1", 2017, "Guided_Planting", 1),
        ("region_area", "North", "N2", 2017, "Farm_Visit", 1),
    ]


def test_retention_lift_compares_reached_and_unreached_customers(answer):
    lift = (
        answer("campaign_retention_lift")
        .filter("campaign = 'Farm_Visit'")
        .drop("campaign")
    )
    assert rows(lift) == [
        (2017, 2, 1, 0, 0, None),
        (2018, 0, 0, 2, 1, None),
        (2019, 0, 0, 1, 0, None),
    ]


def test_retention_lift_is_ratio_of_retention_rates(spark, tables):
    lines = [order(f"NE{n}", 2018) for n in range(4)] + [
        order("NE0", 2019),
        order("NE1", 2019),
    ]
    mail_contact = contact("NE0", "1.9.2018", mail="Farm Visit")
    data_dir = tables(order_lines=lines, crm_contacts=[mail_contact])
    lift = QUERIES["campaign_retention_lift"](spark, data_dir).filter(
        "lift IS NOT NULL"
    )
    assert rows(lift) == [(2019, "Farm_Visit", 1, 1, 3, 1, 3.0)]


def test_prospects_are_contacted_farms_without_prior_purchases(answer):
    assert rows(answer("prospect_conversion")) == [
        (2017, "Farm_Visit", 2, 1, 0, 2.0, 0.5),
        (2017, "Guided_Planting", 1, 0, 0, 0.0, 0.0),
    ]


def test_status_transitions_track_customers_after_churn(answer):
    assert rows(answer("status_transitions")) == [
        (2018, "churn", "lapsed", 1, 1.0),
        (2018, "new", "churn", 1, 1.0),
        (2018, "retained", "retained", 1, 1.0),
        (2019, "churn", "lapsed", 1, 1.0),
        (2019, "lapsed", "regained", 1, 1.0),
        (2019, "retained", "churn", 1, 1.0),
    ]


def test_churn_is_grouped_by_main_product_phase(answer):
    assert rows(answer("churn_by_product_phase")) == [
        (2017, 1, 1, 1, 2, 1, 0.5),
        (2018, 1, 1, 1, 1, 0, 0.0),
        (2018, 2, -1, -1, 1, 1, 1.0),
        (2019, 2, 1, 1, 1, 1, 1.0),
    ]


def test_uploaded_status_counts_end_at_run_season(answer):
    assert rows(answer("uploaded_status_counts")) == [
        (2018, 2017, "churn", 1, 10.0),
        (2018, 2017, "new", 1, 2.0),
        (2018, 2017, "retained", 1, 10.0),
        (2018, 2018, "churn", 1, 2.0),
        (2018, 2018, "retained", 1, 8.0),
    ]


def test_retailer_features_after_inactive_season(answer):
    row = rows_by_key(
        unpack_measures(answer("retailer_features")), "retailer_id", "season"
    )["100", 2019]
    expected = {
        "main_region": None,
        "qty_lag1": 0,
        "qty_lag2": 6,
        "qty_lag3": 20,
        "qty_lag4": None,
        "lines_lag2": 3,
        "customers_lag2": 2,
        "products_lag2": 1,
        "total_qty": 26,
        "avg_customers": 4 / 3,
        "longest_streak": 2,
        "presence_streak": 1,
        "other_volume": 1,
    }
    assert {name: row[name] for name in expected} == expected


def test_category_codes_follow_lexicographic_order(answer):
    assert rows(
        answer("category_codes").filter("feature IN ('fav_month', 'fav_retailer')")
    ) == [
        ("fav_month", "1", 0, 3),
        ("fav_month", "10", 1, 1),
        ("fav_month", "2", 2, 1),
        ("fav_retailer", "100", 0, 3),
        ("fav_retailer", "20", 1, 2),
    ]


def test_model_matrix_has_category_codes_and_scaled_measures(answer):
    columns = [
        "customer_id",
        "season",
        "split",
        "is_active",
        "fav_month",
        "flags",
        "qty_lag1",
    ]
    assert rows(
        unpack_measures(answer("model_matrix")).select(*columns, "active_lag1")
    ) == [
        ("NE1", 2017, "train", 1, 0, ["visit_Farm_Visit"], 1.0, 0.0),
        ("NE1", 2018, "train", 1, 0, [], 1.0, 0.0),
        ("NE1", 2019, "holdout", 0, 1, [], 0.75, 0.0),
        ("NE2", 2017, "train", 0, 2, ["visit_Farm_Visit"], 1.0, 0.0),
        ("NE3", 2018, "train", 0, 0, [], 0.0, 0.0),
    ]


def test_item_lists_use_previous_season(answer):
    assert rows(answer("customer_item_lists").filter("season = 2018")) == [
        ("NE1", 2018, "product", ["Alder", "Birch"], [2, 1], [4.0, 6.0]),
        ("NE1", 2018, "retailer", ["100", "20"], [2, 1], [4.0, 6.0]),
        ("NE3", 2018, "product", ["Alder"], [1], [2.0]),
        ("NE3", 2018, "retailer", ["100"], [1], [2.0]),
    ]


def test_product_reach_includes_seasons_without_sales(answer):
    assert rows(answer("product_reach").filter("product = 'Alder'")) == [
        ("Alder", 2016, 2, 1, 1),
        ("Alder", 2017, 2, 1, 2),
        ("Alder", 2018, 0, 0, 0),
        ("Alder", 2019, 1, 1, 1),
    ]


def test_top_region_breaks_ties_alphabetically(answer):
    assert rows(answer("season_top_region")) == [
        (2016, "North", 1, 1),
        (2017, "North", 1, 2),
        (2018, "South", 1, 1),
        (2019, "North", 1, 1),
    ]


def test_legacy_feature_audit_detects_cross_season_leakage(answer):
    audit = rows_by_key(answer("legacy_feature_audit"), "entity_type", "feature")
    metrics = ["row_count", "differing_rows", "current_mean", "legacy_mean"]
    expected = {
        ("customer", "products_lag1"): [5, 4, 6 / 5, 10 / 5],
        ("customer", "retailers_lag1"): [5, 3, 6 / 5, 9 / 5],
        ("customer", "products_lag2"): [5, 3, 3 / 5, 6 / 5],
        ("customer", "longest_streak"): [5, 2, 8 / 5, 10 / 5],
        ("retailer", "customers_lag1"): [6, 6, 6 / 6, 12 / 6],
    }
    assert len(audit) == 26
    assert {key: [audit[key][name] for name in metrics] for key in expected} == expected


def test_lines_differing_only_in_sign_of_zero_are_duplicates(spark, tables):
    data_dir = tables(order_lines=[order("NE1", 2019, 0.0), order("NE1", 2019, -0.0)])
    audit = rows_by_key(
        QUERIES["input_quality_audit"](spark, data_dir), "source_table", "check_name"
    )
    assert audit["order_lines", "repeated"]["failed_rows"] == 1


def test_product_succession_handles_long_season_ranges(spark, tables):
    data_dir = tables(
        order_lines=[order("NE1", 2018), order("NE1", 2019, product="Birch")]
    )
    succession_df = QUERIES["product_succession"](
        spark, data_dir, Settings(first_season=1950)
    )
    final_products_df = succession_df.select("product", "final_product")
    assert rows(final_products_df) == [("Alder", "Birch"), ("Birch", "Birch")]


def test_season_axis_counts_all_lines_and_preserves_gaps(spark, tables):
    data_dir = tables(
        order_lines=[*ORDER_LINES, order(None, 2022, None), order("NE1", None)]
    )
    assert rows(QUERIES["season_axis"](spark, data_dir)) == [
        (2016, 6, 2),
        (2017, 5, 4),
        (2018, 4, 3),
        (2019, 3, 1),
        (2022, 0, 1),
    ]


def test_season_matrix_lists_quantities_then_line_counts(answer):
    assert rows(answer("season_matrix")) == [
        ("customer", "NE1", 10, 10, 8, 0, 1, 3, 1, 0),
        ("customer", "NE2", 10, 0, 0, 1, 1, 0, 0, 1),
        ("customer", "NE3", 0, 2, 0, 0, 0, 1, 0, 0),
        ("product", "Alder", 20, 6, 0, 1, 2, 3, 0, 1),
        ("product", "Birch", 0, 6, 8, 0, 0, 1, 1, 0),
        ("retailer", "100", 20, 6, 0, 1, 2, 3, 0, 1),
        ("retailer", "20", 0, 6, 8, 0, 0, 1, 1, 0),
    ]


def test_monthly_activity_counts_each_farm_contact_once_per_activity(spark, tables):
    multichannel = contact(
        "NE1", "1.9.2018", visit="Farm Visit; Soil Test", phone="Farm Visit"
    )
    dates = ("31.8.2018", "31.08.2019", "1.9.2019", "31.2.2019")
    visits = [contact("NE2", date, visit="Farm Visit; --none--") for date in dates]
    data_dir = tables(
        crm_contacts=[
            multichannel,
            multichannel,
            *visits,
            multichannel | {"party_id": "100"},
        ]
    )
    assert rows(QUERIES["monthly_activity"](spark, data_dir)) == [
        (8, "Farm_Visit", 1),
        (9, "Farm_Visit", 2),
        (9, "Soil_Test", 2),
    ]


def test_quantity_by_status_excludes_sales_in_previous_territory(answer):
    assert rows(answer("quantity_by_status")) == [
        (2017, "churn", 0),
        (2017, "new", 2),
        (2017, "not_client", 0),
        (2017, "retained", 6),
        (2018, "churn", 0),
        (2018, "retained", 8),
        (2019, "churn", 0),
        (2019, "regained", 1),
    ]


def test_overall_status_series_start_in_third_season(answer):
    series = ("churn", "clients", "new", "not_client", "regained", "retained")
    farm_counts = {2018: (1, 1, 0, 0, 0, 1), 2019: (1, 1, 0, 0, 1, 0)}
    assert rows(answer("overall_status_series")) == [
        (season, name, count)
        for season in farm_counts
        for name, count in zip(series, farm_counts[season])
    ]
