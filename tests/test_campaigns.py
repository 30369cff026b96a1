"""Tests for the campaign fact table, the campaign report and contact-to-order attribution."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from resow import Settings
from resow.plans.campaigns import queries as campaigns
from resow.plans.contacts import queries as contacts
from tests.compare import assert_same_rows, rows_by_key, column_by_key
from tests.rows import OTHER_TERRITORY, contact, order


@pytest.fixture(scope="module")
def moved_farm(tables) -> str:
    """Create tables for a farm that moved north in 2019 and was visited in both territories."""
    return tables(
        order_lines=[
            order("NE1", 2018, qty=4, **OTHER_TERRITORY),
            order("NE1", 2019, qty=5, order_date="1.10.2018", **OTHER_TERRITORY),
            order("NE1", 2019, qty=0, state_name="Up-land"),
        ],
        crm_contacts=[
            contact("NE1", "1.11.2018", visit="Farm Visit", **OTHER_TERRITORY),
            contact(
                "NE1", "1.2.2019", visit="Farm Visit", phone="Farm Visit,Soil.Test's"
            ),
            contact("100", "1.2.2019", visit="Farm Visit"),
        ],
        state_spellings=[{"spelling": "Up-land", "canonical_state": "Upland"}],
    )


def collect_2019_facts(spark, data_dir: str, **overrides) -> set[tuple]:
    fact_df = campaigns.campaign_fact(spark, data_dir, Settings(**overrides)).filter(
        "season = 2019"
    )
    return set(
        fact_df.select("sales_area", "status", "qty", "client", "farm_visit").collect()
    )


def test_sales_and_contacts_count_only_in_latest_territory(spark, moved_farm):
    assert collect_2019_facts(spark, moved_farm) == {
        ("N1", "retained", 0, 0, 1),
        ("S1", "not_client", 0, 0, 1),
    }
    mismatch_df = campaigns.territory_mismatch(spark, moved_farm).filter(
        "sales_area = 'S1'"
    )
    assert column_by_key(mismatch_df, "omitted_qty", "season") == {2018: 4, 2019: 5}


def test_follow_customers_reassigns_sales_and_contacts_to_latest_territory(
    spark, moved_farm
):
    assert collect_2019_facts(spark, moved_farm, follow_customers=True) == {
        ("N1", "retained", 5, 1, 2)
    }


@pytest.mark.parametrize("token", ["Soil.Test's", "Free`Seed"])
def test_campaign_tokens_support_special_characters(spark, moved_farm, token):
    report_df = campaigns.campaign_report(
        spark, moved_farm, Settings(campaigns=(token,))
    )
    reach_df = report_df.filter("report = 'reach_status' AND period = 2019")
    reached = column_by_key(reach_df, "value", "series")[f"{token}:retained"]
    assert reached == (token == "Soil.Test's")


def test_growth_requires_same_territory_in_previous_season(spark, tables):
    data_dir = tables(
        order_lines=[
            order("NE1", 2014),
            order("NE2", 2018),
            order("NE3", 2019, **OTHER_TERRITORY),
        ],
        market_size=[
            {"area": "\xa0N1\t", "total_farms": 3},
            {"area": "N1", "total_farms": 1},
        ],
    )
    area_kpis_df = campaigns.territory_kpis(spark, data_dir).filter("level = 'area'")
    assert column_by_key(area_kpis_df, "qty_growth", "territory", "season") == {
        ("N1", 2015): -1,
        ("N1", 2018): None,
        ("N1", 2019): -1,
        ("S1", 2019): None,
    }
    assert (
        rows_by_key(area_kpis_df, "territory", "season")["N1", 2018]["penetration"]
        == 0.25
    )


def test_rollup_totals_match_across_levels(spark, odd_dir):
    rollup_df = campaigns.territory_rollup(spark, odd_dir)
    metric_columns = rollup_df.drop(
        "level", "sales_region", "sales_area", "season"
    ).columns
    totals_df = rollup_df.groupBy("level", "season").sum(*metric_columns)
    region_df, *other_level_dfs = (
        totals_df.filter(f"level = '{level}'").drop("level")
        for level in ("region", "area", "region_area")
    )
    for level_df in other_level_dfs:
        assert_same_rows(level_df, region_df)


def test_keeps_every_contact_order_pair(spark, tables):
    data_dir = tables(
        order_lines=[order("NE1", 2019), order("NE1", 2019), order("NE2", 2019)],
        crm_contacts=[contact("NE1", "15.1.2019")] * 5000
        + [contact("NE1", "14.1.2019")],
    )
    pairs = contacts.contact_order_sequence(spark, data_dir).collect()
    assert Counter(pair.after_order for pair in pairs) == {1: 10_000, 0: 2, None: 1}


def test_attributes_order_to_latest_contact_on_or_before_order_date(spark, tables):
    data_dir = tables(
        order_lines=[order("NE1", season) for season in (2015, 2017, 2019)],
        crm_contacts=[
            contact("NE1", "16.01.2015", visit="--none--"),
            contact("NE1", "15.01.2019", visit="b"),
            contact("NE1", "15.01.2019", phone="B; b"),
            contact("NE1", "16.01.2019", visit="late"),
        ],
    )
    attributed_df = contacts.last_contact_before_order(spark, data_dir).orderBy(
        "season"
    )
    assert attributed_df.select("last_contact", "days_before", "tokens").collect() == [
        (None, None, None),
        (date(2015, 1, 16), 730, []),
        (date(2019, 1, 15), 0, ["B", "b"]),
    ]


def test_skewed_join_key_is_spread_across_partitions(spark, tables):
    data_dir = tables(
        order_lines=[order("NE1", 2019)] * 3 + [order("NE2", 2019), order("NE3", 2019)],
        crm_contacts=[contact("NE1", "1.2.2019")] * 20_000
        + [contact("NE2", "1.2.2019")] * 2,
    )
    pairs_df = contacts.contact_order_sequence(spark, data_dir)
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_003 and max(partition_sizes) < 60_000 / 6
