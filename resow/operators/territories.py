"""Assign customers and sales to territories, and compute market size per territory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import aliased_columns
from resow.functions.text import strip_whitespace
from resow.operators.lines import all_not_null, in_seasons, placed_orders
from resow.scaling.grouping import sorted_aggregate
from resow.scaling.lookup import broadcast_if_small
from resow.sources.schemas import TERRITORY

# Structs compare field by field with nulls lowest: the latest date, then the greatest territory.
LATEST_TERRITORY_EXPR = f"max(struct(order_date, {', '.join(TERRITORY)}))"


def with_canonical_states(df: DataFrame, spellings: DataFrame) -> DataFrame:
    """Normalize ``state_name`` using the spelling lookup, leaving unmatched values unchanged."""
    return (
        df.join(broadcast_if_small(spellings), F.expr("state_name = spelling"), "left")
        .withColumn("state_name", F.coalesce("canonical_state", "state_name"))
        .drop("spelling", "canonical_state")
    )


def campaign_lines(
    orders: DataFrame, spellings: DataFrame, settings: Settings
) -> DataFrame:
    """Return placed orders in the configured seasons, with normalized state names."""
    lines = placed_orders(orders, settings).filter(in_seasons(settings.seasons))
    return with_canonical_states(lines, spellings)


def latest_territory(lines: DataFrame) -> DataFrame:
    """Return the date and territory of each customer's latest order line. Supports streaming."""
    latest = sorted_aggregate(lines, ["customer_id"], {"latest": LATEST_TERRITORY_EXPR})
    return latest.select("customer_id", "latest.*")


def territory_sales(lines: DataFrame, settings: Settings) -> DataFrame:
    """Sum quantity by customer, season and complete territory, excluding the first season."""
    valid_lines = lines.filter(
        all_not_null(*TERRITORY) & in_seasons(settings.judged_seasons)
    )
    return valid_lines.groupBy("customer_id", "season", *TERRITORY).agg(
        *aliased_columns(qty="sum(qty)")
    )


def sales_with_latest_territory(lines: DataFrame) -> DataFrame:
    """Sum quantity by customer, season and territory, and add the customer's ``latest`` territory.

    ``at_home`` is true when both territories match and have no null fields. The window runs after
    aggregation, so each partition holds one row per season and territory instead of per order line.
    """
    match_condition = " AND ".join(
        f"{column} = latest.{column}" for column in TERRITORY
    )
    return (
        lines.groupBy("customer_id", "season", *TERRITORY)
        .agg(*aliased_columns(qty="sum(qty)", order_date="max(order_date)"))
        .selectExpr(
            "*", f"{LATEST_TERRITORY_EXPR} OVER (PARTITION BY customer_id) AS latest"
        )
        .selectExpr("*", f"coalesce({match_condition}, false) AS at_home")
    )


def territory_mismatch(lines: DataFrame, settings: Settings) -> DataFrame:
    """Sum the volume ordered inside and outside customers' latest territory by season and area."""
    return (
        sales_with_latest_territory(lines)
        .filter(all_not_null(*TERRITORY) & in_seasons(settings.judged_seasons))
        .groupBy("season", "sales_area", "customer_id")
        .agg(
            *aliased_columns(
                reported="sum(IF(at_home, qty, 0))",
                omitted="sum(IF(at_home, 0, qty))",
                away="bool_or(NOT at_home)",
            )
        )
        .groupBy("season", "sales_area")
        .agg(
            *aliased_columns(
                total_qty="sum(reported + omitted)",
                reported_qty="sum(reported)",
                omitted_qty="sum(omitted)",
                omitted_customers="count_if(away)",
            )
        )
    )


def farms_by_area(market: DataFrame) -> DataFrame:
    """Trim area names in the market table and sum farm counts by area."""
    areas = market.groupBy(strip_whitespace("area").alias("sales_area"))
    return areas.agg(*aliased_columns(total_farms="coalesce(sum(total_farms), 0)"))


def market_size(market: DataFrame, orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the farm count, latest region and regional farm total of each area in the orders."""
    regions = (
        placed_orders(orders, settings)
        .filter(all_not_null(*TERRITORY) & in_seasons(settings.judged_seasons))
        .groupBy("sales_area", "sales_region")
        .agg(*aliased_columns(order_date="max(order_date)"))
        .groupBy("sales_area")
        .agg(
            *aliased_columns(
                sales_region="max(struct(order_date, sales_region)).sales_region"
            )
        )
    )
    return regions.join(farms_by_area(market), "sales_area").selectExpr(
        "*", "sum(total_farms) OVER (PARTITION BY sales_region) AS region_farms"
    )
