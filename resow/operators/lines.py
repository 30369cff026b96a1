"""Order line filters shared by the analyses. All except the cohort functions support streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import stack
from resow.scaling.key_sets import KeySet

ENTITY_COLUMNS = {
    "customer": "customer_id",
    "retailer": "retailer_id",
    "product": "product",
}


def in_focus_group(settings: Settings) -> Column:
    """Return a predicate for lines in the product group under analysis; false for a null group."""
    return F.col("product_group").eqNullSafe(settings.focus_group)


def in_seasons(seasons: range) -> Column:
    """Return a predicate for rows whose season is in the given range."""
    return F.expr(f"season >= {seasons.start} AND season < {seasons.stop}")


def all_not_null(*columns: str) -> Column:
    """Return a not-null predicate on all ``columns`` that can be pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def with_known(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where an expensive derived column, such as a parsed date, is null.

    The explode blocks predicate pushdown, which would otherwise evaluate the expression twice.
    """
    return df.withColumn(column, F.explode(F.array(column))).filter(
        all_not_null(column)
    )


def sales(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return focus-group lines with a non-null season, excluding returns and cancellations."""
    return orders.filter(in_focus_group(settings)).filter(
        "qty > 0 AND season IS NOT NULL"
    )


def customer_sales(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return sales with a non-null customer ID, from any season."""
    return sales(orders, settings).filter(all_not_null("customer_id"))


def purchases(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return sales with a non-null customer ID in the configured seasons."""
    return customer_sales(orders, settings).filter(in_seasons(settings.seasons))


def placed_orders(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return focus-group lines with a customer ID, keeping cancellations since they show interest."""
    return orders.filter(in_focus_group(settings)).filter(
        "qty >= 0 AND customer_id IS NOT NULL"
    )


def current_customers(orders: DataFrame, settings: Settings) -> KeySet:
    """Return the IDs of customers with any order line in the run season."""
    run_season_df = orders.filter(
        f"season = {settings.run_season} AND customer_id IS NOT NULL"
    )
    return KeySet.of(run_season_df, "customer_id")


def current_cohort(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return all order lines of the current customers."""
    return current_customers(orders, settings).keep(
        orders.filter(all_not_null("customer_id"))
    )


def explode_entities(lines: DataFrame, entity_types: Sequence[str]) -> DataFrame:
    """Unpivot each line's non-null entity IDs into rows with ``entity_type`` and ``entity_id``."""
    id_cols = {entity_type: ENTITY_COLUMNS[entity_type] for entity_type in entity_types}
    return lines.selectExpr("*", stack(id_cols, "entity_type", "entity_id")).filter(
        all_not_null("entity_id")
    )
