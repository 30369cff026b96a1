"""Queries on customer status and retention."""

from pyspark.sql import DataFrame, SparkSession

from resow.config import DEFAULTS, Settings
from resow.operators import retention, sketches, status
from resow.sources.tables import Tables


def customer_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each customer as new, retained, regained or churned in each season.

    A customer has a row if they bought in that season or the previous one, with both quantities.
    The first season in the data is excluded because there is no history to identify new customers.
    """
    return status.derive_statuses(
        _load_customer_volumes(spark, data_dir, settings), settings.seasons
    )


def status_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customer count and total, mean, max and min volume per season and status."""
    return status.status_totals(customer_status(spark, data_dir, settings))


def company_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-wide retention KPIs per season, including growth and churn ratios.

    Each status has a customer count and total, mean, max and min volume, all null if the status has
    no customers. Churn is weighted by the previous season's volume.
    """
    return status.company_kpis(
        _load_customer_volumes(spark, data_dir, settings), settings
    )


def product_group_status_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the customer count and volume per product group, season and status.

    Status is derived separately for each product group, so a customer can be retained in one and
    churned in another.
    """
    totals = status.product_group_totals(Tables(spark, data_dir).orders, settings)
    return totals.select("product_group", "season", "status", "customers", "volume")


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the retention triangle, with customers grouped into cohorts by their first season.

    ``active`` counts customers who bought in the season, and ``unbroken`` counts those who bought
    in every season since their first.
    """
    return retention.cohort_retention(
        _load_customer_volumes(spark, data_dir, settings), settings
    )


def volume_bridge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each season's volume change into new, regained, expansion, contraction and churn.

    The components reconcile as:
    volume = previous volume + new + regained + expansion - contraction - churn.
    """
    return retention.volume_bridge(
        _load_customer_volumes(spark, data_dir, settings), settings
    )


def status_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer status transitions between consecutive seasons.

    A customer who remains inactive after churning is 'lapsed'. Shares sum to 1 for each season and
    ``from_status``.
    """
    return retention.status_transitions(
        _load_customer_volumes(spark, data_dir, settings), settings
    )


def customer_base_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project the customer count per status over the next ten seasons.

    Assumes that historical transition rates hold and that each season adds as many new customers
    as the run season.
    """
    return retention.project_customer_base(
        _load_customer_volumes(spark, data_dir, settings), settings
    )


def retailer_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each retailer's customers who were retained, switched retailer or churned.

    Returns one row per retailer and season, based on the previous season's buyers. A customer of
    several retailers is counted once for each.
    """
    return retention.retailer_retention(Tables(spark, data_dir).orders, settings)


def approx_retailer_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each retailer's distinct customer count, per season and cumulatively.

    The standard error is below 1%. Order line counts are exact.
    """
    return sketches.approx_retailer_customers(Tables(spark, data_dir).orders, settings)


def _load_customer_volumes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return status.customer_volumes(Tables(spark, data_dir).orders, settings)
