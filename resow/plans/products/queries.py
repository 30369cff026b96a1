"""Product queries for the focus product group."""

from pyspark.sql import DataFrame, SparkSession

from resow.config import DEFAULTS, Settings
from resow.operators import products, sketches, succession
from resow.sources.tables import Tables


def product_lifecycle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's age, peak, lifecycle phase and volume share per season.

    ``phase`` indicates whether the product maintains its recent level, and ``vs_top_phase`` whether
    it is close to its best season to date. Both are 1 if true and -1 otherwise.
    """
    return products.product_lifecycle(Tables(spark, data_dir).orders, settings)


def product_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count distinct customers, retailers and outlets per product and season.

    Every product has a row for every season in the data, with 0 for seasons without sales.
    """
    return products.product_reach(Tables(spark, data_dir).orders, settings)


def approx_product_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each product's reach, per season and across all seasons.

    The standard error is below 1%. The 'all' scope deduplicates buyers across seasons.
    """
    return sketches.approx_product_reach(Tables(spark, data_dir).orders, settings)


def product_top_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the region where each product is ordered most often, per season and overall.

    Regions are ranked by order line count, not quantity, with ties broken alphabetically. Seasons
    without sales get an empty string.
    """
    return products.product_top_territory(
        Tables(spark, data_dir).orders, "region", settings
    )


def product_top_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales area where each product is ordered most often, per season and overall."""
    return products.product_top_territory(
        Tables(spark, data_dir).orders, "area", settings
    )


def season_top_region(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the region that ranks first for the most products in each season."""
    return products.season_top_region(Tables(spark, data_dir).orders, settings)


def churn_by_product_phase(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down churn by the age and lifecycle phase of each customer's main product.

    Returns one row per combination of season, product age and phases. The main product is the one
    the customer bought most of in the previous season.
    """
    return products.churn_by_product_phase(Tables(spark, data_dir).orders, settings)


def product_succession(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's direct successor and the final product in its succession chain.

    The successor is the later-launched product that most customers bought in the season they
    stopped buying this one. ``hops`` is the number of steps to the final successor.
    """
    return succession.product_succession(Tables(spark, data_dir).orders, settings)
