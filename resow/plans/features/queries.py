"""Customer and retailer feature queries.

Wide tables pack their numeric features into a single ``features`` array, sorted by name.
``resow.operators.packing.unpack_measures`` expands the array into named columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from resow.config import DEFAULTS, Settings
from resow.functions import lags
from resow.functions.sql import aliased_columns
from resow.operators import (
    datasets,
    features,
    legacy,
    lines,
    profiles,
    seasons,
    sketches,
)
from resow.operators.history import (
    CUSTOMER,
    RETAILER,
    EntitySpec,
    full_history,
    sales_history,
    volume_history,
)
from resow.operators.packing import FLAGS, LABEL, pack_measures
from resow.sources.schemas import ORDERS
from resow.sources.tables import Tables
from resow.storage.scratch import materialize


def season_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the seasons present in the orders, to help configure the season range."""
    return seasons.season_axis(Tables(spark, data_dir).orders)


def season_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot quantity and order line counts by season for each customer, retailer and product.

    Seasons without sales are filled with 0.
    """
    sales = lines.sales(Tables(spark, data_dir).orders, settings)
    sales_in_range = sales.filter(lines.in_seasons(settings.seasons))
    entities = lines.explode_entities(sales_in_range, list(lines.ENTITY_COLUMNS))
    return seasons.season_matrix(
        entities, ["entity_type", "entity_id"], settings.seasons
    )


def current_cohort_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the full raw order history of customers present in the run season.

    Any order line qualifies a customer, regardless of product group or quantity. These lines are
    the input to scoring.
    """
    raw_orders = Tables(spark, data_dir).read("order_lines").select(*ORDERS.columns)
    return lines.current_cohort(raw_orders, settings)


def customer_lag_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the retention label and lag features for each buyer from the previous season.

    Lag K is K seasons before the row's season: 0 if the customer was inactive, and null if it
    precedes the configured season range. Only ``is_active`` uses data from the row's own season.
    """
    return _build_lag_panel(
        Tables(spark, data_dir).orders, CUSTOMER, settings.judged_seasons, settings
    )


def next_season_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current customers' lag features for the next season, which has no label yet."""
    panel = _build_lag_panel(
        Tables(spark, data_dir).orders, CUSTOMER, [settings.next_season], settings
    )
    return panel.drop(LABEL)


def retailer_lag_panel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lag features for each retailer and season, including inactive seasons.

    Every retailer with a sale in the configured seasons has a row for each season except the first.
    Order lines without a customer are included.
    """
    return _build_lag_panel(
        Tables(spark, data_dir).orders, RETAILER, settings.judged_seasons, settings
    )


def customer_lag_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's purchase trends across prior seasons.

    Differences are the older lag minus the newer, peak shares are a lag divided by the maximum lag
    value, and ratios are lag 1 divided by lag 2.
    """
    return _select_sales_lag_features(
        Tables(spark, data_dir).orders, lags.trend_exprs(settings), settings
    )


def customer_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each customer's active-season streaks, activations and lapses.

    The current streak ends in the previous season. The presence streak ends one season earlier
    and, like activations, excludes the oldest lag.
    """
    streak_exprs = lags.streak_exprs(CUSTOMER.presence_lag, settings)
    return _select_sales_lag_features(
        Tables(spark, data_dir).orders, streak_exprs, settings
    )


def customer_history_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute totals, means and maxima over each customer's prior seasons.

    Inactive seasons count as 0 in the means. ``other_volume`` is the volume bought from other
    product groups, and is null unless the customer bought from them in the previous season.
    """
    orders = Tables(spark, data_dir).orders
    history = full_history(orders, CUSTOMER, settings, with_traits=False)
    return features.history_summary(history, CUSTOMER, settings)


def customer_favourites(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's favourite product, retailer and order month in the previous season.

    ``top_`` is the most purchased item. ``fav_`` is the item that sorts last, which the model uses
    by default, and ``fav_..._qty`` is the quantity of the top item.
    """
    return profiles.customer_favourites(Tables(spark, data_dir).orders, settings)


def customer_item_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return lists of each customer's products and retailers from the previous season.

    Names are sorted, and the line count and quantity lists use the same order.
    """
    return profiles.customer_item_lists(Tables(spark, data_dir).orders, settings)


def main_territory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the main region and area of each customer and retailer in the previous season.

    ``modal_`` is the most frequent value across order lines. ``main_`` is the value that sorts
    last, which the model uses by default.
    """
    return profiles.main_territory(Tables(spark, data_dir).orders, settings)


def purchase_timing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute order timing features for each customer and retailer from the previous season.

    Day offsets are relative to the start of the season an order line is booked to, so pre-season
    orders have negative offsets.
    """
    return profiles.purchase_timing(Tables(spark, data_dir).orders, settings)


def size_tiers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bin customers into small, medium and large by exact quartiles of last season's quantity.

    Quartiles are computed across all seasons. The tier is 0 below Q1, 1 between Q1 and Q3, 3 above
    Q3, and null exactly on either boundary.
    """
    return features.size_tiers(Tables(spark, data_dir).orders, settings)


def approx_size_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quartiles of customer size, per season and overall.

    Size is a customer's quantity in a single season. The relative rank error of each estimate is
    at most 0.0001.
    """
    return sketches.approx_size_quartiles(Tables(spark, data_dir).orders, settings)


def customer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the label and all purchase history features for each customer and season.

    Combines lags, trends, summary statistics, streaks, favourites, territory, timing and size tier
    for each buyer from the previous season. Nulls are preserved.
    """
    tables = Tables(spark, data_dir)
    labeled_seasons = settings.judged_seasons
    if shards := tables.shares:
        history = datasets.build_histories_by_shard(
            shards, labeled_seasons, settings, with_flags=False
        ).drop(FLAGS)
    else:
        history = full_history(tables.orders, CUSTOMER, settings)
    return pack_measures(
        features.customer_features(materialize(history), labeled_seasons, settings)
    )


def retailer_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all sales history features for each retailer and season.

    These match the customer features, but omit the label, favourites and size tier, and count
    customers instead of retailers.
    """
    history = full_history(Tables(spark, data_dir).orders, RETAILER, settings)
    feature_table = features.entity_features(
        history, RETAILER, settings.judged_seasons, settings
    )
    return pack_measures(feature_table)


def training_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training dataset from customer, product, retailer, company and contact features.

    Product and company features come from the previous season, and contact flags from the row's own
    season. Nulls are filled with 0 for numbers and '0' for strings.
    """
    tables = Tables(spark, data_dir)
    return datasets.training_dataset(
        tables.orders, tables.contacts, settings, tables.shares
    )


def scoring_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build next season's features for current customers, in the training dataset's layout.

    By default all features, including product, retailer and company features, are computed from the
    order lines of customers present in the run season.
    """
    tables = Tables(spark, data_dir)
    return datasets.scoring_dataset(
        tables.orders, tables.contacts, settings, tables.shares
    )


def legacy_feature_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the legacy distinct count and longest streak features with the current versions.

    The legacy features use data from later seasons. Comparing both versions' correlation with the
    label shows how much of a legacy model's accuracy came from this data leakage.
    """
    return legacy.audit_legacy_features(Tables(spark, data_dir).orders, settings)


def _build_lag_panel(
    orders: DataFrame,
    entity: EntitySpec,
    target_seasons: Sequence[int],
    settings: Settings,
) -> DataFrame:
    history = sales_history(orders, entity, settings)
    return features.lag_panel(history, entity, target_seasons, settings)


def _select_sales_lag_features(
    orders: DataFrame, feature_exprs: dict[str, str], settings: Settings
) -> DataFrame:
    history = volume_history(orders, CUSTOMER, settings)
    panel = features.lag_panel(history, CUSTOMER, settings.judged_seasons, settings)
    return panel.select("customer_id", "season", *aliased_columns(feature_exprs))
