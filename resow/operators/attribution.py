"""Attribution of orders to customer contacts: event sequence and subsequent sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import aliased_columns, stack
from resow.functions.text import activity_tokens
from resow.operators.campaigns import campaign_columns, count_campaign_contacts
from resow.operators.contacts import dated_customer_contacts, explode_tokens
from resow.operators.lines import customer_sales, all_not_null, in_seasons, with_known
from resow.operators.seasons import pad_seasons
from resow.operators.status import (
    customer_volumes,
    explode_lifecycle_seasons,
    derive_statuses,
)
from resow.scaling.hot_keys import get_shuffle_partitions
from resow.scaling.lookup import Lookup
from resow.sources.schemas import CHANNELS

CUSTOMER_SEASON_KEY = ["customer_id", "season"]
DAILY_TOTAL_COLUMNS = ("contacts", "lines", "qty")
# Maximum number of sale-contact pairs that one sale, or one chunk of it, is exploded into.
PAIRS_PER_CHUNK = 256


def contact_order_sequence(
    orders: DataFrame, contacts: DataFrame, settings: Settings
) -> DataFrame:
    """Pair each sale with every contact for that customer and season, and flag which came first.

    The output pairs are never shuffled. Contacts are pre-aggregated by day, so a sale joins to at
    most 366 rows, each exploded within its partition. Only for skewed keys (farms with very many
    contacts) are the aggregated rows first split into chunks and repartitioned across all tasks.
    """
    season_contact_count = F.sum("contacts").over(
        Window.partitionBy(*CUSTOMER_SEASON_KEY)
    )
    contact_lookup = Lookup.of(
        dated_customer_contacts(contacts, settings)
        .groupBy(*CUSTOMER_SEASON_KEY, "activity_date")
        .agg(*aliased_columns(contacts="count(*)"))
        .withColumn("is_busy", season_contact_count > PAIRS_PER_CHUNK)
    )
    sales_df = customer_sales(orders, settings).select(
        *CUSTOMER_SEASON_KEY, "product", "qty", "order_date"
    )
    joined_df = contact_lookup.join_to(sales_df, CUSTOMER_SEASON_KEY).fillna(
        {"contacts": 1, "is_busy": False}
    )
    if contact_lookup.table.filter("is_busy").count():
        joined_df = joined_df.filter("NOT is_busy").unionByName(
            _rebalance_contact_chunks(joined_df.filter("is_busy"))
        )
    pairs_df = joined_df.withColumn(
        "copy", F.expr("explode(array_repeat(true, int(contacts)))")
    )
    return pairs_df.selectExpr(
        *sales_df.columns,
        "activity_date",
        "int(activity_date >= order_date) AS after_order",
    )


def last_contact_before_order(
    orders: DataFrame, contacts: DataFrame, settings: Settings
) -> DataFrame:
    """Return each customer's first order per season with the latest contact on or before that day.

    This is an as-of join, implemented as a union of both sides and a window per customer. Each side
    is first aggregated to days, so the date range bounds the size of a window partition.
    """
    first_orders_df = (
        customer_sales(orders, settings)
        .groupBy(*CUSTOMER_SEASON_KEY)
        .agg(*aliased_columns(day="min(order_date)"))
        .filter(all_not_null("day"))
    )
    daily_contacts_df = (
        dated_customer_contacts(contacts, settings)
        .withColumn("token", F.explode_outer(activity_tokens(CHANNELS)))
        .groupBy("customer_id", *aliased_columns(day="activity_date"))
        .agg(*aliased_columns(tokens="sort_array(collect_set(token))"))
        .selectExpr("customer_id", "day", "struct(day, tokens) AS contact")
    )
    # Contact rows have a null season, so they sort before an order on the same day.
    as_of_window = (
        Window.partitionBy("customer_id")
        .orderBy("day", F.asc_nulls_first("season"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        first_orders_df.unionByName(daily_contacts_df, allowMissingColumns=True)
        .withColumn("contact", F.last("contact", ignorenulls=True).over(as_of_window))
        .filter(all_not_null("season"))
        .select(
            *CUSTOMER_SEASON_KEY,
            *aliased_columns(
                first_order="day",
                last_contact="contact.day",
                days_before="datediff(`day`, contact.day)",
                tokens="contact.tokens",
            ),
        )
    )


def customer_events(
    orders: DataFrame, contacts: DataFrame, settings: Settings
) -> DataFrame:
    """Union dated sales and contacts into events with ``DAILY_TOTAL_COLUMNS``. Supports streaming."""
    sales_df = customer_sales(orders, settings).selectExpr(
        *CUSTOMER_SEASON_KEY, "order_date AS day", "0 AS contacts", "1 AS lines", "qty"
    )
    contact_events_df = dated_customer_contacts(contacts, settings).selectExpr(
        *CUSTOMER_SEASON_KEY,
        "activity_date AS day",
        "1 AS contacts",
        "0 AS lines",
        "0D AS qty",
    )
    return with_known(sales_df, "day").unionByName(contact_events_df)


def aggregate_daily_totals(events: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Sum events, or their partial aggregates, by customer, season, day and ``also_by``."""
    grouped = events.groupBy(*CUSTOMER_SEASON_KEY, "day", *also_by)
    return grouped.agg(
        *aliased_columns({column: f"sum({column})" for column in DAILY_TOTAL_COLUMNS})
    )


def sum_sales_after_contact(daily_totals_df: DataFrame) -> DataFrame:
    """Sum the season's subsequent sales for each contact day, dropping days that have none."""
    later_days_window = """OVER (PARTITION BY customer_id, season ORDER BY day DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    later_sales_df = daily_totals_df.select(
        "customer_id",
        "contacts",
        *aliased_columns(
            activity_date="day",
            next_order=f"min(IF(lines > 0, day, NULL)) {later_days_window}",
            lines=f"sum(lines) {later_days_window}",
            qty=f"sum(qty) {later_days_window}",
        ),
    )
    return later_sales_df.filter("contacts > 0 AND lines > 0").drop("contacts")


def campaign_retention_lift(
    orders: DataFrame, contacts: DataFrame, settings: Settings
) -> DataFrame:
    """Compare retention of reached and unreached prior-season buyers, per season and campaign."""
    status_df = derive_statuses(customer_volumes(orders, settings), settings.seasons)
    counts_df = count_campaign_contacts(
        dated_customer_contacts(contacts, settings), CUSTOMER_SEASON_KEY, settings
    )
    buyers_df = status_df.filter("previous_qty > 0").join(
        counts_df, CUSTOMER_SEASON_KEY, "left"
    )
    padded_df = pad_seasons(buyers_df, settings.judged_seasons)
    reached_exprs = {
        campaign: f"coalesce(`{column}`, 0) > 0"
        for campaign, column in campaign_columns(settings).items()
    }
    return (
        padded_df.selectExpr(
            "season", "qty > 0 AS stayed", stack(reached_exprs, "campaign", "met")
        )
        .groupBy("season", "campaign")
        .agg(
            *aliased_columns(
                reached="count_if(met)",
                reached_stayed="count_if(met AND stayed)",
                unreached="count_if(NOT met AND stayed IS NOT NULL)",
                unreached_stayed="count_if(NOT met AND stayed)",
            )
        )
        .selectExpr(
            "*",
            """try_divide(try_divide(reached_stayed, reached),
                          try_divide(unreached_stayed, unreached)) AS lift""",
        )
    )


def prospect_conversion(
    orders: DataFrame, contacts: DataFrame, settings: Settings
) -> DataFrame:
    """Compute conversion of contacted farms with no prior purchase, per season and activity."""
    first_purchases_df = (
        explode_lifecycle_seasons(customer_volumes(orders, settings), settings.seasons)
        .filter("season = first_season")
        .select("customer_id", "first_season", "qty")
    )
    season_contacts_df = dated_customer_contacts(contacts, settings).filter(
        in_seasons(settings.judged_seasons)
    )
    return (
        explode_tokens(season_contacts_df)
        .select(*CUSTOMER_SEASON_KEY, "token")
        .distinct()
        .join(first_purchases_df, "customer_id", "left")
        .filter("first_season IS NULL OR first_season >= season")
        .groupBy("season", "token")
        .agg(
            *aliased_columns(
                prospects="count(*)",
                converted="count_if(first_season = season)",
                converted_later="count_if(first_season > season)",
                first_qty="sum(IF(first_season = season, qty, 0))",
            )
        )
        .selectExpr("*", "converted / prospects AS conversion")
    )


def _rebalance_contact_chunks(df: DataFrame) -> DataFrame:
    """Split contact counts into chunks and repartition them round-robin to remove key skew."""
    remaining_contacts = F.expr(f"explode(sequence(contacts, 1, -{PAIRS_PER_CHUNK}))")
    return (
        df.withColumn("contacts", remaining_contacts)
        .withColumn("contacts", F.least("contacts", F.lit(PAIRS_PER_CHUNK)))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
