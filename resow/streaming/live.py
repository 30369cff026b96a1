"""Live tables. Each takes input streams and a dedicated directory, and reuses batch operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from resow.config import Settings
from resow.functions.sql import aliased_columns
from resow.operators import attribution, territories
from resow.operators.attribution import CUSTOMER_SEASON_KEY
from resow.operators.contacts import dated_customer_contacts, explode_tokens
from resow.operators.lines import (
    customer_sales,
    all_not_null,
    in_focus_group,
    placed_orders,
    with_known,
)
from resow.operators.status import customer_volumes, derive_statuses
from resow.sources.exports import validate_lines
from resow.sources.uploads import Exports
from resow.storage.files import Folder
from resow.streaming.sinks import KeyedTable, LiveTable


def customer_status(orders: DataFrame, folder: Folder, settings: Settings) -> LiveTable:
    """Build a live table of each customer's status by season.

    The streaming state holds each customer's volume per season, and any new order line recomputes
    all their statuses. Lines only add activity, so a status may be updated but is never deleted.
    """

    def compute_statuses(volumes: DataFrame) -> DataFrame:
        return derive_statuses(volumes, settings.seasons).drop("previous_qty")

    table_settings = _select_settings(
        settings, "focus_group", "first_season", "run_season"
    )
    return LiveTable(
        customer_volumes(orders, settings),
        folder,
        CUSTOMER_SEASON_KEY,
        table_settings,
        compute_statuses,
    )


def latest_territory(
    orders: DataFrame, spellings: DataFrame, folder: Folder, settings: Settings
) -> LiveTable:
    """Build a live table of each customer's latest territory, by order date, not arrival time."""
    order_lines = territories.with_canonical_states(
        placed_orders(orders, settings), spellings
    )
    table_settings = _select_settings(settings, "focus_group")
    return LiveTable(
        territories.latest_territory(order_lines),
        folder,
        ["customer_id"],
        table_settings,
    )


def retailer_totals(orders: DataFrame, folder: Folder, settings: Settings) -> LiveTable:
    """Build a live table of monthly line counts and ordered and returned quantities by retailer."""
    key = ["retailer_id", "month_start"]
    order_lines = orders.filter(
        in_focus_group(settings) & all_not_null("retailer_id", "qty")
    )
    totals = (
        with_known(order_lines, "order_date")
        .withColumn("month_start", F.trunc("order_date", "month"))
        .groupBy(*key)
        .agg(
            *aliased_columns(
                lines="count(*)",
                ordered_qty="sum(IF(qty > 0, qty, 0))",
                returned_qty="sum(IF(qty < 0, -qty, 0))",
            )
        )
    )
    return LiveTable(totals, folder, key, _select_settings(settings, "focus_group"))


def monthly_activity(
    contacts: DataFrame, folder: Folder, settings: Settings
) -> LiveTable:
    """Build a live table of contact counts by calendar month and activity."""
    counts = (
        explode_tokens(dated_customer_contacts(contacts, settings))
        .groupBy(
            F.trunc("activity_date", "month").alias("month_start"), "token", "season"
        )
        .agg(*aliased_columns(contacts="count(*)"))
    )
    table_settings = _select_settings(settings, "customer_prefix", "season_start_month")
    return LiveTable(counts, folder, ["month_start", "token"], table_settings)


def market_penetration(
    orders: DataFrame, market: DataFrame, folder: Folder, settings: Settings
) -> LiveTable:
    """Build a live table of exact buyer counts and their share of farms by season and sales area.

    State is keyed by buyer instead of stored as one set per area, so large areas do not cause skew.
    An aggregation is used instead of deduplication because only aggregation combines a farm's
    repeated lines before the shuffle. Each micro-batch stores its count of newly seen buyers.
    """
    key = ["season", "sales_area"]
    buyers = (
        _with_batch_timestamp(customer_sales(orders, settings))
        .filter(all_not_null("sales_area"))
        .groupBy(*key, "customer_id")
        .agg(*aliased_columns(first_batch="min(batch)", last_batch="max(batch)"))
    )
    new_buyer_counts = KeyedTable(
        folder / "arrivals", [*key, "first_batch"], settings.live_buckets
    )

    def compute_penetration(batch_df: DataFrame) -> DataFrame:
        new_buyer_counts.upsert(
            batch_df.filter("first_batch = last_batch")
            .groupBy(*new_buyer_counts.key)
            .count()
        )
        area_totals = (
            new_buyer_counts.read_changed(key)
            .groupBy(*key)
            .agg(*aliased_columns(buyers="sum(count)"))
        )
        return area_totals.join(
            territories.farms_by_area(market), "sales_area", "left"
        ).selectExpr(
            *key,
            "buyers",
            "total_farms",
            "try_divide(buyers, total_farms) AS penetration"
        )

    return LiveTable(
        buyers,
        folder,
        key,
        _select_settings(settings, "focus_group"),
        compute_penetration,
    )


def contact_follow_up(
    orders: DataFrame, contacts: DataFrame, folder: Folder, settings: Settings
) -> LiveTable:
    """Build a live table of contact dates followed by same-season sales, in any arrival order.

    A stream-stream join would pair every contact with every later order line. Instead, each
    micro-batch upserts its daily totals, and attribution is recomputed for the affected customers.
    """
    key = [*CUSTOMER_SEASON_KEY, "day", "batch"]
    daily_totals = KeyedTable(folder / "calendar", key, settings.live_buckets)

    def attribute_sales(batch_df: DataFrame) -> DataFrame:
        daily_totals.upsert(
            attribution.aggregate_daily_totals(batch_df, also_by=["batch"])
        )
        affected_df = daily_totals.read_changed(CUSTOMER_SEASON_KEY).repartition(
            *CUSTOMER_SEASON_KEY
        )
        return attribution.sum_sales_after_contact(
            attribution.aggregate_daily_totals(affected_df)
        )

    events = _with_batch_timestamp(
        attribution.customer_events(orders, contacts, settings)
    )
    table_settings = _select_settings(
        settings, "focus_group", "customer_prefix", "season_start_month"
    )
    return LiveTable(
        events,
        folder,
        ["customer_id", "activity_date"],
        table_settings,
        attribute_sales,
    )


class ExportIngest:
    """Validates incoming export lines and appends them to the typed tables or the quarantine.

    These are partitions of one file sink, whose log commits each batch to all of them exactly once.
    An upload must be registered before its lines arrive. Lines from an upload that is later
    superseded remain in the sink but are filtered out on read.
    """

    def __init__(self, exports: Exports, folder: Folder):
        self.exports = exports
        self.checked = validate_lines(exports)
        self.checkpoint = folder / "checkpoint"
        self.rows = folder / "rows"

    def start(self, **trigger) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint."""
        return (
            self.checked.writeStream.partitionBy("kind", "run_season", "verdict")
            .option("checkpointLocation", self.checkpoint.path)
            .trigger(**trigger)
            .start(self.rows.path, "parquet")
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the exports' lines validated so far."""
        self.start(availableNow=True).awaitTermination()
        sink_df = self.rows.spark.read.schema(self.checked.schema).parquet(
            self.rows.path
        )
        return self.exports.own(sink_df)


def _with_batch_timestamp(stream: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp as ``batch``. Spark preserves it when replaying a batch."""
    return stream.withColumn("batch", F.current_timestamp())


def _select_settings(settings: Settings, *names: str) -> dict[str, str | int]:
    return {name: getattr(settings, name) for name in (*names, "live_buckets")}
