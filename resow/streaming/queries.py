"""Entry points that update each live table from the files available in a data directory.

Reuse the same ``store_dir`` to process only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from resow import jobs
from resow.config import DEFAULTS, Settings
from resow.session import limit_codegen_method_size
from resow.sources.exports import count_lines_by_verdict
from resow.sources.tables import StreamingTables, Tables
from resow.sources.uploads import get_accepted_exports
from resow.storage.store import open_store
from resow.streaming import live


def stream_export_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the accepted uploads and count each upload's lines by validation verdict.

    Valid lines go to the typed tables and invalid lines are quarantined, using the same rules as a
    bulk load.
    """
    tables = StreamingTables(spark, data_dir)
    exports = get_accepted_exports(tables.uploads, tables.upload_lines)
    ingest = live.ExportIngest(
        exports, open_store(spark, store_dir).root / "live_exports"
    )
    return count_lines_by_verdict(exports, ingest.catch_up())


def stream_retailer_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each retailer's monthly order and return totals.

    Returns are reported as positive quantities, and line counts include cancelled lines.
    """
    folder = open_store(spark, store_dir).root / "live_retailer_totals"
    return live.retailer_totals(
        StreamingTables(spark, data_dir).orders, folder, settings
    ).catch_up()


def stream_customer_status(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each customer's status by season, updated for late-arriving order lines."""
    folder = open_store(spark, store_dir).root / "live_customer_status"
    return live.customer_status(
        StreamingTables(spark, data_dir).orders, folder, settings
    ).catch_up()


def stream_latest_territory(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the customer territory lookup. An older order never overwrites a newer one."""
    tables = StreamingTables(spark, data_dir)
    folder = open_store(spark, store_dir).root / "live_latest_territory"
    return live.latest_territory(
        tables.orders, tables.spellings, folder, settings
    ).catch_up()


def stream_monthly_activity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return monthly counts for each CRM activity."""
    tables = StreamingTables(spark, data_dir)
    folder = open_store(spark, store_dir).root / "live_monthly_activity"
    return live.monthly_activity(tables.contacts, folder, settings).catch_up()


def stream_market_penetration(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the share of farms that placed an order, by sales area and season.

    Buyer counts are exact. The share is null for areas missing from the market table.
    """
    tables = StreamingTables(spark, data_dir)
    folder = open_store(spark, store_dir).root / "live_market_penetration"
    return live.market_penetration(
        tables.orders, tables.market, folder, settings
    ).catch_up()


def stream_contact_follow_up(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the contacts that were followed by an order in the same season.

    The result has one row per customer and contact date, with the next order date and the total
    purchased after the contact date.
    """
    tables = StreamingTables(spark, data_dir)
    folder = open_store(spark, store_dir).root / "live_contact_follow_up"
    return live.contact_follow_up(
        tables.orders, tables.contacts, folder, settings
    ).catch_up()
