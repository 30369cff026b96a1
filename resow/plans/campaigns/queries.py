"""Territory and campaign queries, from sales by territory through to the stored report."""

from pyspark.sql import DataFrame, SparkSession

from resow import jobs
from resow.config import DEFAULTS, Settings
from resow.operators import campaigns, report, spellings, territories
from resow.sources.tables import Tables
from resow.storage.store import open_store


def market_size_by_territory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return farm counts per sales area and region from the cleaned market table.

    Names are trimmed and duplicate areas are summed. Areas with no orders are dropped, and an area
    that changed region is assigned to the region of its latest order.
    """
    tables = Tables(spark, data_dir)
    return territories.market_size(tables.market, tables.orders, settings)


def spelling_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unrecognized state names and market table area names.

    ``candidates`` are the states or areas with the smallest edit distance, ignoring case and
    surrounding whitespace. One candidate within two edits is 'proposed'; several are a 'tie'.
    """
    tables = Tables(spark, data_dir)
    orders = tables.read("order_lines")
    contacts = tables.read("crm_contacts")
    return spellings.spelling_proposals(
        orders, contacts, tables.market, tables.spellings
    )


def extended_state_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state spelling lookup plus all unambiguous proposals, for review and upload."""
    known_spellings = Tables(spark, data_dir).spellings
    return spellings.with_proposed_spellings(
        known_spellings, spelling_proposals(spark, data_dir)
    )


def territory_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum quantity by customer, season and territory, with normalized state names.

    Cancelled lines count as 0. Returns and lines with an incomplete territory are excluded.
    """
    return territories.territory_sales(
        _load_campaign_lines(Tables(spark, data_dir), settings), settings
    )


def latest_territory(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the region, sales area and state of each customer's latest order.

    All values come from the same order line. Invalid dates sort first, and ties are broken by
    taking the territory that sorts last.
    """
    return territories.latest_territory(
        _load_campaign_lines(Tables(spark, data_dir), settings)
    )


def territory_mismatch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the volume omitted from the report because it was ordered in a previous territory.

    The result has one row per season and sales area. Reported and omitted quantities sum to the
    total.
    """
    return territories.territory_mismatch(
        _load_campaign_lines(Tables(spark, data_dir), settings), settings
    )


def campaign_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's status and quantity sold in their latest territory.

    Unlike in ``customer_status``, a cancelled line keeps a customer active. Missing territory
    fields are filled with '0'.
    """
    return campaigns.campaign_status(
        _load_campaign_lines(Tables(spark, data_dir), settings), settings
    )


def activity_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count CRM contacts per activity by customer, season and territory.

    Uses the territory where the contact was logged, with missing fields filled with '0'.
    """
    tables = Tables(spark, data_dir)
    contacts = campaigns.contacts_with_territory(
        tables.contacts, tables.spellings, settings
    )
    return campaigns.activity_counts(contacts)


def campaign_fact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return status, quantity and campaign contacts by customer, season and territory.

    A farm contacted in a territory where it has no status is marked 'not_client' there. All
    campaign report metrics except the monthly ones are aggregated from this fact table.
    """
    tables = Tables(spark, data_dir)
    return campaigns.campaign_fact(
        tables.orders, tables.contacts, tables.spellings, settings
    )


def territory_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up season totals by region, by area and by area within region.

    Territory columns outside a level's grouping keys are set to '*'. All three levels sum to the
    same totals.
    """
    return report.territory_rollup(
        _build_fact_totals(Tables(spark, data_dir), settings), settings
    )


def territory_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate contacts by territory and season for all activities, not only campaigns."""
    return report.territory_activity(activity_counts(spark, data_dir, settings))


def territory_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute market penetration, status shares, churn rate and growth per region and area.

    Growth and churn are relative to the same territory in the previous season. A ratio is null if
    its denominator is 0 or missing.
    """
    rollup = territory_rollup(spark, data_dir, settings)
    market_size = market_size_by_territory(spark, data_dir, settings)
    return report.territory_kpis(rollup, market_size, settings)


def quantity_by_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the reported quantity by season and status."""
    return report.quantity_by_status(
        _build_fact_totals(Tables(spark, data_dir), settings)
    )


def overall_status_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the company-wide client count and farm counts by status for each season."""
    return report.overall_status_series(
        _build_fact_totals(Tables(spark, data_dir), settings), settings
    )


def campaign_reach(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the farms each campaign reached per season, by region and by area within region.

    A farm counts as reached if it had at least one campaign contact and did not churn that season.
    """
    return report.campaign_reach(
        _build_fact_totals(Tables(spark, data_dir), settings), settings
    )


def campaign_reach_by_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each campaign's reach by season and farm status."""
    return report.campaign_reach_by_status(
        _build_fact_totals(Tables(spark, data_dir), settings), settings
    )


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the campaign job and return all series of the stored report.

    One row per data point. ``report`` identifies the chart and ``series`` the line within it.
    ``period`` is the season, or the month for the monthly chart.
    """
    store = open_store(spark, store_dir)
    jobs.campaigns(Tables(spark, data_dir), store, settings)
    return jobs.read_report(store, settings.run_season)


def _load_campaign_lines(tables: Tables, settings: Settings) -> DataFrame:
    return territories.campaign_lines(tables.orders, tables.spellings, settings)


def _build_fact_totals(tables: Tables, settings: Settings) -> DataFrame:
    fact = campaigns.campaign_fact(
        tables.orders, tables.contacts, tables.spellings, settings
    )
    return report.fact_totals(fact, settings)
