"""Campaign fact table: status, sales and campaign contacts per customer, season and territory."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import UNKNOWN, Settings
from resow.functions.sql import aliased_columns
from resow.functions.text import list_entries
from resow.operators.contacts import dated_customer_contacts, explode_tokens
from resow.operators.lines import in_seasons
from resow.operators.seasons import season_volumes
from resow.operators.status import STATUSES, derive_statuses
from resow.operators.territories import (
    campaign_lines,
    sales_with_latest_territory,
    with_canonical_states,
)
from resow.sources.schemas import CHANNELS, TERRITORY

NOT_CLIENT = "not_client"
FACT_STATUSES = (*STATUSES, NOT_CLIENT)
FACT_KEY = ("customer_id", "season", *TERRITORY)


def campaign_columns(settings: Settings) -> dict[str, str]:
    """Map each campaign token to the name of its contact count column."""
    columns = {
        token: re.sub("[^a-z0-9]", "_", token.lower()) for token in settings.campaigns
    }
    if len(set(columns.values())) < len(columns):
        raise ValueError(
            f"campaigns must differ by more than case and punctuation: {columns}"
        )
    return columns


def campaign_status(order_lines: DataFrame, settings: Settings) -> DataFrame:
    """Derive status from placed orders, with the quantity sold in the customer's latest territory.

    Cancelled lines keep a customer active, and sales in other territories are excluded unless
    ``follow_customers`` is set, so a retained customer may have zero quantity.
    """
    sales_df = sales_with_latest_territory(order_lines).select(
        "customer_id",
        "season",
        *aliased_columns(
            {column: f"coalesce(latest.{column}, '{UNKNOWN}')" for column in TERRITORY}
        ),
        *aliased_columns(
            qty="qty" if settings.follow_customers else "IF(at_home, qty, 0)"
        ),
    )
    volumes_df = season_volumes(sales_df, ["customer_id", *TERRITORY], settings.seasons)
    return derive_statuses(volumes_df, settings.seasons).selectExpr(
        *FACT_KEY, "status", "qty"
    )


def contacts_with_territory(
    contacts: DataFrame, state_spellings: DataFrame, settings: Settings
) -> DataFrame:
    """Return customer contacts from the second season on, with the territory they were logged in."""
    season_contacts_df = dated_customer_contacts(contacts, settings).filter(
        in_seasons(settings.judged_seasons)
    )
    return with_canonical_states(season_contacts_df, state_spellings).fillna(
        UNKNOWN, list(TERRITORY)
    )


def activity_counts(territory_contacts_df: DataFrame) -> DataFrame:
    """Count contacts by customer, season, territory and activity."""
    return (
        explode_tokens(territory_contacts_df)
        .groupBy(*FACT_KEY, "token")
        .agg(*aliased_columns(contacts="count(*)"))
    )


def count_campaign_contacts(
    contacts: DataFrame, group_columns: list[str], settings: Settings
) -> DataFrame:
    """Count the contacts in each group that mention each campaign, with one column per campaign."""
    count_exprs = [
        F.count_if(F.array_contains("entries", campaign)).alias(column)
        for campaign, column in campaign_columns(settings).items()
    ]
    return (
        contacts.withColumn("entries", list_entries(CHANNELS))
        .groupBy(*group_columns)
        .agg(*count_exprs)
    )


def campaign_fact(
    orders: DataFrame,
    contacts: DataFrame,
    state_spellings: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the fact table: one row per customer, season and territory with a status or contact.

    A farm contacted in a territory where it has no status is marked 'not_client' there. Both sides
    are aggregated to one row per join key first, so the join has no key skew.
    """
    count_columns = list(campaign_columns(settings).values())
    status_df = campaign_status(
        campaign_lines(orders, state_spellings, settings), settings
    )
    territory_contacts_df = contacts_with_territory(contacts, state_spellings, settings)
    counts_df = count_campaign_contacts(territory_contacts_df, list(FACT_KEY), settings)
    if settings.follow_customers:
        counts_df = _reassign_to_status_territory(counts_df, status_df, count_columns)
    return (
        status_df.join(counts_df, list(FACT_KEY), "full")
        .fillna({"status": NOT_CLIENT, "qty": 0.0} | dict.fromkeys(count_columns, 0))
        .selectExpr(
            *FACT_KEY,
            "status",
            "qty",
            "int(qty > 0) AS client",
            *(f"int(status = '{status}') AS is_{status}" for status in FACT_STATUSES),
            *(f"`{column}`" for column in count_columns),
        )
    )


def _reassign_to_status_territory(
    counts_df: DataFrame, status_df: DataFrame, count_columns: list[str]
) -> DataFrame:
    """Reassign contact counts to the territory of the customer's status for that season, if any."""
    territories_df = status_df.select(
        "customer_id", "season", F.struct(*TERRITORY).alias("home")
    )
    territory_exprs = aliased_columns(
        {column: f"coalesce(home.{column}, {column})" for column in TERRITORY}
    )
    return (
        counts_df.join(territories_df, ["customer_id", "season"], "left")
        .groupBy("customer_id", "season", *territory_exprs)
        .agg(*aliased_columns({column: f"sum(`{column}`)" for column in count_columns}))
    )
