"""Transformations and aggregations of CRM contacts by party, date and activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.dates import season_of
from resow.functions.sql import aliased_columns, stack
from resow.functions.text import activity_tokens, is_activity, list_entries
from resow.operators.lines import all_not_null, with_known
from resow.sources.schemas import CHANNELS

# SQL expression for the flag name that identifies a channel and activity pair in the model.
FLAG_EXPR = "channel || '_' || token"


def dated_contacts(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Drop contacts with a null date and add ``season``. Supports streaming input."""
    dated_df = with_known(contacts, "activity_date")
    return dated_df.withColumn("season", season_of("activity_date", settings))


def filter_customer_contacts(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Filter to customer contacts and rename ``party_id`` to ``customer_id``."""
    customer_contacts = contacts.filter(
        F.col("party_id").startswith(settings.customer_prefix)
    )
    return customer_contacts.withColumnRenamed("party_id", "customer_id")


def dated_customer_contacts(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Return customer contacts that have a date, with a ``season`` column added."""
    return dated_contacts(filter_customer_contacts(contacts, settings), settings)


def explode_tokens(contacts: DataFrame) -> DataFrame:
    """Explode each contact into one row per distinct activity across its channels."""
    token_col = F.explode(F.array_distinct(list_entries(CHANNELS)))
    return contacts.withColumn("token", token_col).filter(is_activity(F.col("token")))


def explode_mentions(contacts: DataFrame) -> DataFrame:
    """Explode contacts into one row per activity mention in each channel."""
    # Use ``stack`` because ``unpivot`` makes Spark lose track of any partitioning by customer.
    stack_expr = stack({channel: channel for channel in CHANNELS}, "channel", "cell")
    return (
        contacts.selectExpr("customer_id", "season", stack_expr)
        .filter(all_not_null("cell"))
        .withColumn("token", F.explode(list_entries(["cell"])))
        .filter(is_activity(F.col("token")))
        .drop("cell")
    )


def activity_flags(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Return one flag row per distinct customer, season, channel and activity."""
    mentions = explode_mentions(dated_customer_contacts(contacts, settings))
    return mentions.distinct().select("*", *aliased_columns(flag=FLAG_EXPR))


def aggregate_contacts_and_flags(contacts: DataFrame) -> DataFrame:
    """Count ``contacts`` and collect sorted ``flags`` per customer. Supports streaming input."""

    def build_channel_flags(channel: str) -> Column:
        return F.transform(
            activity_tokens([channel]), lambda t: F.concat(F.lit(f"{channel}_"), t)
        )

    flags = F.posexplode_outer(F.concat(*map(build_channel_flags, CHANNELS))).alias(
        "place", "flag"
    )
    by_customer = contacts.select("customer_id", flags).groupBy("customer_id")
    return by_customer.agg(
        *aliased_columns(
            contacts="count_if(coalesce(place, 0) = 0)",
            flags="sort_array(collect_set(flag))",
        )
    )


def monthly_activity(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Count customer contacts per activity and calendar month of the run season."""
    run_season_df = dated_customer_contacts(contacts, settings).filter(
        f"season = {settings.run_season}"
    )
    by_month_and_token = explode_tokens(run_season_df).groupBy(
        F.month("activity_date").alias("month_no"), "token"
    )
    return by_month_and_token.agg(*aliased_columns(contacts="count(*)"))


def contacts_by_party_type(contacts: DataFrame, settings: Settings) -> DataFrame:
    """Count contacts and distinct parties per month and party type (customer or retailer)."""
    is_customer = F.col("party_id").startswith(settings.customer_prefix)
    return (
        dated_contacts(contacts.filter(all_not_null("party_id")), settings)
        .groupBy(
            F.when(is_customer, "customer").otherwise("retailer").alias("party_type"),
            *aliased_columns(
                calendar_year="year(activity_date)", month_no="month(activity_date)"
            ),
            "season",
        )
        .agg(*aliased_columns(contacts="count(*)", parties="count(DISTINCT party_id)"))
    )


def contact_entry_counts(contacts: DataFrame) -> DataFrame:
    """Count occurrences and contacts for each raw semicolon-delimited entry, per source column."""
    # Each cell's entries are listed twice: as is to count occurrences, then deduplicated for contacts.
    return (
        contacts.unpivot([], [*CHANNELS, "other_notes"], "source_column", "cell")
        .filter(all_not_null("cell"))
        .selectExpr("source_column", "split(cell, ';') AS pieces")
        .selectExpr(
            "*", "size(pieces) AS typed", "pieces || array_distinct(pieces) AS listed"
        )
        .selectExpr("source_column", "typed", "posexplode(listed) AS (place, entry)")
        .groupBy("source_column", "entry")
        .agg(
            *aliased_columns(
                occurrences="count_if(place < typed)",
                contacts="count_if(place >= typed)",
            )
        )
    )
