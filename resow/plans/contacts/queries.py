"""Queries for CRM contact activity and order attribution."""

from pyspark.sql import DataFrame, SparkSession

from resow.config import DEFAULTS, Settings
from resow.operators import attribution, contacts
from resow.sources.tables import Tables


def activity_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the contact activities and their channels for each customer and season.

    Free-text activity lists are cleaned and tokenized, and placeholders are dropped. Each flag
    combines a channel and a token in the format used by the model.
    """
    return contacts.activity_flags(Tables(spark, data_dir).contacts, settings)


def monthly_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each activity's distribution over the calendar months of the run season.

    A contact counts once per activity, even if it lists that activity under multiple channels.
    """
    return contacts.monthly_activity(Tables(spark, data_dir).contacts, settings)


def contacts_by_party_type(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate contacts by month and party type (farm or retailer).

    The party ID prefix determines the type. Contacts without a valid date are excluded.
    """
    return contacts.contacts_by_party_type(Tables(spark, data_dir).contacts, settings)


def contact_entry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw free-text CRM entries to help find typos and placeholders.

    Values are split on every semicolon, without trimming or cleaning.
    """
    return contacts.contact_entry_counts(Tables(spark, data_dir).contacts)


def contact_order_sequence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each sale to the customer's earlier and later contacts in the same season.

    ``after_order`` is 1 for a contact on or after the order date. A sale with no contacts produces
    one row with a null ``after_order``.
    """
    tables = Tables(spark, data_dir)
    return attribution.contact_order_sequence(tables.orders, tables.contacts, settings)


def last_contact_before_order(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest contact as of each customer's first order of a season.

    Same-day contacts and contacts from earlier seasons are included. ``tokens`` lists all
    activities on the contact date.
    """
    tables = Tables(spark, data_dir)
    return attribution.last_contact_before_order(
        tables.orders, tables.contacts, settings
    )


def campaign_retention_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare customer retention rates with and without each campaign.

    Lift is the retention rate of last season's buyers who were reached, divided by that of those
    who were not. Staff choose whom to contact, so lift does not imply causation.
    """
    tables = Tables(spark, data_dir)
    return attribution.campaign_retention_lift(tables.orders, tables.contacts, settings)


def prospect_conversion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count contacted prospects that converted to customers, by activity and season.

    A prospect is a contacted farm with no purchase in an earlier season.
    """
    tables = Tables(spark, data_dir)
    return attribution.prospect_conversion(tables.orders, tables.contacts, settings)
