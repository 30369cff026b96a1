"""Idempotent jobs that maintain the store's customer tables one season at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.operators.ledger import customer_ledger, customer_season_totals, roll_ledger
from resow.storage.store import Store

TOTALS = "customer_totals"
LEDGER = "customer_ledger"


def load_totals(
    store: Store,
    orders: DataFrame,
    settings: Settings,
    load_no: int,
    season: int | None = None,
) -> DataFrame:
    """Overwrite customer totals for one season, or all seasons in ``orders``; return the table."""
    table = store.table(TOTALS, "season")
    totals = customer_season_totals(orders, settings).withColumn(
        "load_no", F.lit(load_no)
    )
    if season is None:
        table.replace(totals)
    else:
        table.replace(totals.filter(F.col("season") == season), partitions=[(season,)])
    return table.read()


def initialize_ledger(store: Store, orders: DataFrame, settings: Settings) -> None:
    """Build the customer ledger as of the run season from the full order history, and store it."""
    store.write(LEDGER, settings.run_season, customer_ledger(orders, settings))


def close_season(store: Store, orders: DataFrame, settings: Settings) -> DataFrame:
    """Merge the run season's order lines into the ledger and return the stored result.

    The merge always starts from the previous season's ledger, so reruns never double-count.
    """
    season = settings.run_season
    store.write(
        LEDGER, season, roll_ledger(store.read(LEDGER, season - 1), orders, settings)
    )
    return store.read(LEDGER, season)


def update_ledger(store: Store, orders: DataFrame, settings: Settings) -> DataFrame:
    """Update and return the ledger: incrementally if last season's exists, otherwise in full."""
    if settings.run_season - 1 in store.seasons(LEDGER):
        return close_season(store, orders, settings)
    initialize_ledger(store, orders, settings)
    return store.read(LEDGER, settings.run_season)
