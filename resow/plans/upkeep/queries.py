"""Queries that run jobs against a store and return the persisted results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resow import jobs, yearly
from resow.config import DEFAULTS, Settings
from resow.feature_table import FeatureTable
from resow.operators.datasets import training_dataset
from resow.scaling.hot_keys import get_shuffle_partitions
from resow.session import run_concurrently
from resow.sources.tables import Tables
from resow.sources.uploads import get_accepted_exports
from resow.storage.scratch import new_scratch_dir
from resow.storage.store import Store, open_store
from resow.upkeep import close_season, load_totals, initialize_ledger


def run_season_jobs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the train, predict and campaigns jobs for the run season and list the stored outputs.

    Each action reopens the data and store directories, as it would in a separate process.
    """
    store_root = store_dir or new_scratch_dir(spark, "store")

    def run_job(action: str) -> None:
        jobs.run(
            action,
            settings.run_season,
            Tables(spark, data_dir),
            Store(spark, store_root),
            settings,
        )

    run_job("train")
    run_concurrently(spark, lambda: run_job("predict"), lambda: run_job("campaigns"))
    return jobs.list_outputs(Store(spark, store_root))


def uploads_to_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store a model and predictions from uploaded files for each eligible run season.

    Each run season uses only its own order and contact exports. It is skipped unless its earlier
    seasons include both a retained and a churned customer. ``train_rows`` is the size of the
    model's training set, and ``qty`` is the customer's volume in the run season.
    """
    tables = Tables(spark, data_dir)
    store = open_store(spark, store_dir)
    return yearly.run_pipeline(
        get_accepted_exports(tables.uploads, tables.upload_lines), store, settings
    )


def replace_season(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
    interim_date: date | None = None,
) -> DataFrame:
    """Load interim customer totals for all seasons, then overwrite the run season with final ones.

    The interim load covers orders through ``interim_date``, which defaults to March 31 of the run
    season. ``load_no`` identifies which of the two loads wrote each row.
    """
    orders = Tables(spark, data_dir).orders
    store = open_store(spark, store_dir)
    cutoff = interim_date or date(settings.run_season, 3, 31)
    load_totals(
        store, orders.filter(F.col("order_date") <= cutoff), settings, load_no=1
    )
    return load_totals(store, orders, settings, load_no=2, season=settings.run_season)


def season_rollover(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Initialize the customer ledger as of the previous season, then close the run season.

    The close is incremental: it reads only the run season's order lines and produces the same
    ledger as a full rebuild.
    """
    orders = Tables(spark, data_dir).orders
    store = open_store(spark, store_dir)
    initialize_ledger(store, orders, settings.as_of(settings.run_season - 1))
    return close_season(store, orders, settings)


def refresh_customer_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
    interim_date: date | None = None,
) -> DataFrame:
    """Store customer features from the interim orders, then merge in the remaining order lines.

    The interim load covers orders through ``interim_date``, which defaults to March 31 of the run
    season. Undated lines go into the final load. Only customers affected by that load (``touched``)
    are recomputed, and the stored table matches a full rebuild. The ``old_`` columns hold the
    pre-merge values.
    """
    orders = Tables(spark, data_dir).orders
    feature_table = FeatureTable(open_store(spark, store_dir), settings)
    cutoff = interim_date or date(settings.run_season, 3, 31)
    is_interim = (F.col("order_date") <= cutoff).eqNullSafe(True)
    feature_table.merge(orders.filter(is_interim), "interim")
    feature_table.merge(orders.filter(~is_interim), "final")
    return feature_table.effect_of("final")


def bucketed_training_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write orders and contacts bucketed by customer, and build the training dataset from them.

    The result matches ``training_dataset``, but customer histories and flags are built and joined
    without a shuffle. To persist a bucketed copy for later jobs, use ``resow bucket``.
    """
    bucketed_dir = new_scratch_dir(spark, "bucketed")
    tables = Tables(spark, data_dir).save_bucketed(
        bucketed_dir, get_shuffle_partitions(spark)
    )
    return training_dataset(tables.orders, tables.contacts, settings, tables.shares)
