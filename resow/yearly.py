"""End-to-end yearly pipeline, from raw exports to a stored model and next season's predictions."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

from resow import jobs
from resow.config import Settings
from resow.functions.sql import aliased_columns
from resow.operators.lines import purchases
from resow.operators.status import customer_volumes, derive_statuses
from resow.session import map_concurrently
from resow.sources.exports import load_exports
from resow.sources.inbox import UploadedTables
from resow.sources.schemas import CONTACTS, ORDERS
from resow.sources.tables import create_local_df
from resow.sources.uploads import Exports, store_exports, read_stored_exports
from resow.storage.store import Store

FORECAST_SCHEMA = (
    "run_season int, customer_id string, season int, qty double, train_rows bigint,"
    " prediction int, probability double"
)

log = logging.getLogger(__name__)


def run_pipeline(
    accepted_exports: Exports, store: Store, settings: Settings
) -> DataFrame:
    """Store and load the exports, train and predict per run season, and union the forecasts."""
    store_exports(store, accepted_exports)
    stored_exports = read_stored_exports(store)
    load_exports(store, stored_exports)
    order_seasons, contact_seasons = (
        {file.run_season for file in stored_exports.only(kind).files}
        for kind in (ORDERS, CONTACTS)
    )
    seasons = sorted(
        s for s in order_seasons & contact_seasons if s >= settings.first_season
    )
    forecasts = map_concurrently(
        store.spark, lambda season: run_season(store, settings.as_of(season)), seasons
    )
    return reduce(
        DataFrame.unionByName,
        forecasts,
        create_local_df(store.spark, [], FORECAST_SCHEMA),
    )


def run_season(store: Store, settings: Settings) -> DataFrame:
    """Train and predict on a run season's exports; return no rows unless both classes occur."""
    inputs = UploadedTables(store, settings.run_season)
    statuses = derive_statuses(
        customer_volumes(inputs.orders, settings), settings.seasons
    )
    train_df = statuses.filter(f"previous_qty > 0 AND season < {settings.run_season}")
    train_count, retained_count = train_df.selectExpr(
        "count(*)", "count_if(qty > 0)"
    ).first()
    if not 0 < retained_count < train_count:
        log.warning(
            "skipping %d: its exports do not show both outcomes", settings.run_season
        )
        return create_local_df(store.spark, [], FORECAST_SCHEMA)

    jobs.train(inputs, store, settings)
    jobs.predict(inputs, store, settings)
    season_purchases = purchases(inputs.orders, settings).filter(
        f"season = {settings.run_season}"
    )
    volumes = season_purchases.groupBy("customer_id").agg(
        *aliased_columns(qty="sum(qty)")
    )
    return (
        jobs.read_predictions(store, settings.next_season)
        .join(volumes, "customer_id")
        .selectExpr(
            "*", f"{settings.run_season} AS run_season", f"{train_count}L AS train_rows"
        )
    )
