"""Seasonal train, predict and campaigns jobs. They share state only through the store."""

import logging
import re
import time
from collections.abc import Callable
from contextlib import suppress
from hashlib import sha256
from typing import Protocol

from pyspark.sql import DataFrame

from resow.config import DEFAULTS, Settings
from resow.model.classifier import RetentionModel, TrainingSet
from resow.operators.campaigns import campaign_fact
from resow.operators.contacts import monthly_activity
from resow.operators.datasets import (
    Shares,
    build_customer_histories,
    scoring_dataset,
    training_dataset,
)
from resow.operators.report import campaign_report, fact_totals
from resow.operators.territories import market_size
from resow.session import limit_codegen_method_size, run_concurrently
from resow.sources.tables import Tables, create_local_df
from resow.storage.files import Folder
from resow.storage.scratch import materialize, scratch_dir, staged
from resow.storage.store import PartitionedTable, ConcurrentWriteError, Store

FEATURES = "features"
MODEL = "model"
PREDICTIONS = "predictions"
REPORT = "report"
SHEET = "feature_sheet"
SHEET_NOTE = "feature_sheet.txt"

log = logging.getLogger(__name__)


class Inputs(Protocol):
    """Job inputs, backed by a folder of tables or the files uploaded for the run season."""

    orders: DataFrame
    contacts: DataFrame
    market: DataFrame
    spellings: DataFrame
    shares: Shares


def train(
    inputs: Inputs, store: Store, settings: Settings, histories: DataFrame | None = None
) -> None:
    """Fit the run season's model on prior seasons and save it with its selected features."""
    orders, contacts = inputs.orders, inputs.contacts
    with limit_codegen_method_size(store.spark):
        training_df = training_dataset(
            orders, contacts, settings, inputs.shares, histories
        )
        fit_and_store(staged(training_df), store, settings)


def predict(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Predict whether each current customer will buy next season, and save under that season."""
    orders, contacts = inputs.orders, inputs.contacts
    scoring_settings = _scoring_settings(store, settings)
    with limit_codegen_method_size(store.spark):
        histories = histories_if_untrained(inputs, store, settings)
        model, scoring_df = run_concurrently(
            store.spark,
            lambda: get_or_train_model(inputs, store, settings, histories),
            lambda: scoring_dataset(
                orders, contacts, scoring_settings, inputs.shares, histories
            ),
        )
        store.write(
            PREDICTIONS, settings.next_season, model.predict(scoring_df), csv=True
        )


def campaigns(inputs: Inputs, store: Store, settings: Settings) -> None:
    """Write the run season's report on retention, penetration and campaign reach."""
    orders, contacts = inputs.orders, inputs.contacts
    fact_df = campaign_fact(orders, contacts, inputs.spellings, settings)
    totals, market, activity = run_concurrently(
        store.spark,
        lambda: materialize(fact_totals(fact_df, settings)),
        lambda: materialize(market_size(inputs.market, orders, settings)),
        lambda: materialize(monthly_activity(contacts, settings)),
    )
    store.write(
        REPORT, settings.run_season, campaign_report(totals, market, activity, settings)
    )


ACTIONS: dict[str, Callable[[Inputs, Store, Settings], None]] = {
    "train": train,
    "predict": predict,
    "campaigns": campaigns,
}


def run(
    action: str,
    season: int | str,
    inputs: Inputs,
    store: Store,
    settings: Settings = DEFAULTS,
) -> None:
    """Run one action for a run season. A rerun overwrites only that season's outputs."""
    if action not in ACTIONS:
        raise ValueError(
            f"unknown action {action!r}; choose one of {', '.join(ACTIONS)}"
        )
    start_time = time.monotonic()
    ACTIONS[action](inputs, store, settings.as_of(year(season)))
    log.info("%s for %s took %.1f s", action, season, time.monotonic() - start_time)


def year(season: int | str) -> int:
    """Parse a season as a four-digit year, raising ``ValueError`` for any other format."""
    if not re.fullmatch("[0-9]{4}", str(season)):
        raise ValueError(
            f"a season is named by a year of four digits, not by {season!r}"
        )
    return int(season)


def fit_and_store(
    training_df: DataFrame, store: Store, settings: Settings
) -> RetentionModel:
    """Fit the run season's model on a staged training table and save it with its features.

    The feature table is written to the model folder, which also references the CSV export to keep
    it from expiring. The folder is published in a single commit, so a failed run leaves the
    previous model and its features intact.
    """
    season = settings.run_season
    training = TrainingSet.prepare(training_df, season, settings)
    log.info(
        "fitting %d rows with %d flags",
        training.example_count,
        training.encoding.flags.count,
    )
    features_df = training.selection.reduce(training_df)
    with store.publishing(MODEL, season) as model_version:
        model, csv_version, _ = run_concurrently(
            store.spark,
            lambda: training.fit(settings.boosting),
            lambda: store_features_csv(features_df, store, season),
            lambda: _feature_table(model_version.folder).replace(features_df),
        )
        model_version.folder.write_text(SHEET_NOTE, csv_version)
        model_version.refer_to(store.versions(SHEET), csv_version)
        model.save(model_version.folder)
    return model


def store_features_csv(features_df: DataFrame, store: Store, run_season: int) -> str:
    """Write the selected features as CSV and return the version name."""
    return store.write(SHEET, run_season, features_df, csv=True)


def histories_if_untrained(
    inputs: Inputs, store: Store, settings: Settings
) -> DataFrame | None:
    """Build customer histories shared by training and scoring, or return None if a model exists."""
    if settings.run_season in store.seasons(MODEL):
        return None
    return build_customer_histories(
        inputs.orders, inputs.contacts, settings, inputs.shares
    )


def train_if_missing(
    inputs: Inputs, store: Store, settings: Settings, histories: DataFrame | None = None
) -> None:
    """Train the run season's model unless it exists or a concurrent run publishes it first."""
    while settings.run_season not in store.seasons(MODEL):
        with suppress(ConcurrentWriteError):
            train(inputs, store, settings, histories)


def resolve_model_store(
    tables: Tables, settings: Settings, store_dir: str | None
) -> Store:
    """Return the store at ``store_dir``, or a scratch store keyed by table state and settings."""
    if store_dir is None:
        cache_key = repr((tables.stamps("order_lines", "crm_contacts"), settings))
        store_dir = f"{scratch_dir(tables.spark)}/models-{sha256(cache_key.encode()).hexdigest()}"
    return Store(tables.spark, store_dir)


def get_or_train_model(
    inputs: Inputs, store: Store, settings: Settings, histories: DataFrame | None = None
) -> RetentionModel:
    """Load the run season's model, training it first if it does not exist."""
    train_if_missing(inputs, store, settings, histories)
    return read_model(store, settings.run_season)


def read_model(store: Store, run_season: int) -> RetentionModel:
    """Load the run season's model, raising an error if it does not exist."""
    return RetentionModel.load(store.folder(MODEL, run_season))


def read_features(store: Store, run_season: int) -> DataFrame:
    """Read the features of all seasons, limited to the columns of the run season's model."""
    return _feature_table(store.folder(MODEL, run_season)).read()


def read_model_with_features(
    store: Store, run_season: int, csv: bool = False
) -> tuple[RetentionModel, DataFrame]:
    """Load a model and the feature table (Parquet or CSV) from the same training run."""
    folder = store.folder(MODEL, run_season)
    if csv:
        features_df = store.read_version(SHEET, folder.read_text(SHEET_NOTE), csv=True)
    else:
        features_df = _feature_table(folder).read()
    return RetentionModel.load(folder), features_df


def read_predictions(store: Store, season: int) -> DataFrame:
    """Read the predictions for ``season``, which were made in the previous run season."""
    return store.read(PREDICTIONS, season, csv=True)


def read_report(store: Store, run_season: int) -> DataFrame:
    """Read the run season's campaign report."""
    return store.read(REPORT, run_season)


TABLE_READERS = {
    FEATURES: read_features,
    PREDICTIONS: read_predictions,
    REPORT: read_report,
}


def list_outputs(store: Store) -> DataFrame:
    """List stored outputs by season, with row counts for tables."""
    outputs = [(MODEL, season, None) for season in store.seasons(MODEL)]
    for name, reader in TABLE_READERS.items():
        seasons = store.seasons(MODEL if name == FEATURES else name)
        outputs += [(name, season, reader(store, season).count()) for season in seasons]
    return create_local_df(
        store.spark, outputs, "output string, stored_season int, row_count bigint"
    )


def _feature_table(model_folder: Folder) -> PartitionedTable:
    return PartitionedTable(model_folder / FEATURES, "season")


def _scoring_settings(store: Store, settings: Settings) -> Settings:
    """Apply the stored model's feature settings, if any, to avoid training/serving skew."""
    season = settings.run_season
    if season not in store.seasons(MODEL):
        return settings
    return settings.for_scoring(
        RetentionModel.load_settings(store.folder(MODEL, season))
    )
