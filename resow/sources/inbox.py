"""Ingest files into a store and read a run season's files back as job inputs."""

import logging
import re

from pyspark.sql import DataFrame

from resow.functions.dates import format_date
from resow.sources.exports import (
    read_validated_lines,
    load_exports,
    get_typed_lines,
    count_lines_by_verdict,
)
from resow.sources.schemas import (
    CONTACTS,
    EXPORT_KINDS,
    ORDERS,
    TABLE_SCHEMAS,
    ExportKind,
)
from resow.sources.tables import read_sheet, create_local_df
from resow.sources.uploads import read_export_file, store_exports, read_stored_exports
from resow.storage.store import NotStoredError, Store

SHEETS = ("market_size", "state_spellings")
UPLOAD_KINDS = (*EXPORT_KINDS, *SHEETS)

log = logging.getLogger(__name__)


def upload_file(store: Store, kind: str, run_season: int, path: str) -> DataFrame:
    """Replace the stored file for a kind and run season, and return one row of line counts."""
    if kind not in UPLOAD_KINDS:
        raise ValueError(
            f"unknown kind {kind!r}; choose one of {', '.join(UPLOAD_KINDS)}"
        )
    if not re.search(r"\.csv\Z", path, re.IGNORECASE | re.ASCII):
        raise ValueError(f"only .csv files can be uploaded, not {path!r}")
    if kind in SHEETS:
        store.write(kind, run_season, read_sheet(store.spark, path, kind))
        return store.read(kind, run_season).selectExpr("count(*) AS loaded")
    export_kind = EXPORT_KINDS[kind]
    store_exports(store, read_export_file(store.spark, path, export_kind, run_season))
    stored_exports = read_stored_exports(store, kind, run_season)
    load_exports(store, stored_exports)
    return count_lines_by_verdict(
        stored_exports, read_validated_lines(store, export_kind, run_season)
    )


class UploadedTables:
    """The tables uploaded for a run season. Sheets fall back to the latest earlier run season."""

    # Uploads are not bucketed by customer.
    shares = None

    def __init__(self, store: Store, run_season: int):
        self.store = store
        self.run_season = run_season

    @property
    def orders(self) -> DataFrame:
        return self._export(ORDERS)

    @property
    def contacts(self) -> DataFrame:
        return self._export(CONTACTS)

    @property
    def market(self) -> DataFrame:
        return self._sheet("market_size")

    @property
    def spellings(self) -> DataFrame:
        try:
            return self._sheet("state_spellings")
        except NotStoredError:
            log.warning(
                "no state_spellings were uploaded, so each spelling counts as a state"
            )
            return create_local_df(
                self.store.spark, [], TABLE_SCHEMAS["state_spellings"]
            )

    def save_as_tables(self, data_dir: str) -> None:
        """Write the uploads to a new directory as Parquet tables that any query can read."""
        tables = {
            "order_lines": self.orders.withColumn(
                "order_date", format_date("order_date")
            ),
            "crm_contacts": self.contacts.withColumn(
                "activity_date", format_date("activity_date")
            ),
            "market_size": self.market,
            "state_spellings": self.spellings,
        }
        for name, df in tables.items():
            df.write.parquet(f"{data_dir}/{name}.parquet")

    def _export(self, kind: ExportKind) -> DataFrame:
        validated_df = read_validated_lines(self.store, kind, self.run_season)
        return get_typed_lines(validated_df, kind).drop("line_id", "run_season")

    def _sheet(self, name: str) -> DataFrame:
        eligible_seasons = [
            season for season in self.store.seasons(name) if season <= self.run_season
        ]
        return self.store.read(name, max(eligible_seasons, default=self.run_season))
