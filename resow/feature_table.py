"""Persisted customer feature table, updated incrementally from new and late-arriving order lines.

Each load appends two datasets in one commit: its order lines, reduced to what the features need,
and all feature rows of the affected customers, recomputed from their old and new lines. Readers
take each customer's rows from the latest load that has any (merge-on-read), so a load shuffles and
writes data only for the affected customers.

Size tiers depend on all customers, so they are not stored per row. Instead, each commit records the
quartiles of the whole table, and tiers are assigned at read time.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import aliased_columns
from resow.operators.features import (
    assign_size_tiers,
    compute_size_quartiles,
    entity_features,
)
from resow.operators.history import CUSTOMER, full_history
from resow.operators.lines import all_not_null, in_seasons
from resow.operators.packing import (
    NON_MEASURE_COLUMNS,
    KEYS,
    LABEL,
    MEASURES,
    pack_measures,
    select_measures_expr,
)
from resow.scaling.grouping import dealt
from resow.scaling.key_sets import KeySet
from resow.scaling.lookup import Lookup
from resow.storage.commits import Commit
from resow.storage.store import NotStoredError, Store, Versions

NAME = "customer_features"
LINES, ROWS = "part=lines", "part=rows"
STATE_FILE = "_state.json"
# Compact the table after this many loads to keep reads cheap.
COMPACT_AFTER = 16
# Order line columns required to compute features.
LINE_COLUMNS = (
    *("customer_id", "retailer_id", "product", "product_group"),
    *("order_date", "season", "qty", "sales_region", "sales_area"),
)
# The settings that the stored rows depend on.
FEATURE_SETTING_NAMES = (
    *("first_season", "run_season", "season_start_month", "focus_group", "lags"),
    *(
        "favourites_by_volume",
        "territory_by_frequency",
        "whole_other_volume",
        "recent_streaks",
    ),
)


class State(NamedTuple):
    """Table-level metadata stored with each commit."""

    rules: dict[str, Any]
    # Maps each load name to the number of the commit that merged it.
    loads: dict[str, int]
    quartiles: Sequence[float | None]


class FeatureTable:
    """Customer features equivalent to a full recompute over all merged lines, in any load order."""

    def __init__(self, store: Store, settings: Settings):
        self.versions = Versions(store.root / f"{NAME}_{settings.run_season}", "part")
        self.settings = settings

    def merge(self, lines: DataFrame, load: str) -> bool:
        """Merge order lines as a named load. Return False if that load was already merged.

        The merge is atomic for readers. If two loads are merged concurrently, one fails with
        ``ConcurrentWriteError`` and can be retried.
        """
        base = self.versions.log.head()
        state = self._state(base)
        if load in state.loads:
            return False
        if len(base.paths(ROWS)) >= COMPACT_AFTER:
            base = self._compact(base)

        is_eligible = (
            all_not_null(CUSTOMER.key)
            & in_seasons(self.settings.seasons)
            & (F.col("qty") > 0)
        )
        with self.versions.begin(appends=True, base=base) as transaction:
            lines_output = transaction.into(LINES)
            features_output = transaction.into(ROWS)
            lines_output.write(lines.filter(is_eligible).select(*LINE_COLUMNS))
            features_output.write(self._rebuilt(self._read([lines_output.path]), base))
            quartiles = compute_size_quartiles(
                self._latest([*base.paths(ROWS), features_output.path]), "size"
            )
            new_state = State(
                state.rules, state.loads | {load: base.number + 1}, quartiles
            )
            transaction.version.write_text(STATE_FILE, json.dumps(new_state._asdict()))
        return True

    def loads(self) -> list[str]:
        """Return the names of the merged loads, oldest first."""
        return list(self._state(self.versions.log.head()).loads)

    def read(self, after_load: str | None = None) -> DataFrame:
        """Read the packed feature rows from the latest snapshot, or as of the given load."""
        commit = self._commit(after_load)
        df = self._latest(commit.paths(ROWS))
        df = assign_size_tiers(df, "size", self._state(commit).quartiles, self.settings)
        return df.select(
            *(column for column in NON_MEASURE_COLUMNS if column in df.columns),
            MEASURES,
        )

    def effect_of(self, load: str) -> DataFrame:
        """Return the snapshot as of a load, with columns showing what the load changed.

        ``touched`` is 1 for rows of affected customers. ``old_is_active`` and ``old_qty_lag1`` hold
        the label and previous season's quantity before the load, or null for inserted rows.
        """
        commit = self._commit(load)
        *previous_paths, load_path = commit.paths(ROWS)
        recomputed_df = self._read([load_path])
        previous_df = (
            self._latest(previous_paths)
            if previous_paths
            else recomputed_df.filter("false")
        )
        superseded_df = KeySet.of(recomputed_df, CUSTOMER.key).keep(previous_df)
        changes_df = Lookup.of(
            superseded_df.select(*KEYS, F.struct(LABEL, "size").alias("old"))
        ).join_to(recomputed_df.select(*KEYS, F.lit(1).alias("touched")), KEYS)
        snapshot_df = self.read(load)
        size_sql = f"{select_measures_expr(snapshot_df, ['qty_lag1'])}[0]"
        change_columns = aliased_columns(
            touched="coalesce(touched, 0)",
            old_is_active=f"IF(touched = 1, old.{LABEL}, {LABEL})",
            old_qty_lag1=f"IF(touched = 1, old.size, {size_sql})",
        )
        return (
            Lookup.of(changes_df)
            .join_to(snapshot_df, KEYS)
            .select(*snapshot_df.columns, *change_columns)
        )

    def _rebuilt(self, lines: DataFrame, base: Commit) -> DataFrame:
        """Recompute all feature rows for the customers in ``lines``, adding ``size`` for tiering."""
        if base.number:
            existing_lines = KeySet.of(lines, CUSTOMER.key).keep(
                self._read(base.paths(LINES))
            )
            lines = lines.unionByName(existing_lines)
        history = full_history(lines, CUSTOMER, self.settings)
        seasons = self.settings.judged_seasons
        features_df = pack_measures(
            entity_features(history, CUSTOMER, seasons, self.settings)
        )
        return features_df.withColumn(
            "size", F.expr(f"{select_measures_expr(features_df, ['qty_lag1'])}[0]")
        )

    def _latest(self, paths: Sequence[str]) -> DataFrame:
        """Return the latest row per key. The first version holds most rows, so it is only filtered."""
        if len(paths) < 2:
            return self._read(paths)
        updates_df = self.versions.read(paths[1:])
        updated_keys = KeySet.of(updates_df, CUSTOMER.key)
        if len(paths) > 2:
            version_rank = F.row_number().over(
                Window.partitionBy(*KEYS).orderBy(F.desc("version"))
            )
            updates_df = dealt(updates_df, CUSTOMER.key, updates_df.count())
            updates_df = updates_df.withColumn("age", version_rank).filter("age = 1")
        return updated_keys.drop(self._read(paths[:1])).unionByName(
            updates_df.drop("version", "age")
        )

    def _compact(self, base: Commit) -> Commit:
        with self.versions.begin(base=base) as transaction:
            transaction.into(LINES).write(self._read(base.paths(LINES)))
            transaction.into(ROWS).write(self._latest(base.paths(ROWS)))
            transaction.version.write_text(
                STATE_FILE, json.dumps(self._state(base)._asdict())
            )
        return self.versions.log.read(base.number + 1)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self.versions.read(paths).drop("version")

    def _commit(self, load: str | None) -> Commit:
        head = self.versions.log.head()
        if load is None:
            return head
        loads = self._state(head).loads
        if load not in loads:
            raise NotStoredError(
                f"no load {load!r} was merged into {self.versions.folder.path}"
            )
        commit = self.versions.log.read(loads[load])
        for path in commit.paths(ROWS):
            self.versions.require(path)
        return commit

    def _state(self, commit: Commit) -> State:
        feature_settings = {
            name: value
            for name, value in asdict(self.settings).items()
            if name in FEATURE_SETTING_NAMES
        }
        if not commit.number:
            return State(feature_settings, {}, [None, None])
        state = State(
            **json.loads((self.versions.folder / commit.version).read_text(STATE_FILE))
        )
        if state.rules != feature_settings:
            raise ValueError(
                f"{self.versions.folder.path} was built with {state.rules}; use another store"
            )
        return state
