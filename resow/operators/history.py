"""Sales histories with one row per entity (customer or retailer).

Order lines are aggregated into one profile per season, and each entity's profiles are collected
into ``history``, a map from season to measures. The map has at most one entry per configured
season, regardless of how many order lines the entity has.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from resow.config import Settings
from resow.functions.sql import array_sql, aliased_columns
from resow.operators.lines import all_not_null, in_seasons, sales
from resow.operators.profiles import (
    FAVOURITE_DIMENSIONS,
    TERRITORY_DIMENSIONS,
    prepare_profile_lines,
    season_profile,
)
from resow.scaling.grouping import sorted_aggregate, summarize_by
from resow.scaling.hot_keys import HotKeys


class EntitySpec(NamedTuple):
    """Feature configuration for an entity type (customer or retailer)."""

    key: str
    # Dimensions that get a distinct count per season.
    counted: tuple[str, ...]
    favourites: tuple[str, ...]
    # The lag at which the presence streak ends.
    presence_lag: int
    # Whether rows are limited to seasons following an active one and carry a repurchase label.
    labelled: bool
    # Whether most entities have few enough order lines to be best aggregated in a single shuffle.
    mostly_small: bool

    @property
    def counts(self) -> list[str]:
        return [f"{dim}s" for dim in self.counted]


CUSTOMER = EntitySpec(
    "customer_id",
    counted=("product", "retailer"),
    favourites=FAVOURITE_DIMENSIONS,
    presence_lag=2,
    labelled=True,
    mostly_small=True,
)
# For customers whose lines are already bucketed, or too numerous to shuffle without pre-aggregation.
PREPARTITIONED_CUSTOMER = CUSTOMER._replace(mostly_small=False)
RETAILER = EntitySpec(
    "retailer_id",
    counted=("product", "customer"),
    favourites=(),
    presence_lag=3,
    labelled=False,
    mostly_small=True,
)


def volume_history(
    orders: DataFrame, trader: EntitySpec, settings: Settings
) -> DataFrame:
    """Return each entity's line count and quantity by season, pre-aggregated before one shuffle."""
    entries = (
        f"{s}, struct(count_if(season = {s}) AS lines, sum(IF(season = {s}, qty, NULL)) AS qty)"
        for s in settings.seasons
    )
    lines = _filter_entity_lines(sales(orders, settings), trader, settings)
    return lines.groupBy(trader.key).agg(
        *aliased_columns(history=f"map({', '.join(entries)})")
    )


def sales_history(
    orders: DataFrame, trader: EntitySpec, settings: Settings
) -> DataFrame:
    """Return each entity's line count, quantity and distinct counts by season."""
    lines = _filter_entity_lines(sales(orders, settings), trader, settings)
    measures = {name: name for name in ["lines", "qty", *trader.counts]}
    return _build_history(lines, trader, measures, settings, trader.counted)


def full_history(
    orders: DataFrame,
    trader: EntitySpec,
    settings: Settings,
    with_traits: bool = True,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return each entity's sales by season, with other product groups and optional profile features.

    Pass precomputed hot keys as ``hot`` to skip the scan that detects them.
    """
    lines = _filter_entity_lines(orders.filter("qty > 0"), trader, settings)
    measures = {
        name: name
        for name in ["lines", "qty", "other_lines", "other_qty", *trader.counts]
    }
    if not with_traits:
        return _build_history(
            lines, trader, measures, settings, trader.counted, hot=hot
        )
    measures |= previous_season_features(trader, settings)
    dimensions = tuple(dict.fromkeys(trader.counted + trader.favourites))
    if settings.territory_by_frequency:
        return _build_history(
            lines,
            trader,
            measures,
            settings,
            dimensions + TERRITORY_DIMENSIONS,
            hot=hot,
        )
    return _build_history(
        lines,
        trader,
        measures,
        settings,
        dimensions,
        greatest_only=TERRITORY_DIMENSIONS,
        hot=hot,
    )


def history_to_volumes(history: DataFrame, settings: Settings) -> DataFrame:
    """Convert customer histories to season volumes, so statuses can be derived without order lines."""
    volumes_expr = array_sql(f"history[{season}].qty" for season in settings.seasons)
    return history.select(CUSTOMER.key, *aliased_columns(volumes=volumes_expr))


def previous_season_features(trader: EntitySpec, settings: Settings) -> dict[str, str]:
    """Map each feature that uses only the previous season to its season profile column."""
    territory_prefix = "modal" if settings.territory_by_frequency else "greatest"
    favourite_prefix = "top" if settings.favourites_by_volume else "greatest"
    feature_cols = {"mean_days": "mean_days", "max_days": "max_days"}
    feature_cols |= {
        f"main_{dim}": f"{territory_prefix}_{dim}" for dim in TERRITORY_DIMENSIONS
    }
    for dim in trader.favourites:
        feature_cols |= {
            f"fav_{dim}": f"{favourite_prefix}_{dim}",
            f"fav_{dim}_qty": f"top_{dim}_qty",
        }
    return feature_cols


def _filter_entity_lines(
    lines: DataFrame, trader: EntitySpec, settings: Settings
) -> DataFrame:
    return lines.filter(all_not_null(trader.key) & in_seasons(settings.seasons))


def _build_history(
    lines: DataFrame,
    trader: EntitySpec,
    measures: Mapping[str, str],
    settings: Settings,
    dimensions: Sequence[str],
    greatest_only: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Build one row per entity with focus-group lines; ``history`` maps seasons to measures."""
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    history_expr = (
        f"map_from_entries(collect_list(struct(season, struct({struct_fields}))))"
    )

    def aggregate_history(df: DataFrame) -> DataFrame:
        profile = season_profile(df, [trader.key], dimensions, greatest_only)
        return sorted_aggregate(
            profile, [trader.key], {"history": history_expr, "lines": "sum(lines)"}
        )

    lines = prepare_profile_lines(lines, [trader.key], settings)
    history_df = (
        summarize_by(lines, trader.key, aggregate_history, hot)
        if trader.mostly_small
        else aggregate_history(lines)
    )
    return history_df.filter("lines > 0").drop("lines")
