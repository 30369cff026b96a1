"""Customer and retailer feature tables, with one row per entity and season.

Every feature is a column expression over the entity's history, so none needs a join or a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions import lags
from resow.functions.sql import array_sql, aliased_columns
from resow.operators.history import CUSTOMER, EntitySpec, previous_season_features
from resow.operators.lines import purchases
from resow.operators.packing import LABEL
from resow.scaling.quantiles import exact_quantiles
from resow.storage.scratch import materialize


def lag_panel(
    history: DataFrame, entity: EntitySpec, seasons: Sequence[int], settings: Settings
) -> DataFrame:
    """Return the lagged measures and the label, if any, for each entity in each of ``seasons``."""
    lag_df = _build_lag_rows(history, entity, seasons, settings)
    return lag_df.drop(*(f"lag{k}" for k in lags.lag_numbers(settings)))


def history_summary(
    history: DataFrame, entity: EntitySpec, settings: Settings
) -> DataFrame:
    """Compute totals, means and maxima over prior seasons from a full history."""
    lag_df = _build_lag_rows(history, entity, settings.judged_seasons, settings)
    return lag_df.select(
        entity.key, "season", *aliased_columns(_summary_exprs(entity, settings))
    )


def entity_features(
    history: DataFrame, entity: EntitySpec, seasons: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute all features from a full history for ``seasons``, which may include the next season."""
    lag_df = _build_lag_rows(history, entity, seasons, settings)
    feature_exprs = (
        lags.trend_exprs(settings)
        | _summary_exprs(entity, settings)
        | _streak_exprs(entity, settings)
        | {name: f"lag1.{name}" for name in previous_season_features(entity, settings)}
    )
    return lag_df.select("*", *aliased_columns(feature_exprs)).drop(
        *(f"lag{k}" for k in lags.lag_numbers(settings))
    )


def with_size_tier(df: DataFrame, qty_col: str, settings: Settings) -> DataFrame:
    """Add the exact quartiles of ``qty_col`` over all rows, and each row's ``size_tier``.

    The tier is 0 below the lower quartile, 3 above the upper and 1 between them. This triggers
    an action on ``df``, so it should be cheap to recompute.
    """
    return assign_size_tiers(df, qty_col, compute_size_quartiles(df, qty_col), settings)


def compute_size_quartiles(df: DataFrame, qty_col: str) -> list[float | None]:
    """Compute the lower and upper quartiles used as size tier boundaries."""
    return exact_quantiles(df, qty_col, [0.25, 0.75])


def assign_size_tiers(
    df: DataFrame, qty_col: str, quartiles: Sequence[float | None], settings: Settings
) -> DataFrame:
    """Add the same columns as ``with_size_tier``, using precomputed quartiles."""
    q25, q75 = (F.lit(quartile).cast("double") for quartile in quartiles)
    is_middle_tier = (
        "true" if settings.inclusive_tiers else f"{qty_col} > q25 AND {qty_col} < q75"
    )
    tier_expr = f"CASE WHEN {qty_col} < q25 THEN 0 WHEN {qty_col} > q75 THEN 3 WHEN {is_middle_tier} THEN 1 END"
    return df.withColumns({"q25": q25, "q75": q75}).selectExpr(
        "*", f"{tier_expr} AS size_tier"
    )


def size_tiers(orders: DataFrame, settings: Settings) -> DataFrame:
    """Assign customer size tiers by previous-season quantity, pooling quartiles over all seasons."""
    previous_qty_df = (
        purchases(orders, settings)
        .filter(f"season < {settings.run_season}")
        .groupBy("customer_id", *aliased_columns(season="season + 1"))
        .agg(*aliased_columns(previous_qty="sum(qty)"))
    )
    return with_size_tier(materialize(previous_qty_df), "previous_qty", settings)


def customer_features(
    history: DataFrame, seasons: Sequence[int], settings: Settings
) -> DataFrame:
    """Compute customer features and size tiers from a materialized full history."""
    features_df = entity_features(history, CUSTOMER, seasons, settings)
    return with_size_tier(features_df, "qty_lag1", settings).drop("q25", "q75")


def _build_lag_rows(
    history: DataFrame, entity: EntitySpec, seasons: Sequence[int], settings: Settings
) -> DataFrame:
    """Explode histories by season, adding prior seasons as ``lagK`` structs and lagged measures."""
    history_fields = history.schema["history"].dataType.valueType.names
    measures = [
        name for name in ["lines", "qty", *entity.counts] if name in history_fields
    ]
    season_df = history.selectExpr(
        "*", f"explode(CAST({array_sql(map(str, seasons))} AS ARRAY<INT>)) AS season"
    )
    column_exprs = {
        f"lag{k}": f"history[season - {k}]" for k in lags.lag_numbers(settings)
    }
    if entity.labelled:
        season_df = season_df.filter("history[season - 1].lines > 0")
        column_exprs[LABEL] = "IF(history[season].lines > 0, 1, 0)"
    season_df = season_df.select("*", *aliased_columns(column_exprs)).drop("history")
    return season_df.select(
        "*", *aliased_columns(lags.lag_value_exprs(measures, settings))
    )


def _summary_exprs(entity: EntitySpec, settings: Settings) -> dict[str, str]:
    def sum_over_lags(measure: str) -> str:
        return lags.sum_sql(
            f"coalesce(lag{k}.{measure}, 0)" for k in lags.lag_numbers(settings)
        )

    if settings.whole_other_volume:
        other_volume = sum_over_lags("other_qty")
    elif entity.labelled:
        # Null unless the customer bought from other product groups in the previous season.
        other_volume = f"IF(lag1.other_lines > 0, {sum_over_lags('other_qty')}, NULL)"
    else:
        other_volume = sum_over_lags("other_lines")
    return lags.summary(entity.counts, settings) | {"other_volume": other_volume}


def _streak_exprs(entity: EntitySpec, settings: Settings) -> dict[str, str]:
    streak_col, transition_col = (
        ("current_streak", "lapse_count")
        if settings.recent_streaks
        else ("presence_streak", "arrival_count")
    )
    names = (
        ["longest_streak", streak_col, transition_col]
        if entity.labelled
        else ["longest_streak", streak_col]
    )
    streaks = lags.streak_exprs(entity.presence_lag, settings)
    return {name: streaks[name] for name in names}
