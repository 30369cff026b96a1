"""Persisted customer tables that are updated incrementally, one season at a time."""

from pyspark.sql import DataFrame

from resow.config import Settings
from resow.functions.lags import sum_sql
from resow.functions.sql import aliased_columns
from resow.operators.lines import customer_sales
from resow.operators.status import (
    customer_volumes,
    explode_lifecycle_seasons,
    status_expr,
)


def customer_season_totals(orders: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the line count and quantity sold per customer and season."""
    by_season = customer_sales(orders, settings).groupBy("customer_id", "season")
    return by_season.agg(*aliased_columns(lines="count(*)", qty="sum(qty)"))


def customer_ledger(orders: DataFrame, settings: Settings) -> DataFrame:
    """Build the ledger from all seasons' order lines: one row per customer as of the run season."""
    volumes_desc = [
        (f"volumes[{i}]", season) for i, season in enumerate(settings.seasons)
    ][::-1]
    last_season_cases = " ".join(
        f"WHEN {qty} IS NOT NULL THEN {season}" for qty, season in volumes_desc
    )
    streak_cases = " ".join(
        f"WHEN {qty} IS NULL THEN {streak}"
        for streak, (qty, _) in enumerate(volumes_desc)
    )
    return (
        explode_lifecycle_seasons(customer_volumes(orders, settings), settings.seasons)
        .filter(f"season = {settings.run_season}")
        .select(
            "customer_id",
            "first_season",
            *aliased_columns(
                last_season=f"CASE {last_season_cases} END",
                active_seasons=sum_sql(
                    f"int({qty} IS NOT NULL)" for qty, _ in volumes_desc
                ),
                total_qty=sum_sql(
                    f"coalesce({qty}, 0)" for qty, _ in reversed(volumes_desc)
                ),
                streak=f"CASE {streak_cases} ELSE {len(volumes_desc)} END",
            ),
            "status",
        )
    )


def roll_ledger(ledger: DataFrame, orders: DataFrame, settings: Settings) -> DataFrame:
    """Incrementally update the previous season's ledger using only the run season's order lines."""
    season = settings.run_season
    season_totals = customer_season_totals(
        orders.filter(f"season = {season}"), settings
    )
    return ledger.join(
        season_totals.select("customer_id", "qty"), "customer_id", "full"
    ).select(
        "customer_id",
        *aliased_columns(
            first_season=f"coalesce(first_season, {season})",
            last_season=f"IF(qty IS NULL, last_season, {season})",
            active_seasons="coalesce(active_seasons, 0) + int(qty IS NOT NULL)",
            total_qty="coalesce(total_qty, 0) + coalesce(qty, 0)",
            streak="IF(qty IS NULL, 0, coalesce(streak, 0) + 1)",
            status=status_expr(
                buys="qty IS NOT NULL",
                bought_last_season=f"last_season = {season - 1}",
                is_first="first_season IS NULL",
            ),
        ),
    )
