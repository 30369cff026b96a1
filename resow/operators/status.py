"""Customer status by season, and the company KPIs derived from it.

From their first purchase on, a customer has one of these statuses in each season:

* new: made their first purchase this season;
* retained: purchased in both this season and the previous one;
* regained: purchased again after a gap;
* churn: purchased in the previous season but not in this one;
* lapsed: purchased in neither.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import array_sql, growth_sql, aliased_columns
from resow.operators.lines import customer_sales, all_not_null, in_seasons, purchases
from resow.operators.seasons import season_volumes, pad_seasons

STATUSES = ("new", "retained", "regained", "churn")
LAPSED = "lapsed"

# Company metrics per status, mapping each output column suffix to its source column.
STATUS_METRICS = {
    "count": "customers",
    "qty": "volume",
    "mean": "mean_volume",
    "max": "max_volume",
    "min": "min_volume",
    "count_growth": "customers_growth",
    "qty_growth": "volume_growth",
}


def status_expr(buys: str, bought_last_season: str, is_first: str) -> str:
    """Build the CASE expression for customer status from three SQL predicates."""
    return f"""
        CASE WHEN {is_first} THEN 'new'
             WHEN {buys} THEN IF({bought_last_season}, 'retained', 'regained')
             ELSE IF({bought_last_season}, 'churn', '{LAPSED}') END"""


def customer_volumes(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per customer with the quantity purchased in each configured season."""
    return season_volumes(
        purchases(orders, settings), ["customer_id"], settings.seasons
    )


def explode_lifecycle_seasons(volumes: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Explode season volumes into one row per season, starting from the first purchase.

    Adds ``season``, ``first_season``, ``qty``, ``previous_qty``, ``status`` and
    ``previous_status``. A season may be omitted from ``seasons`` only if neither it nor the
    previous season has order lines.
    """

    def build_status_expr(lag: int) -> str:
        return status_expr(
            buys=f"get(volumes, place - {lag}) IS NOT NULL",
            bought_last_season=f"get(volumes, place - {lag + 1}) IS NOT NULL",
            is_first=f"season - {lag} = first_season",
        )

    first_season_clauses = (
        f"WHEN volumes[{i}] IS NOT NULL THEN {season}"
        for i, season in enumerate(seasons)
    )
    return (
        volumes.withColumn(
            "first_season", F.expr(f"CASE {' '.join(first_season_clauses)} END")
        )
        .selectExpr(
            "*", f"posexplode({array_sql(map(str, seasons))}) AS (place, season)"
        )
        .filter("season >= first_season")
        .select(
            "*",
            *aliased_columns(
                status=build_status_expr(0),
                previous_status=f"IF(season > first_season, {build_status_expr(1)}, NULL)",
                qty="coalesce(volumes[place], 0)",
                previous_qty="coalesce(get(volumes, place - 1), 0)",
            ),
        )
    )


def derive_statuses(volumes: DataFrame, seasons: Sequence[int]) -> DataFrame:
    """Return the new, retained, regained and churned rows for every season except the first.

    The first season is excluded because there is no earlier history to identify new customers.
    """
    keys = [column for column in volumes.columns if column != "volumes"]
    return (
        explode_lifecycle_seasons(volumes, seasons)
        .filter(f"season > {seasons[0]} AND status <> '{LAPSED}'")
        .selectExpr(*keys, "season", "status", "qty", "previous_qty")
    )


def status_totals(status_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate customers and volume by season and status; churn uses prior-season quantity."""
    volume_expr = "IF(status = 'churn', previous_qty, qty)"
    return status_df.groupBy(*by, "season", "status").agg(
        *aliased_columns(
            customers="count(*)",
            volume=f"sum({volume_expr})",
            mean_volume=f"avg({volume_expr})",
            max_volume=f"max({volume_expr})",
            min_volume=f"min({volume_expr})",
        )
    )


def company_kpis(volumes: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per season with per-status metrics, their growth and the churn ratios."""
    totals = status_totals(derive_statuses(volumes, settings.seasons)).select(
        "*",
        *aliased_columns(
            {
                f"{metric}_growth": growth_sql(metric, "status")
                for metric in ("customers", "volume")
            }
        ),
    )
    map_entry = f"struct(status, struct({', '.join(STATUS_METRICS.values())}))"
    by_status = f"map_from_entries(collect_list(IF(status IS NULL, NULL, {map_entry})))"
    metric_exprs = {
        f"{status}_{suffix}": f"by_status['{status}'].{source_col}"
        for status in STATUSES
        for suffix, source_col in STATUS_METRICS.items()
    }
    active_count = "coalesce(new_count, 0) + coalesce(retained_count, 0) + coalesce(regained_count, 0)"
    return (
        pad_seasons(totals, settings.seasons)
        .groupBy("season")
        .agg(*aliased_columns(by_status=by_status))
        .select("season", *aliased_columns(metric_exprs))
        .selectExpr(
            "*",
            "churn_count / retained_count AS churn_vs_retained",
            f"try_divide(churn_count, {active_count}) AS churn_vs_others",
        )
    )


def product_group_totals(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute status totals per product group, deriving statuses from that group's purchases."""
    keys = ["product_group", "customer_id"]
    purchase_lines = orders.filter("qty > 0").filter(
        all_not_null(*keys) & in_seasons(settings.seasons)
    )
    volumes = season_volumes(purchase_lines, keys, settings.seasons)
    return status_totals(derive_statuses(volumes, settings.seasons), ["product_group"])


def export_totals(loaded_orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute status totals separately for each export, up to its own ``run_season``."""
    purchase_lines = customer_sales(loaded_orders, settings).filter(
        f"season BETWEEN {settings.first_season} AND run_season"
    )
    # Safe to collect to the driver: loaded seasons have four digits, which bounds the set's size.
    observed_seasons = purchase_lines.agg(F.collect_set("season")).first()[0]
    seasons = sorted(
        {
            settings.first_season,
            *observed_seasons,
            *(season + 1 for season in observed_seasons),
        }
    )
    volumes = season_volumes(purchase_lines, ["run_season", "customer_id"], seasons)
    return status_totals(
        derive_statuses(volumes, seasons).filter("season <= run_season"), ["run_season"]
    )
