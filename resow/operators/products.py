"""Product metrics by season: lifecycle, reach and top territories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import aliased_columns
from resow.operators.lines import all_not_null, in_seasons, purchases, sales
from resow.operators.profiles import DIMENSIONS, prepare_profile_lines, season_profile
from resow.operators.seasons import fill_missing_entity_seasons, season_volumes
from resow.scaling.grouping import summarize_by
from resow.storage.scratch import materialize

# Maps each reach metric to the ID column used for its distinct count.
REACH_COLUMNS = {
    "customers": "customer_id",
    "retailers": "retailer_id",
    "outlets": "outlet_id",
}


def product_sales(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return sales lines with a non-null product, across all seasons."""
    return sales(orders, settings).filter(all_not_null("product"))


def product_lifecycle(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute each product's share, age, running peak and phase for every configured season.

    ``phase`` is 1 when a product's quantity is at least its trailing average (ignoring seasons
    without sales), and ``vs_top_phase`` is 1 when it is near its peak; otherwise they are -1.
    Before launch, a product has age 0 and a null peak and phase.
    """
    lines = product_sales(orders, settings).filter(in_seasons(settings.seasons))
    product_seasons = (
        season_volumes(lines, ["product"], settings.seasons)
        .selectExpr("product", "posexplode_outer(volumes) AS (place, sold)")
        .selectExpr(
            "*",
            f"{settings.first_season} + place AS season",
            "coalesce(sold, 0) AS qty",
        )
    )
    # Small enough to broadcast: one row per configured season.
    season_totals = F.broadcast(
        product_seasons.groupBy("season").agg(*aliased_columns(season_qty="sum(qty)"))
    )
    window_spec = "PARTITION BY product ORDER BY season"
    cumulative_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    trailing_window = f"OVER ({window_spec} ROWS BETWEEN {settings.phase_seasons} PRECEDING AND 1 PRECEDING)"
    windowed_df = product_seasons.join(season_totals, "season", "left").select(
        "*",
        *aliased_columns(
            launch=f"min(IF(qty > 0, season, NULL)) {cumulative_window}",
            peak=f"max(IF(qty > 0, struct(qty, -season AS earliness), NULL)) {cumulative_window}",
            recent_qty=f"avg(sold) {trailing_window}",
        ),
    )

    def build_phase_expr(condition: str) -> str:
        return f"CASE WHEN launch IS NULL THEN NULL WHEN {condition} THEN 1 ELSE -1 END"

    return windowed_df.select(
        "product",
        "season",
        "qty",
        *aliased_columns(
            vs_others="try_divide(100 * qty, season_qty)",
            age="coalesce(season - launch + 1, 0)",
            top_qty="peak.qty",
            top_season="-peak.earliness",
            vs_top="qty / peak.qty",
            vs_top_phase=build_phase_expr(
                f"qty / peak.qty > {settings.peak_threshold!r}D"
            ),
            phase=build_phase_expr("sold >= coalesce(recent_qty, 0)"),
        ),
    )


def product_reach(orders: DataFrame, settings: Settings) -> DataFrame:
    """Count distinct customers, retailers and outlets per product and season."""
    count_exprs = {
        metric: f"count(DISTINCT {id_col})" for metric, id_col in REACH_COLUMNS.items()
    }
    reach = (
        product_sales(orders, settings)
        .groupBy("product", "season")
        .agg(*aliased_columns(count_exprs))
    )
    return fill_missing_entity_seasons(reach, "product").fillna(0)


def product_top_territory(
    orders: DataFrame, level: str, settings: Settings
) -> DataFrame:
    """Return each product's top 'region' or 'area' by line count, per season and overall."""
    counts = materialize(_count_lines_by_territory(orders, level, settings))
    by_season = counts.groupBy("product", "season").agg(
        *aliased_columns(top=_top_territory_expr("lines"))
    )
    overall = (
        counts.groupBy("product", "place")
        .agg(*aliased_columns(lines="sum(lines)"))
        .groupBy("product")
        .agg(*aliased_columns(overall=_top_territory_expr("lines")))
    )
    output_exprs = {
        f"top_{level}": "coalesce(top.place, '')",
        "top_lines": "coalesce(top.lines, 0)",
        f"overall_{level}": "coalesce(overall.place, '')",
    }
    grid = fill_missing_entity_seasons(by_season, "product")
    return grid.join(overall, "product").select(
        "product", "season", *aliased_columns(output_exprs)
    )


def season_top_region(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return the region that ranks first for the most products in each season."""
    return (
        _count_lines_by_territory(orders, "region", settings)
        .filter(all_not_null("place"))
        .groupBy("product", "season")
        .agg(*aliased_columns(place=f"{_top_territory_expr('lines')}.place"))
        .groupBy("season", "place")
        .agg(*aliased_columns(products="count(*)"))
        .groupBy("season")
        .agg(
            *aliased_columns(
                top_region=f"{_top_territory_expr('products')}.place",
                products_won="max(products)",
                products_sold="sum(products)",
            )
        )
    )


def churn_by_product_phase(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute churn by the previous season's age and phase of each customer's top product."""

    def get_top_products(lines: DataFrame) -> DataFrame:
        next_purchase = "lead(season) OVER (PARTITION BY customer_id ORDER BY season)"
        return season_profile(lines, ["customer_id"], ["product"]).select(
            "season",
            *aliased_columns(
                product="top_product",
                churned=f"{next_purchase} IS DISTINCT FROM season + 1",
            ),
        )

    purchase_lines = prepare_profile_lines(
        purchases(orders, settings), ["customer_id"], settings
    )
    # Pre-aggregate to one row per join key so that popular products do not skew the join.
    by_product = (
        summarize_by(purchase_lines, "customer_id", get_top_products)
        .filter(f"season < {settings.run_season}")
        .groupBy("product", "season")
        .agg(*aliased_columns(customers="count(*)", churned="count_if(churned)"))
    )
    return (
        by_product.join(product_lifecycle(orders, settings), ["product", "season"])
        .groupBy(*aliased_columns(season="season + 1"), "age", "phase", "vs_top_phase")
        .agg(*aliased_columns(customers="sum(customers)", churned="sum(churned)"))
        .selectExpr("*", "churned / customers AS churn_rate")
    )


def _count_lines_by_territory(
    orders: DataFrame, level: str, settings: Settings
) -> DataFrame:
    keys = ["product", "season", F.col(DIMENSIONS[level]).alias("place")]
    return (
        product_sales(orders, settings)
        .groupBy(*keys)
        .agg(*aliased_columns(lines="count(*)"))
    )


def _top_territory_expr(count_col: str) -> str:
    """Build SQL for the top non-null ``place`` and its count; ties go to the lowest ``place``."""
    return f"min(IF(place IS NULL, NULL, struct(-{count_col}, place, {count_col})))"
