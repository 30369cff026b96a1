"""Customer and retailer profiles by season: totals, favourites, territory and timing.

Reports in this module add 1 to the season, so a row labelled season N holds data from season N - 1.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from resow.config import Settings
from resow.functions.dates import days_into_season
from resow.functions.sql import array_sql, aliased_columns
from resow.operators.lines import (
    customer_sales,
    in_focus_group,
    explode_entities,
    sales,
)
from resow.scaling.grouping import sorted_aggregate, summarize_by

# Dimensions that order lines can be grouped by, mapped to their SQL expressions.
DIMENSIONS = {
    "product": "product",
    "retailer": "retailer_id",
    "customer": "customer_id",
    "month": "month(order_date)",
    "region": "sales_region",
    "area": "sales_area",
}
FAVOURITE_DIMENSIONS = ("product", "retailer", "month")
TERRITORY_DIMENSIONS = ("region", "area")
ENTITY_TYPES = ("customer", "retailer")
ENTITY_KEY = ("entity_type", "entity_id")


class Total(NamedTuple):
    """A two-stage aggregation over order lines."""

    of_lines: str
    # The aggregate function that merges partial results.
    merge: str = "sum"


TOTALS = {
    "lines": Total("count(qty)"),
    "qty": Total("sum(qty)"),
    "other_lines": Total("count(other_qty)"),
    "other_qty": Total("sum(other_qty)"),
    "dated_lines": Total("count(days)"),
    "total_days": Total("sum(days)"),
    "max_days": Total("max(days)", merge="max"),
}


def prepare_profile_lines(
    lines: DataFrame, by: Sequence[str], settings: Settings
) -> DataFrame:
    """Project positive-quantity lines to their grouping keys, season, ``DIMENSIONS`` and measures.

    Outside the focus group, all dimensions and measures except ``other_qty`` are null.
    """
    days = days_into_season("order_date", "season", settings)
    focus_exprs = DIMENSIONS | {"qty": "qty", "days": "days"}
    return lines.withColumns({"focus": in_focus_group(settings), "days": days}).select(
        *by,
        "season",
        "focus",
        *aliased_columns(
            {name: f"IF(focus, {sql}, NULL)" for name, sql in focus_exprs.items()}
        ),
        *aliased_columns(other_qty="IF(focus, NULL, qty)"),
    )


def season_profile(
    profile_lines: DataFrame,
    by: Sequence[str],
    dimensions: Sequence[str],
    max_only_dimensions: Sequence[str] = (),
) -> DataFrame:
    """Aggregate prepared profile lines to one row per group and season in a single pass.

    The result includes the ``TOTALS`` and ``mean_days``; lines outside the focus group count only
    towards the ``other_`` totals. For each of ``dimensions``, e.g. product, it also includes:

    * ``products``: the distinct count;
    * ``greatest_product``: the maximum value (also computed for ``max_only_dimensions``);
    * ``top_product`` and ``top_product_qty``: the top value by quantity, the greatest on a tie;
    * ``modal_product``: the most frequent value, the lowest on a tie.

    Lines are pre-aggregated by dimension value, which spreads a large group over as many tasks as
    it has values. Select only the columns you need; Spark prunes the rest.
    """
    keys = [*by, "season"]
    grouping_sets = [[dim] for dim in dimensions]
    if max_only_dimensions:
        grouping_sets.insert(0, list(max_only_dimensions))
    partial_totals = (
        _expand_grouping_sets(profile_lines, grouping_sets)
        .groupBy(*keys, "split", *dimensions, *max_only_dimensions)
        .agg(*aliased_columns({name: total.of_lines for name, total in TOTALS.items()}))
    )
    agg_exprs = {
        name: f"{total.merge}(IF(split = 0, {name}, NULL))"
        for name, total in TOTALS.items()
    }
    agg_exprs |= {
        f"greatest_{dim}": f"max({dim})" for dim in (*dimensions, *max_only_dimensions)
    }
    for dim in dimensions:
        agg_exprs |= _dimension_agg_exprs(dim)
    profile = sorted_aggregate(partial_totals, keys, agg_exprs)
    return profile.selectExpr("*", "try_divide(total_days, dated_lines) AS mean_days")


def customer_favourites(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return each customer's maximum (``fav_``) and most bought (``top_``) value per dimension."""
    output_exprs = {}
    for dim in FAVOURITE_DIMENSIONS:
        output_exprs[f"fav_{dim}"] = f"greatest_{dim}"
        output_exprs[f"fav_{dim}_qty"] = f"top_{dim}_qty"
        output_exprs[f"top_{dim}"] = f"top_{dim}"
    by = ["customer_id"]
    lines = prepare_profile_lines(customer_sales(orders, settings), by, settings)
    profile = summarize_by(
        lines, "customer_id", lambda df: season_profile(df, by, FAVOURITE_DIMENSIONS)
    )
    return _shift_to_next_season(profile, by, output_exprs)


def main_territory(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return each entity's maximum (``main_``) and most frequent (``modal_``) region and area."""
    lines = prepare_profile_lines(
        explode_entities(sales(orders, settings), ENTITY_TYPES), ENTITY_KEY, settings
    )
    profile = season_profile(lines, ENTITY_KEY, TERRITORY_DIMENSIONS)
    main_exprs = {f"main_{dim}": f"greatest_{dim}" for dim in TERRITORY_DIMENSIONS}
    modal_exprs = {f"modal_{dim}": f"modal_{dim}" for dim in TERRITORY_DIMENSIONS}
    return _shift_to_next_season(profile, ENTITY_KEY, main_exprs | modal_exprs)


def purchase_timing(orders: DataFrame, settings: Settings) -> DataFrame:
    """Compute each entity's mean and latest order date, in days from the start of the season."""
    days = days_into_season("order_date", "season", settings)
    timing = (
        explode_entities(sales(orders, settings).withColumn("days", days), ENTITY_TYPES)
        .groupBy(*ENTITY_KEY, "season")
        .agg(*aliased_columns(mean_days="avg(days)", max_days="max(days)"))
    )
    return _shift_to_next_season(
        timing, ENTITY_KEY, {"mean_days": "mean_days", "max_days": "max_days"}
    )


def customer_item_lists(orders: DataFrame, settings: Settings) -> DataFrame:
    """Collect each customer's sorted products and retailers, with line counts and quantities."""
    by = ["customer_id", "season", "entity_type"]

    def collect_baskets(lines: DataFrame) -> DataFrame:
        item_totals = (
            explode_entities(lines, ["product", "retailer"])
            .groupBy(*by, "entity_id")
            .agg(*aliased_columns(lines="count(*)", qty="sum(qty)"))
        )
        basket_expr = "sort_array(collect_list(struct(entity_id, lines, qty)))"
        return sorted_aggregate(item_totals, by, {"basket": basket_expr})

    output_exprs = {
        "item_type": "entity_type",
        "item_names": "basket.entity_id",
        "line_counts": "basket.lines",
        "quantities": "basket.qty",
    }
    baskets = summarize_by(
        customer_sales(orders, settings), "customer_id", collect_baskets
    )
    return _shift_to_next_season(baskets, ["customer_id"], output_exprs)


def _expand_grouping_sets(
    lines: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Emit an indexed copy of each line per grouping set, nulling the other sets' dimensions.

    Native grouping sets would do the same, but Spark loses track of the input partitioning.
    """
    indices_expr = array_sql(map(str, range(len(grouping_sets))))
    index_by_dim = {
        dim: i for i, grouping_set in enumerate(grouping_sets) for dim in grouping_set
    }
    return lines.selectExpr(
        "*", f"explode(IF(focus, {indices_expr}, array(0))) AS split"
    ).select(
        "split",
        *(column for column in lines.columns if column not in index_by_dim),
        *aliased_columns(
            {dim: f"IF(split = {i}, {dim}, NULL)" for dim, i in index_by_dim.items()}
        ),
    )


def _dimension_agg_exprs(dim: str) -> dict[str, str]:
    def guard_null(sql: str) -> str:
        return f"IF({dim} IS NULL, NULL, {sql})"

    return {
        f"{dim}s": f"count({dim})",
        f"top_{dim}": f"max({guard_null(f'struct(qty, {dim})')}).{dim}",
        f"top_{dim}_qty": f"max({guard_null('qty')})",
        f"modal_{dim}": f"min({guard_null(f'struct(-lines, {dim})')}).{dim}",
    }


def _shift_to_next_season(
    df: DataFrame, by: Sequence[str], output_exprs: Mapping[str, str]
) -> DataFrame:
    return df.select(
        *by, *aliased_columns(season="season + 1"), *aliased_columns(output_exprs)
    )
