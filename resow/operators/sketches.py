"""Approximate aggregations that shuffle small, mergeable sketches instead of raw values."""

from pyspark.sql import DataFrame

from resow.config import Settings
from resow.functions.sql import aliased_columns
from resow.operators.lines import customer_sales, all_not_null, purchases
from resow.operators.products import REACH_COLUMNS, product_sales

# 2^14 HyperLogLog registers give a standard error of 0.8%, and negligible error at low cardinality.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Emits each row twice: once for its season and once for the 'all' scope.
EXPLODE_SCOPES_EXPR = "explode(array(string(season), 'all')) AS scope"


def approx_size_quartiles(orders: DataFrame, settings: Settings) -> DataFrame:
    """Estimate the quartiles of customers' season quantities, per season and across all seasons."""
    quartiles = f"percentile_approx(qty, array(0.25, 0.75), {QUANTILE_ACCURACY})"
    return (
        purchases(orders, settings)
        .groupBy("customer_id", "season")
        .agg(*aliased_columns(qty="sum(qty)"))
        .selectExpr(EXPLODE_SCOPES_EXPR, "qty")
        .groupBy("scope")
        .agg(
            *aliased_columns(n="count(*)", q25=f"{quartiles}[0]", q75=f"{quartiles}[1]")
        )
    )


def approx_product_reach(orders: DataFrame, settings: Settings) -> DataFrame:
    """Estimate distinct customers, retailers and outlets per product, by season and overall."""
    sketches = {
        metric: _hll_sketch_expr(id_col) for metric, id_col in REACH_COLUMNS.items()
    }
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in sketches
    }
    return (
        product_sales(orders, settings)
        .groupBy("product", "season")
        .agg(*aliased_columns(sketches, lines="count(*)"))
        .selectExpr("*", EXPLODE_SCOPES_EXPR)
        .groupBy("product", "scope")
        .agg(*aliased_columns(lines="sum(lines)"), *aliased_columns(estimates))
    )


def approx_retailer_customers(orders: DataFrame, settings: Settings) -> DataFrame:
    """Estimate each retailer's distinct customers, per season and cumulatively."""
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY retailer_id ORDER BY season)"
    )
    return (
        customer_sales(orders, settings)
        .filter(all_not_null("retailer_id"))
        .groupBy("retailer_id", "season")
        .agg(*aliased_columns(lines="count(*)", sketch=_hll_sketch_expr("customer_id")))
        .selectExpr(
            "retailer_id",
            "season",
            "lines",
            "hll_sketch_estimate(sketch) AS customers",
            f"hll_sketch_estimate({cumulative_sketch}) AS customers_to_date",
        )
    )


def _hll_sketch_expr(id_col: str) -> str:
    # Hash the ID first because hll_sketch_agg ignores empty strings.
    return f"hll_sketch_agg(IF({id_col} IS NULL, NULL, xxhash64({id_col})), {HLL_LG_CONFIG_K})"
