"""Identify each product's successor and resolve successor chains to their final product."""

from pyspark.sql import DataFrame

from resow.config import Settings
from resow.functions.sql import array_sql, aliased_columns
from resow.operators.lines import all_not_null, purchases
from resow.scaling.lookup import Lookup
from resow.storage.scratch import materialize

# Target block size for the per-customer product self-join. Each block runs in its own task.
PRODUCTS_PER_BLOCK = 128


def product_succession(orders: DataFrame, settings: Settings) -> DataFrame:
    """Return each product's successor and the final product in its successor chain.

    A customer switches from A to B by buying A in one season, and B but not A in the next. A's
    successor is the later-launched product that the most customers switch to.
    """
    lines = purchases(orders, settings).filter(all_not_null("product"))
    launches = Lookup.of(
        lines.groupBy("product").agg(*aliased_columns(launch="min(season)"))
    )
    seasons_expr = array_sql(
        f"max(IF(season = {s}, season, NULL))" for s in settings.seasons
    )
    customer_products = lines.groupBy("customer_id", "product").agg(
        *aliased_columns(bought_in=f"array_compact({seasons_expr})")
    )
    top_expr = "min(struct(-movers, successor, movers))"
    successors = (
        _find_product_switches(
            launches.join_to(customer_products, ["product"]), settings
        )
        .groupBy("product", "successor")
        .agg(*aliased_columns(movers="count(*)"))
        .groupBy("product")
        .agg(
            *aliased_columns(
                successor=f"{top_expr}.successor", movers=f"{top_expr}.movers"
            )
        )
    )
    edges = launches.table.join(successors, "product", "left").fillna({"movers": 0})
    # Each successor launches after its predecessor, so the season count bounds the chain length.
    return _resolve_final_successors(
        materialize(edges), longest_line=len(settings.seasons) - 1
    )


def _find_product_switches(
    customer_products: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per customer, dropped product and newer replacement product.

    The input has one row per customer and product regardless of the number of order lines, so the
    catalogue size bounds the self-join for each customer.
    """
    num_blocks_expr = (
        f"int(ceil(count(*) OVER (PARTITION BY customer_id) / {PRODUCTS_PER_BLOCK}))"
    )
    customer_products = materialize(
        customer_products.selectExpr("*", f"{num_blocks_expr} AS blocks")
    )
    next_seasons_expr = (
        f"array_remove(transform(bought_in, s -> s + 1), {settings.next_season})"
    )
    dropped_products = customer_products.selectExpr(
        "customer_id",
        "pmod(hash(product), blocks) AS block",
        "product",
        "launch",
        f"array_except({next_seasons_expr}, bought_in) AS given_up_in",
    ).filter("size(given_up_in) > 0")
    candidates = customer_products.filter(
        f"launch > {settings.first_season}"
    ).selectExpr(
        "customer_id",
        "explode(sequence(0, blocks - 1)) AS block",
        "product AS successor",
        "launch AS successor_launch",
        "bought_in",
    )
    return dropped_products.join(candidates, ["customer_id", "block"]).filter(
        "successor_launch > launch AND arrays_overlap(given_up_in, bought_in)"
    )


def _resolve_final_successors(edges: DataFrame, longest_line: int) -> DataFrame:
    """Add ``final_product`` and ``hops`` by pointer jumping: each self-join doubles the depth."""
    paths = edges.selectExpr(
        "*",
        "coalesce(successor, product) AS final_product",
        "int(successor IS NOT NULL) AS hops",
    )
    for _ in range(max(longest_line - 1, 0).bit_length()):
        next_paths = paths.selectExpr(
            "product AS final_product",
            "final_product AS further",
            "hops AS further_hops",
        )
        extended_paths = paths.join(next_paths, "final_product").selectExpr(
            *edges.columns, "further AS final_product", "hops + further_hops AS hops"
        )
        paths = materialize(extended_paths)
    return paths
