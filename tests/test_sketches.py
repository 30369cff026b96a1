"""Sketch estimates stay within their stated error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from resow.plans.features.queries import approx_size_quartiles
from resow.plans.products.queries import approx_product_reach
from resow.plans.retention.queries import approx_retailer_customers
from resow.plans.statements import build_statement
from tests.compare import rows_by_key, run_reference_sql
from tests.rows import order


@pytest.fixture(scope="module")
def crowded_dir(tables) -> str:
    """Create more customers for one product and retailer than a sketch can count exactly."""
    return tables(
        order_lines=[order(f"NE{n // 2}", 2017 + n % 3, qty=n) for n in range(90_000)]
    )


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "exact_sql", "key"),
    [
        (approx_product_reach, "product_reach_by_scope", ("product", "scope")),
        (
            approx_retailer_customers,
            "retailer_customer_counts",
            ("retailer_id", "season"),
        ),
    ],
)
def test_distinct_counts(spark, data_dir, query, exact_sql, key):
    estimates = rows_by_key(query(spark, data_dir), *key)
    exact = rows_by_key(run_reference_sql(build_statement(exact_sql), data_dir), *key)
    assert estimates.keys() == exact.keys()
    for group, row in exact.items():
        assert estimates[group]["lines"] == row["lines"]
        for column in row.keys() - {*key, "lines"}:
            tolerance = max(3, 0.05 * row[column]) if row[column] else 0
            assert abs(estimates[group][column] - row[column]) <= tolerance


def test_quartiles(spark, data_dir):
    sizes = defaultdict(list)
    for row in run_reference_sql(build_statement("customer_seasons"), data_dir):
        sizes[str(row["season"])].append(row["qty"])
        sizes["all"].append(row["qty"])
    estimates = rows_by_key(approx_size_quartiles(spark, data_dir), "scope")
    assert estimates.keys() == sizes.keys()
    for scope, row in estimates.items():
        sorted_sizes = sorted(sizes[scope])
        assert row["n"] == len(sorted_sizes)
        for quantile, estimate in ((0.25, row["q25"]), (0.75, row["q75"])):
            assert (
                bisect_left(sorted_sizes, estimate)
                <= (quantile + 0.001) * len(sorted_sizes) + 1
            )
            assert (
                bisect_right(sorted_sizes, estimate)
                >= (quantile - 0.001) * len(sorted_sizes) - 1
            )
