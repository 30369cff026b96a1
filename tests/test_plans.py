"""Tests that check physical query plans for scalability regressions."""

import re

import pytest

from resow import DEFAULTS, Boosting, Settings
from resow.model.encoding import Encoding
from resow.operators import datasets
from resow.operators.history import CUSTOMER, full_history
from resow.plans.catalog import QUERIES, accepts_argument
from resow.plans.statements import has_statement
from resow.session import changed_setting
from resow.sources.tables import Tables
from tests.compare import explain_plan

# Queries that return a plan over the source tables rather than reading a result from a store.
PLAN_QUERIES = [
    name
    for name in QUERIES
    if has_statement(name) and not accepts_argument(name, "store_dir")
]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "Limit",
)
METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plan_has_no_forbidden_operators_or_unpartitioned_windows(
    spark, small_dir, name
):
    plan = explain_plan(QUERIES[name](spark, small_dir))
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    assert not re.search(r"windowspecdefinition\((specified|[^,]* (ASC|DESC))", plan)


def test_customer_status_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, small_dir
):
    plan = explain_plan(QUERIES["customer_status"](spark, small_dir))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "customer_id:string,product_group:string,season:int,qty:double"
    ]
    (pushed_filters,) = re.findall(r"PushedFilters: .*", plan)
    assert all(
        predicate in pushed_filters
        for predicate in ("product_group,Corn", "qty,0.0", "season,2013")
    )
    assert count_shuffles(plan) == 1


def test_full_customer_history_uses_one_shuffle_and_no_join(spark, small_dir):
    plan = explain_plan(
        full_history(Tables(spark, small_dir).orders, CUSTOMER, DEFAULTS)
    )
    assert count_shuffles(plan) == 1 and "Join" not in plan
    assert "order_assignment" not in plan


def test_training_and_scoring_override_and_restore_codegen_method_limit(
    spark, small_dir, tmp_path, monkeypatch
):
    observed_limits = []
    original_vectors = Encoding.vectors

    def vectors_spy(*args):
        observed_limits.append(spark.conf.get(METHOD_LIMIT_SETTING))
        return original_vectors(*args)

    monkeypatch.setattr(Encoding, "vectors", vectors_spy)
    settings = Settings(boosting=Boosting(trees=1, max_depth=1))
    with changed_setting(spark, METHOD_LIMIT_SETTING, "65535"):
        assert QUERIES["predict_next_season"](
            spark, small_dir, settings, str(tmp_path)
        ).collect()
        assert spark.conf.get(METHOD_LIMIT_SETTING) == "65535"
    assert observed_limits == ["8000", "8000"]


def test_customer_flags_are_not_broadcast(spark, small_dir, monkeypatch):
    monkeypatch.setattr(datasets, "materialize", lambda df: df)
    tables = Tables(spark, small_dir)
    plan = explain_plan(
        datasets.build_customer_histories(tables.orders, tables.contacts, DEFAULTS)
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
