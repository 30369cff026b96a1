"""Task count scales with the data to bound rows per task, regardless of shuffle partitions."""

import pytest
from pyspark.sql import DataFrame

from resow import DEFAULTS
from resow.feature_table import FeatureTable
from resow.model.categories import Rates
from resow.operators import datasets
from resow.operators.packing import CATEGORICAL_COLUMNS, LABEL
from resow.plans.models import queries
from resow.scaling import grouping, hot_keys, lookup, ordering
from resow.session import changed_setting
from resow.sources.tables import Tables
from resow.storage.store import Store
from tests.compare import assert_same_rows
from tests.rows import contact, order

TASK_ROWS = 100


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Make a few hundred rows need several tasks while the session has one shuffle partition."""
    for module in (grouping, hot_keys, lookup, ordering):
        monkeypatch.setattr(module, "ROWS_PER_TASK", TASK_ROWS, raising=False)
    with changed_setting(spark, "spark.sql.shuffle.partitions", "1"):
        yield


def noted(monkeypatch, target, name: str) -> list[tuple[tuple, DataFrame]]:
    """Spy on a function and return a list that records each call's arguments and result."""
    calls, original = [], getattr(target, name)

    def spy(*args):
        calls.append((args, original(*args)))
        return calls[-1][1]

    monkeypatch.setattr(target, name, spy)
    return calls


def max_task_rows(df: DataFrame) -> int:
    return max(
        df.rdd.mapPartitions(lambda partition: [sum(1 for _ in partition)]).collect()
    )


def make_feature_rows(spark, num_rows: int):
    """Build rows with a unique retailer each and all other categorical columns constant."""
    categories = (
        f"{'id' if name == 'fav_retailer' else 0} AS {name}"
        for name in CATEGORICAL_COLUMNS
    )
    return spark.range(num_rows).selectExpr(
        "string(id) AS customer_id",
        "2018 AS season",
        f"int(id % 2) AS {LABEL}",
        *categories,
    )


def test_flag_aggregation_bounds_task_size(spark, tables, small_tasks, monkeypatch):
    customers = [f"NE{n}" for n in range(800)]
    visits = [
        contact(customer_id, "01.03.2019", visit="Farm Visit")
        for customer_id in customers
    ]
    lines = [order(customer_id, 2018) for customer_id in customers]
    inputs = Tables(
        spark, tables(order_lines=lines, crm_contacts=visits + visits[:1] * 1500)
    )
    calls = noted(monkeypatch, datasets, "dealt")
    histories = datasets.build_customer_histories(
        inputs.orders, inputs.contacts, DEFAULTS
    )
    assert [row.flags for row in histories.collect()] == [
        [(2019, "visit_Farm_Visit")]
    ] * 800
    (((flags_df, *_), _),) = calls
    assert max_task_rows(flags_df) <= 1.5 * TASK_ROWS


def test_lookup_join_bounds_task_size_for_compressible_rows(
    spark, small_tasks, without_broadcasts
):
    df = spark.range(800).selectExpr("id AS key", "array_repeat(0D, 200) AS zeros")
    names_df = spark.range(800).selectExpr("id AS key", "string(id) AS name")
    with changed_setting(spark, "spark.sql.shuffle.partitions", "16"):
        joined_df = lookup.Lookup.of(names_df).join_to(df, ["key"])
        assert joined_df.filter("name = string(key)").count() == 800
        assert max_task_rows(joined_df) <= 1.5 * TASK_ROWS


def test_label_correlation_bounds_task_size(
    spark, tables, small_tasks, without_broadcasts, monkeypatch
):
    lines = [
        order(f"NE{n}", 2018, n % 2 + 1, retailer_id=str(n), product=str(n))
        for n in range(800)
    ]
    lines += [line | {"season": 2019} for line in lines if line["qty"] == 2]
    calls = noted(monkeypatch, queries, "training_dataset")
    with changed_setting(spark, "spark.sql.shuffle.partitions", "16"):
        correlations = dict(
            queries.label_correlation(spark, tables(order_lines=lines)).collect()
        )
        ((_, training_df),) = calls
        assert max_task_rows(training_df) <= 1.5 * TASK_ROWS
    assert correlations["qty_lag1"] == pytest.approx(1)


def test_category_rate_joins_stay_within_total_broadcast_limit(spark, monkeypatch):
    df = make_feature_rows(spark, 300)
    rates = Rates.fit(df, 2019)
    expected = rates.with_rates(df)
    broadcast_limit = 2 * sum(rates.values.sizes.values())
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_limit)
    calls = noted(monkeypatch, lookup.Lookup, "join_to")
    assert_same_rows(rates.with_rates(df), expected)
    assert len(calls) == len(CATEGORICAL_COLUMNS)
    assert sum(table.size for (table, *_), _ in calls) <= broadcast_limit


def test_feature_table_load_diff_bounds_task_size(
    spark, tables, tmp_path, small_tasks, without_broadcasts, monkeypatch
):
    lines = [order(f"NE{n}", season) for n in range(800) for season in (2018, 2019)]
    orders = Tables(spark, tables(order_lines=lines)).orders
    table = FeatureTable(Store(spark, str(tmp_path)), DEFAULTS)
    table.merge(orders.filter("season = 2018"), "early")
    table.merge(orders.filter("season = 2019"), "late")
    calls = noted(monkeypatch, lookup, "materialize")
    became_active = f"touched = 1 AND old_is_active = 0 AND {LABEL} = 1"
    assert table.effect_of("late").filter(became_active).count() == 800
    (touched_df,) = (df for _, df in calls if "touched" in df.columns)
    assert max_task_rows(touched_df) <= 1.5 * TASK_ROWS


def test_scoring_context_aggregation_bounds_task_size(spark, tables, small_tasks):
    lines = [order(f"NE{n}", 2019, retailer_id=str(n % 800)) for n in range(1000)]
    contexts = datasets.build_scoring_contexts(
        Tables(spark, tables(order_lines=lines)).orders, DEFAULTS
    )
    assert sorted(row.customers for row in contexts.collect()) == [1] * 600 + [2] * 200
    assert max_task_rows(contexts) <= 1.5 * TASK_ROWS
