"""Computations shared by several query steps run once and produce the same results."""

import re

import numpy as np
import pytest

from resow import Boosting, Settings
from resow.model import correlation, selection, shapley
from resow.operators import datasets
from resow.operators.history import CUSTOMER
from resow.operators.packing import KEYS, LABEL, pack_measures
from resow.plans.catalog import accepts_argument
from resow.plans.models import queries
from resow.sources.tables import Tables
from tests.compare import rows_by_key, explain_plan
from tests.rows import contact, order

SINGLE_TREE_SETTINGS = Settings(boosting=Boosting(trees=1, max_depth=1))


@pytest.mark.parametrize(
    "name",
    [
        "next_best_campaign",
        "explain_predictions",
        "predict_next_season",
    ],
)
def test_customer_history_is_built_once_for_training_and_scoring(
    spark, small_dir, tmp_path, monkeypatch, name
):
    entities, original = [], datasets.full_history

    def spy(orders, entity, *args, **kwargs):
        entities.append(entity)
        return original(orders, entity, *args, **kwargs)

    monkeypatch.setattr(datasets, "full_history", spy)
    store_kwargs = (
        {"store_dir": str(tmp_path)} if accepts_argument(name, "store_dir") else {}
    )
    assert getattr(queries, name)(
        spark, small_dir, SINGLE_TREE_SETTINGS, **store_kwargs
    ).collect()
    assert entities.count(CUSTOMER) == 1


def test_precomputed_histories_produce_same_datasets(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    inputs = tables.orders, tables.contacts, SINGLE_TREE_SETTINGS
    histories = datasets.build_customer_histories(*inputs)
    for build in (datasets.training_dataset, datasets.scoring_dataset):
        assert rows_by_key(build(*inputs, histories=histories), *KEYS) == rows_by_key(
            build(*inputs), *KEYS
        )


def test_customers_are_encoded_before_exploding_by_campaign(spark, small_dir):
    plan = explain_plan(
        queries.next_best_campaign(spark, small_dir, SINGLE_TREE_SETTINGS)
    )
    assert (
        re.findall(r"^\(\d+\) (Generate|\w+Join)", plan, re.MULTILINE)[-1] == "Generate"
    )


def test_leaf_is_integrated_once_per_distinct_condition_mask(monkeypatch):
    rng, features = np.random.default_rng(4), range(9)
    paths = [
        {n: shapley.Condition(0.2, 0.7, rng.random()) for n in features[:k]}
        for k in (0, 3, 9)
    ]
    leaves = [shapley.Leaf(1.5, path) for path in paths]
    rows = rng.random((600, 9))
    expected = np.vstack(
        [shapley.compute_shapley_values(leaves, features, row[None]) for row in rows]
    )
    mask_counts, original = [], shapley._integrated

    def spy(leaf, masks, *args):
        mask_counts.append(masks.shape[1])
        return original(leaf, masks, *args)

    monkeypatch.setattr(shapley, "_integrated", spy)
    assert shapley.compute_shapley_values(leaves, features, rows) == pytest.approx(
        expected, abs=1e-14
    )
    assert mask_counts == [1, 8, 512]


def test_correlations_unpivot_one_row_per_class_and_match_pandas(spark, monkeypatch):
    df = spark.range(500, numPartitions=3).selectExpr(
        "2018 AS season",
        f"int(id % 7 < 2) AS {LABEL}",
        "0 AS size_tier",
        "id % 12 AS fav_month",
        "-0.1D * (id % 7) AS negative",
        "1e6D + id % 14 AS far",
        "1e-12D * (id % 21) AS tiny",
    )
    row_counts, original = [], correlation.per_measure

    def spy(input_df, **kwargs):
        row_counts.append(input_df.count())
        return original(input_df, **kwargs)

    monkeypatch.setattr(correlation, "per_measure", spy)
    stats = correlation.feature_statistics(pack_measures(df)).collect()
    pandas_df = df.toPandas()
    assert row_counts == [2] and len(stats) == len(df.columns)
    for feature, low, high, pearson in stats:
        values = pandas_df[feature]
        assert (low, high) == (values.min(), values.max())
        assert pearson == pytest.approx(
            values.corr(pandas_df[LABEL]) if low < high else None, abs=1e-9
        )


def test_precomputed_history_flags_are_ignored_without_contacts(spark, tables):
    visit = contact("NE1", "15.10.2019", visit="Farm Visit")
    inputs = Tables(
        spark, tables(order_lines=[order("NE1", 2019)], crm_contacts=[visit])
    )
    histories = datasets.build_customer_histories(
        inputs.orders, inputs.contacts, SINGLE_TREE_SETTINGS
    )
    for contacts, flags in [(inputs.contacts, ["visit_Farm_Visit"]), (None, [])]:
        df = datasets.scoring_dataset(
            inputs.orders, contacts, SINGLE_TREE_SETTINGS, histories=histories
        )
        assert [row.flags for row in df.select("flags").collect()] == [flags]
