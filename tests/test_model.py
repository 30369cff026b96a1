"""Tests for the retention model: holdout accuracy, exact round trips and reference metrics."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from resow import Boosting, Settings, jobs
from resow.model.categories import UNSEEN_CODE
from resow.model.classifier import TrainingSet
from resow.model.encoding import VECTOR_COLUMN
from resow.operators.packing import KEYS, unpack_measures
from resow.plans.catalog import QUERIES
from resow.plans.features.queries import scoring_dataset, training_dataset
from resow.plans.models import queries
from resow.plans.statements import has_statement, build_statement
from resow.storage.scratch import materialize, staged
from resow.storage.store import NotStoredError, Store
from tests.compare import rows_by_key, column_by_key, collect_rows, run_reference_sql
from tests.rows import contact, order, orders_from_quantities

# For tests that fit many models and do not check accuracy.
SMALL_MODEL_SETTINGS = Settings(boosting=Boosting(trees=3))
QUERIES_WITHOUT_SQL = [
    name for name in QUERIES if hasattr(queries, name) and not has_statement(name)
]


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("store"))


@pytest.fixture(scope="module")
def scores(spark, medium_dir, store_dir) -> list[dict]:
    return collect_rows(
        queries.train_retention_model(spark, medium_dir, store_dir=store_dir)
    )


@pytest.fixture(scope="module")
def holdout(scores) -> list[dict]:
    return [row for row in scores if row["split"] == "holdout"]


@pytest.fixture(scope="module")
def with_model(spark, medium_dir, store_dir, scores):
    """Return a function that runs a query with the model trained by the `scores` fixture."""
    return lambda query: collect_rows(query(spark, medium_dir, store_dir=store_dir))


@pytest.fixture(scope="module")
def upcoming(spark, medium_dir) -> dict[str, dict]:
    return rows_by_key(
        unpack_measures(scoring_dataset(spark, medium_dir), ["qty_lag1"]), "customer_id"
    )


@pytest.fixture(scope="module")
def risks(with_model) -> dict[str, float]:
    return {
        row["customer_id"]: abs(row["prediction"] - row["probability"])
        for row in with_model(queries.predict_next_season)
    }


@pytest.fixture(scope="module")
def odd_dataset(spark, odd_dir):
    return materialize(training_dataset(spark, odd_dir))


def auc(rows: list[dict]) -> float | None:
    positive_scores, negative_scores = (
        np.array([row["stay_probability"] for row in rows if row["is_active"] == label])
        for label in (1, 0)
    )
    pairwise_signs = np.sign(positive_scores[:, None] - negative_scores[None, :])
    return (pairwise_signs.mean() + 1) / 2 if pairwise_signs.size else None


def log_loss(rows: list[dict]) -> float:
    return np.mean(
        [-math.log(abs(1 - row["is_active"] - row["stay_probability"])) for row in rows]
    )


def base_rate_loss(train: list[dict], test: list[dict]) -> float:
    base_rate = np.mean([row["is_active"] for row in train])
    return log_loss([row | {"stay_probability": base_rate} for row in test])


def test_model_beats_base_rate_and_meets_holdout_auc_threshold(
    scores, holdout, medium_dir
):
    labels = run_reference_sql(build_statement("customer_lag_panel"), medium_dir)
    assert column_by_key(scores, "is_active", *KEYS) == column_by_key(
        labels, "is_active", *KEYS
    )
    train = [row for row in scores if row["season"] < 2019]
    assert {row["season"] for row in holdout} == {2019}
    assert log_loss(train) < base_rate_loss(train, train)
    assert auc(holdout) >= 0.68


def test_unseen_categories_and_flags_do_not_drop_rows(
    spark, store_dir, scores, odd_dataset
):
    model = jobs.read_model(Store(spark, store_dir), 2019)
    unseen_df = odd_dataset.withColumn("flags", F.array(F.lit("visit_Unheard_Of")))
    vectors = [
        row[VECTOR_COLUMN].toArray()
        for row in model.encoding.vectors(unseen_df, KEYS).collect()
    ]
    numeric_features, flag_features = np.hsplit(
        np.array(vectors), [len(model.encoding.numbers)]
    )
    assert set(numeric_features[:, model.encoding.numbers.index("fav_product")]) <= {
        UNSEEN_CODE,
        0,
    }
    assert (
        flag_features.shape[1] == model.encoding.flags.count and not flag_features.any()
    )
    assert model.predict(unseen_df).dropna().count() == odd_dataset.count()


def test_scores_match_when_flags_exceed_broadcast_threshold(
    spark, store_dir, scores, request
):
    request.getfixturevalue("without_broadcasts")
    model, features_df = jobs.read_model_with_features(Store(spark, store_dir), 2019)
    actual = column_by_key(model.score(features_df, KEYS), "stay_probability", *KEYS)
    assert actual == column_by_key(scores, "stay_probability", *KEYS)


def test_flags_missing_from_csv_are_counted_and_ignored(spark, tables):
    data_dir = tables(
        order_lines=orders_from_quantities({"NE1": [1] * 7, "NE2": [1, 1, 0, 1]}),
        crm_contacts=[
            contact("NE1", "1.1.2015", mail="A.b"),
            contact("NE1", "1.1.2020", mail="A.b; a.b"),
        ],
    )
    row = rows_by_key(
        queries.score_saved_features(spark, data_dir, SMALL_MODEL_SETTINGS), *KEYS
    )["NE1", 2020]
    assert (row["known_flags"], row["unknown_flags"]) == (1, 1)


def test_correlation_matrix_matches_pandas(spark, odd_dir, odd_dataset):
    numeric_pdf = unpack_measures(odd_dataset).toPandas().select_dtypes("number")
    expected = numeric_pdf.loc[:, numeric_pdf.nunique() > 1].corr().stack()
    correlations_df = queries.feature_correlation_matrix(spark, odd_dir)
    assert column_by_key(
        correlations_df, "correlation", "feature_a", "feature_b"
    ) == pytest.approx(
        {(a, b): value for (a, b), value in expected.items() if a < b}, abs=1e-9
    )


def test_feature_selection_keeps_all_flags_at_high_cardinality(spark, tables):
    entries_by_customer = [
        [f'Note."{customer}.{n}' for n in range(300)] for customer in range(100)
    ]
    data_dir = tables(
        order_lines=[order(f"NE{customer}", 2018) for customer in range(100)],
        crm_contacts=[
            contact(f"NE{n}", "1.1.2019", mail="; ".join(entries))
            for n, entries in enumerate(entries_by_customer)
        ],
    )
    expected = sorted(
        f"mail_{entry}" for entries in entries_by_customer for entry in entries
    )
    selected_features = queries.select_features(spark, data_dir).collect()
    assert [
        row.feature for row in selected_features if row.reason == "activity"
    ] == expected
    features_df = queries.reduced_feature_table(spark, data_dir)
    assert (
        sorted(flag for row in features_df.collect() for flag in row.flags) == expected
    )


def test_each_season_reloads_its_own_model(spark, odd_dir, tmp_path):
    rows = collect_rows(
        queries.season_model_store(spark, odd_dir, SMALL_MODEL_SETTINGS, str(tmp_path))
    )
    fitted_scores = column_by_key(
        rows, "fitted_probability", "run_season", "customer_id"
    )
    assert fitted_scores == column_by_key(
        rows, "reloaded_probability", "run_season", "customer_id"
    )
    assert any(
        fitted_scores[2018, customer] != fitted_scores[2019, customer]
        for _, customer in fitted_scores
    )
    store = Store(spark, str(tmp_path))
    assert store.seasons(jobs.MODEL) == [2018, 2019]
    assert jobs.read_features(store, 2018).selectExpr("max(season)").first()[0] == 2018
    standalone_df = queries.train_retention_model(
        spark, odd_dir, SMALL_MODEL_SETTINGS
    ).where("season = 2019")
    latest_scores = {
        customer: score
        for (season, customer), score in fitted_scores.items()
        if season == 2019
    }
    assert latest_scores == column_by_key(
        standalone_df, "stay_probability", "customer_id"
    )
    with pytest.raises(NotStoredError):
        jobs.read_model(store, 2017)


def test_training_is_independent_of_parallelism_and_row_order(
    spark, medium_dir, monkeypatch
):
    replicated_df = training_dataset(spark, medium_dir).withColumn(
        "copy", F.explode(F.lit([1, 2, 3]))
    )
    dataset = staged(
        replicated_df.withColumn("customer_id", F.expr("customer_id || copy")).drop(
            "copy"
        )
    )
    scores_by_run = []
    for cores in (1, 5):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        training_set = TrainingSet.prepare(
            staged(dataset.repartition(cores)), 2019, SMALL_MODEL_SETTINGS
        )
        scored_df = training_set.fit(SMALL_MODEL_SETTINGS.boosting).score(dataset, KEYS)
        scores_by_run.append(column_by_key(scored_df, "stay_probability", *KEYS))
    assert training_set.example_count > 16_000 and scores_by_run[0] == scores_by_run[1]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_handles_empty_or_single_class_training_data(spark, tables, empty_dir, name):
    single_class_dir = tables(
        order_lines=orders_from_quantities({"NE1": [1] * 7, "NE2": [0] * 6 + [1]})
    )
    for data_dir in (empty_dir, single_class_dir):
        for row in collect_rows(QUERIES[name](spark, data_dir, SMALL_MODEL_SETTINGS)):
            assert all(
                math.isfinite(value)
                for value in row.values()
                if isinstance(value, float)
            )
