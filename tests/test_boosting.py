"""Block-based gradient boosting matches Spark ML and does not materialize unset flags."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from resow import Boosting, Settings
from resow.model import boosting, classifier
from resow.model.classifier import PROBABILITY_COLUMN, TrainingSet, with_probability
from resow.model.encoding import FEATURE_FAMILIES
from resow.operators.packing import CATEGORICAL_COLUMNS, build_measure_array
from resow.plans.models import queries
from resow.storage.scratch import staged
from tests.compare import collect_rows
from tests.rows import orders_from_quantities
from tests.test_recovery import simulate_executor_loss

SMALL_MODEL_SETTINGS = Settings(boosting=Boosting(trees=4, max_depth=3))


def make_training_set(spark, num_rows: int, num_rare_flags: int) -> TrainingSet:
    """Generate synthetic customers whose label depends on two measures and a flag, plus noise."""

    def rand_sql(seed: int, bound: int) -> str:
        return f"pmod(xxhash64(id, {seed}), {bound})"

    signal = f"{rand_sql(1, 1000)} + 90 * {rand_sql(2, 5)} + 300 * {rand_sql(3, 2)} + {rand_sql(4, 900)}"
    measures = f"array(double({rand_sql(1, 1000)}), double({rand_sql(2, 5)}), double({rand_sql(5, 70)}))"
    dataset = spark.range(num_rows).select(
        F.expr("'NE' || id AS customer_id"),
        F.lit(2018).alias("season"),
        F.expr(f"int({signal} > 1200) AS is_active"),
        *(
            F.expr(f"string({rand_sql(n + 9, n + 1)}) AS {name}")
            for n, name in enumerate(CATEGORICAL_COLUMNS)
        ),
        F.expr(
            f"slice(array('mail_' || id % {num_rare_flags}, 'visit'), 1, 1 + {rand_sql(3, 2)}) flags"
        ),
        build_measure_array(measures, ["a", "b", "c"]),
    )
    return TrainingSet.prepare(staged(dataset), 2019, SMALL_MODEL_SETTINGS)


def predict_probabilities(training: TrainingSet, model) -> np.ndarray:
    return (
        with_probability(training.examples, model.trees)
        .toArrow()[PROBABILITY_COLUMN]
        .to_numpy()
    )


@pytest.mark.parametrize(
    "rows, rare_flags, bins", [(3000, 1, 32), (30_000, 90, 32), (900, 9, 99)]
)
def test_block_training_matches_spark_ml(spark, monkeypatch, rows, rare_flags, bins):
    training = make_training_set(spark, rows, rare_flags)
    base_params = replace(SMALL_MODEL_SETTINGS.boosting, max_bins=bins)
    grid = [base_params, replace(base_params, max_depth=1, learning_rate=0.05)]
    spark_ml_models = training.fit_all(grid)
    monkeypatch.setattr(classifier, "DENSE_CELLS", 0)
    for actual, expected in zip(training.fit_all(grid), spark_ml_models, strict=True):
        assert predict_probabilities(training, actual) == pytest.approx(
            predict_probabilities(training, expected), abs=1e-9
        )
        importances = [
            model.trees.featureImportances.toArray() for model in (actual, expected)
        ]
        assert importances[0] == pytest.approx(importances[1], abs=1e-9)


def test_large_sparse_dataset_is_not_densified(spark, monkeypatch):
    training = make_training_set(spark, 12_000, 6000)
    monkeypatch.setattr(GBTClassifier, "fit", lambda *_: pytest.fail("held every cell"))
    model = training.fit(SMALL_MODEL_SETTINGS.boosting)
    assert model.trees.numFeatures == len(model.encoding.numbers) + 6001
    assert model.trees.featureImportances[model.trees.numFeatures - 1] > 0.1


def test_scores_are_independent_of_parallelism_and_executor_loss(spark, monkeypatch):
    training = make_training_set(spark, 3000, 20)
    monkeypatch.setattr(classifier, "DENSE_CELLS", 0)
    expected = predict_probabilities(
        training, training.fit(SMALL_MODEL_SETTINGS.boosting)
    )
    original_fn = boosting._advanced
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    monkeypatch.setattr(boosting, "CHECKPOINT_TREES", 2)
    monkeypatch.setattr(
        boosting,
        "_advanced",
        lambda *args: simulate_executor_loss(spark) or original_fn(*args),
    )
    assert (
        predict_probabilities(training, training.fit(SMALL_MODEL_SETTINGS.boosting))
        == expected
    ).all()


def test_block_trained_model_can_be_saved_and_explained(
    spark, small_dir, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(classifier, "DENSE_CELLS", 0)
    single_example_dir = tables(
        order_lines=orders_from_quantities({"NE1": [0] * 4 + [1] * 3})
    )
    for n, data_dir in enumerate([small_dir, single_example_dir]):
        rows = collect_rows(
            queries.explain_predictions(
                spark, data_dir, SMALL_MODEL_SETTINGS, f"{tmp_path}/{n}"
            )
        )
        assert rows
        for row in rows:
            log_odds = row["base_log_odds"] + sum(
                row[f"{family}_part"] for family in FEATURE_FAMILIES
            )
            assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
                row[PROBABILITY_COLUMN], abs=1e-12
            )
