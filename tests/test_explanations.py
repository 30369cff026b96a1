"""Tests that explanations are the stored model's exact Shapley values and reproduce its scores."""

import math
import random
from itertools import permutations

import numpy as np
import pytest

from resow import Boosting, Settings, jobs
from resow.model.encoding import FEATURE_FAMILIES, VECTOR_COLUMN
from resow.model.shapley import Condition, Leaf, compute_shapley_values
from resow.plans.features.queries import scoring_dataset
from resow.plans.models import queries
from resow.storage.store import Store
from tests.compare import rows_by_key
from tests.rows import order

SHALLOW_TREE_SETTINGS = Settings(boosting=Boosting(trees=4, max_depth=2))


def shapley_values(value_fn, features: list[int]) -> dict[int, float]:
    """Return each feature's marginal contribution, averaged over all permutations."""
    values = dict.fromkeys(features, 0.0)
    for permutation in permutations(features):
        for position, feature in enumerate(permutation):
            contribution = value_fn(permutation[: position + 1]) - value_fn(
                permutation[:position]
            )
            values[feature] += contribution / math.factorial(len(features))
    return values


def test_shapley_values_match_brute_force():
    rng, features = random.Random(6), [3, 4, 7, 8, 9]

    def make_condition() -> Condition:
        return Condition(
            rng.choice([-math.inf, 0]), rng.choice([1, math.inf]), rng.random()
        )

    leaves = [
        Leaf(
            rng.uniform(-2, 2),
            {feature: make_condition() for feature in rng.sample(features, size)},
        )
        for size in (0, 1, 2, 3, 4, 5, 5)
    ]
    rows = np.array([rng.choices([0.0, 1.0, 1.0, 2.0], k=5) for _ in range(12)])
    for row, actual in zip(rows, compute_shapley_values(leaves, features, rows)):
        feature_values = dict(zip(features, row))

        def evaluate_coalition(
            coalition: tuple, feature_values: dict = feature_values
        ) -> float:
            def get_weight(feature: int, c: Condition) -> float:
                return (
                    c.above < feature_values[feature] <= c.up_to
                    if feature in coalition
                    else c.share
                )

            return sum(
                v * math.prod(map(get_weight, path, path.values()))
                for v, path in leaves
            )

        assert list(actual) == pytest.approx(
            list(shapley_values(evaluate_coalition, features).values())
        )


def test_explanations_match_brute_force_on_saved_trees_and_training_data(
    spark, small_dir, tmp_path
):
    explanations = queries.explain_predictions(
        spark, small_dir, SHALLOW_TREE_SETTINGS, str(tmp_path)
    )
    explanations = rows_by_key(explanations, "customer_id")
    store = Store(spark, str(tmp_path))
    model, features_df = jobs.read_model_with_features(store, 2019)
    node_rows = spark.read.parquet(
        f"{store.folder(jobs.MODEL, 2019).path}/trees/data"
    ).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    inputs = rows_by_key(model.encoding.inputs(), "place")
    train_rows = model.encoding.vectors(
        features_df.filter("season < 2019"), []
    ).collect()
    train_matrix = np.array([row[VECTOR_COLUMN].toArray() for row in train_rows])

    def evaluate_tree(
        tree_id: int,
        vector,
        coalition: tuple,
        node_id: int = 0,
        samples: np.ndarray = train_matrix,
    ) -> float:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return 2 * (0.1 if tree_id else 1) * node.prediction
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        left_mask = samples[:, feature] <= threshold
        left_weight = (
            vector[feature] <= threshold if feature in coalition else left_mask.mean()
        )
        left = evaluate_tree(
            tree_id, vector, coalition, node.leftChild, samples[left_mask]
        )
        right = evaluate_tree(
            tree_id, vector, coalition, node.rightChild, samples[~left_mask]
        )
        return left_weight * left + (1 - left_weight) * right

    customers = model.encoding.vectors(
        scoring_dataset(spark, small_dir), ["customer_id"]
    ).collect()
    assert len(customers) == len(explanations) > 100
    for customer_id, vector in customers[:25]:
        contributions, row = dict.fromkeys(inputs, 0.0), explanations[customer_id]
        for tree_id in range(4):
            split_features = {
                n.split.featureIndex for (t, _), n in nodes.items() if t == tree_id
            } - {-1}
            tree_shap = shapley_values(
                lambda coalition, t=tree_id, v=vector: evaluate_tree(t, v, coalition),
                list(split_features),
            )
            contributions |= {
                index: contributions[index] + value
                for index, value in tree_shap.items()
            }
        for family in FEATURE_FAMILIES:
            family_total = sum(
                v
                for index, v in contributions.items()
                if inputs[index]["family"] == family
            )
            assert row[f"{family}_part"] == pytest.approx(family_total, abs=1e-12)
        top_risks = sorted(
            (v, inputs[index]["feature"]) for index, v in contributions.items() if v < 0
        )[:3]
        assert row["risk_features"] == [name for _, name in top_risks]
        assert row["risk_contributions"] == pytest.approx(
            [value for value, _ in top_risks]
        )
    for row in explanations.values():
        log_odds = row["base_log_odds"] + sum(
            row[f"{family}_part"] for family in FEATURE_FAMILIES
        )
        assert 1 / (1 + math.exp(-log_odds)) == pytest.approx(
            row["stay_probability"], abs=1e-12
        )
