"""Prediction explanations: an exact decomposition of each customer's log-odds by feature."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import array_sql, aliased_columns, text_literal
from resow.model.classifier import (
    PROBABILITY_COLUMN,
    TREES,
    RetentionModel,
    with_probability,
)
from resow.model.encoding import FEATURE_FAMILIES, VECTOR_COLUMN
from resow.model.shapley import Condition, Leaf, compute_shapley_values, expected_value
from resow.storage.files import Folder

# The margin of Spark's gradient-boosted trees is half the log-odds.
LOG_ODDS_PER_MARGIN = 2


def read_leaves(model: RetentionModel, folder: Folder) -> list[Leaf]:
    """Read a saved model's leaves in log-odds. Only the saved files expose per-node row counts."""
    if model.trees is None:
        return []
    node_rows = folder.spark.read.parquet((folder / TREES / "data").path).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def iter_leaves(
        tree_id: int, weight: float, node_id: int, path: dict[int, Condition]
    ) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            yield Leaf(LOG_ODDS_PER_MARGIN * weight * node.prediction, path)
            return
        feature_index, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        lower, upper, fraction = path.get(feature_index, Condition())
        left = (lower, min(upper, threshold))
        right = (max(lower, threshold), upper)
        for child_id, bounds in ((node.leftChild, left), (node.rightChild, right)):
            condition = Condition(
                *bounds, fraction * nodes[tree_id, child_id].rawCount / node.rawCount
            )
            yield from iter_leaves(
                tree_id, weight, child_id, path | {feature_index: condition}
            )

    tree_weights = enumerate(model.trees.treeWeights)
    return [
        leaf
        for tree_id, weight in tree_weights
        for leaf in iter_leaves(tree_id, weight, 0, {})
    ]


def explain(
    df: DataFrame,
    model: RetentionModel,
    leaves: Sequence[Leaf],
    keep_columns: Sequence[str],
    max_risk_features: int = 3,
) -> DataFrame:
    """Return ``keep_columns``, the predicted probability and a log-odds breakdown for each row.

    ``base_log_odds`` and the ``_part`` column of each feature family sum to the log-odds.
    ``risk_features`` lists the features with the most negative contributions, and
    ``risk_contributions`` holds those contributions. Rows are explained without a shuffle, and only
    features used by at least one tree are passed to Python.
    """
    used_indices = sorted({index for leaf in leaves for index in leaf.conditions})
    features = (
        model.encoding.inputs().filter(F.col("place").isin(used_indices)).collect()
    )
    features.sort(key=lambda row: row.place)
    vectors_df = _with_shapley_values(
        model.encoding.vectors(df, keep_columns), leaves, used_indices
    )
    scored_df = with_probability(vectors_df, model.trees)

    def string_array_sql(values: Iterator[str]) -> str:
        return f"CAST({array_sql(map(text_literal, values))} AS ARRAY<STRING>)"

    def family_contribution_sql(family: str) -> str:
        values_sql = f"filter(shares, (x, n) -> {string_array_sql(row.family for row in features)}[n] = '{family}')"
        return f"aggregate({values_sql}, 0D, (total, x) -> total + x)"

    names_sql = string_array_sql(row.feature for row in features)
    pairs_sql = f"zip_with(shares, {names_sql}, (x, name) -> named_struct('share', x, 'name', name))"
    top_risks_sql = f"slice(sort_array(filter({pairs_sql}, pair -> pair.share < 0)), 1, {max_risk_features})"
    return scored_df.select("*", *aliased_columns(worst=top_risks_sql)).select(
        *keep_columns,
        PROBABILITY_COLUMN,
        F.lit(expected_value(leaves)).alias("base_log_odds"),
        *aliased_columns(
            {
                f"{family}_part": family_contribution_sql(family)
                for family in FEATURE_FAMILIES
            }
        ),
        *aliased_columns(risk_features="worst.name", risk_contributions="worst.share"),
    )


def _with_shapley_values(
    vectors_df: DataFrame, leaves: Sequence[Leaf], used_indices: list[int]
) -> DataFrame:
    """Add a ``shares`` column with the Shapley value of each feature in ``used_indices``."""
    if not used_indices:
        return vectors_df.withColumn("shares", F.array().cast("array<double>"))

    @F.arrow_udf("array<double>")
    def shapley_udf(values: pa.Array) -> pa.Array:
        shapley_values = compute_shapley_values(
            leaves,
            used_indices,
            values.flatten().to_numpy().reshape(-1, len(used_indices)),
        )
        offsets = np.arange(
            0, shapley_values.size + 1, len(used_indices), dtype=np.int32
        )
        return pa.ListArray.from_arrays(offsets, shapley_values.ravel())

    sliced_df = VectorSlicer(
        inputCol=VECTOR_COLUMN, outputCol="used", indices=used_indices
    ).transform(vectors_df)
    return sliced_df.select(
        *vectors_df.columns, shapley_udf(vector_to_array("used")).alias("shares")
    )
