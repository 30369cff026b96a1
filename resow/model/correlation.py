"""Summary statistics, label correlations and pairwise correlations of packed numeric features."""

from itertools import combinations

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame

from resow.functions.sql import (
    array_sql,
    double_array_sql,
    aliased_columns,
    text_literal,
)
from resow.operators.packing import (
    LABEL,
    MEASURES,
    build_measure_array,
    get_measure_names,
)
from resow.sources.tables import create_local_df
from resow.storage.scratch import materialize

# Numeric columns of a training table that are stored outside the measures array.
EXTRA_NUMERIC_COLUMNS = ("season", LABEL, "size_tier", "fav_month")


def per_measure(table: DataFrame, **figures: str) -> DataFrame:
    """Return one row per packed measure, with its name in ``feature`` and aggregates of its ``value``.

    Measures are exploded and aggregated map-side, so each task shuffles one row per measure.
    """
    names_expr = f"CAST({array_sql(map(text_literal, get_measure_names(table)))} AS ARRAY<STRING>)"
    return (
        table.selectExpr("*", f"posexplode_outer({MEASURES}) AS (place, value)")
        .groupBy("place")
        .agg(*aliased_columns(figures))
        .filter("place IS NOT NULL")
        .selectExpr(f"{names_expr}[place] AS feature", *figures)
    )


def feature_statistics(dataset: DataFrame) -> DataFrame:
    """Compute each numeric feature's ``low``, ``high`` and Pearson ``correlation`` with the label.

    The correlation is null if the feature or the label is constant. Because the label is binary,
    the squared correlation is the ratio of the between-class to the total sum of squares.
    """
    # Detect constant features by their range, since rounding can give them a tiny nonzero variance.
    is_non_constant = "min(lows[place]) < max(highs[place]) AND count(*) > 1"
    mean_diff = f"sum(IF({LABEL} = 1, value, -value))"
    between_class = (
        f"{mean_diff} * sqrt(min(row_count) / sum(row_count) * max(row_count))"
    )
    within_class = "sqrt(sum((row_count - 1) * variances[place]))"
    pearson = f"try_divide({between_class}, hypot({between_class}, {within_class}))"
    return per_measure(
        _summarize_by_label(_pack_numeric_columns(dataset)),
        low="min(lows[place])",
        high="max(highs[place])",
        correlation=f"IF({is_non_constant}, greatest(-1, least(1, coalesce({pearson}, 0))), NULL)",
    )


def correlation_matrix(dataset: DataFrame) -> DataFrame:
    """Compute the correlation of every pair of non-constant numeric features."""
    numeric_df = materialize(_pack_numeric_columns(dataset))
    names = get_measure_names(numeric_df)
    weight_expr = "IF(min(value) < max(value), try_divide(1, stddev_pop(value)), NULL)"
    weights = dict(per_measure(numeric_df, weight=weight_expr).dropna().collect())
    pairs = []
    if weights:
        # Scale first, as Spark treats near-zero variance as constant. Correlations are unaffected.
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense([weights.get(name, 0.0) for name in names]),
            inputCol="vector",
            outputCol="scaled",
        )
        scaled_df = scaler.transform(
            numeric_df.select(array_to_vector(MEASURES).alias("vector"))
        )
        matrix = Correlation.corr(scaled_df, "scaled").first()[0].toArray().clip(-1, 1)
        indices = {name: i for i, name in enumerate(names)}
        pairs = [
            (a, b, matrix[indices[a], indices[b]])
            for a, b in combinations(sorted(weights), 2)
        ]
    schema = "feature_a string, feature_b string, correlation double"
    return create_local_df(dataset.sparkSession, pairs, schema)


def _summarize_by_label(numeric_df: DataFrame) -> DataFrame:
    """Return one packed row of means, ranges and variances per label, without exploding rows."""
    metrics = Summarizer.metrics("count", "mean", "variance", "min", "max")
    summary_df = numeric_df.groupBy(LABEL).agg(
        metrics.summary(array_to_vector(MEASURES)).alias("own")
    )
    metric_columns = {
        "means": "mean",
        "variances": "variance",
        "lows": "min",
        "highs": "max",
    }
    return summary_df.select(
        LABEL,
        *aliased_columns(row_count="own.count"),
        *(
            vector_to_array(summary_df.own[metric]).alias(name)
            for name, metric in metric_columns.items()
        ),
    ).select("*", build_measure_array("means", get_measure_names(numeric_df)))


def _pack_numeric_columns(dataset: DataFrame) -> DataFrame:
    values_expr = f"concat({MEASURES}, {double_array_sql(EXTRA_NUMERIC_COLUMNS)})"
    return dataset.select(
        LABEL,
        build_measure_array(
            values_expr, [*get_measure_names(dataset), *EXTRA_NUMERIC_COLUMNS]
        ),
    )
