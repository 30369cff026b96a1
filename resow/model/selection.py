"""Feature selection by correlation with the repeat-purchase label."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from resow.config import Settings
from resow.model.correlation import feature_statistics
from resow.model.flags import KnownFlags
from resow.operators.packing import (
    CATEGORICAL_COLUMNS,
    KEYS,
    get_measure_names,
    unpack_measures,
)
from resow.session import run_concurrently
from resow.sources.tables import create_local_df


class SelectedFeature(NamedTuple):
    """A selected feature, its selection reason, and its rank if it is among the most correlated."""

    feature: str
    # 'key', 'category' or 'correlated'
    reason: str
    corr_rank: int | None


@dataclass(frozen=True)
class FeatureSelection:
    """Selected features in a stable order: keys, categoricals, correlated features, then flags."""

    # All selected features except the flags.
    kept: tuple[SelectedFeature, ...]
    # The (min, max) of each selected measure, most correlated first.
    ranges: dict[str, tuple[float, float]]
    flags: KnownFlags

    def reduce(self, dataset: DataFrame) -> DataFrame:
        """Project a packed dataset to the selected features and label, one column per measure."""
        return unpack_measures(dataset, list(self.ranges))

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the selected features as a DataFrame, with their order in ``position``."""
        rows = [(position, *feature) for position, feature in enumerate(self.kept)]
        schema = "position int, feature string, reason string, corr_rank int"
        flags_df = self.flags.table.selectExpr(
            f"place + {len(rows)}", "flag", "'activity'", "NULL"
        )
        return create_local_df(spark, rows, schema).union(flags_df)


def select_features(dataset: DataFrame, settings: Settings) -> FeatureSelection:
    """Select the keys, categoricals, features most correlated with the label, and all flags."""
    top_features, flags = run_concurrently(
        dataset.sparkSession,
        lambda: _get_top_correlated_features(dataset, settings),
        lambda: KnownFlags.fit(dataset),
    )
    ranks = {row.feature: rank for rank, row in enumerate(top_features, start=1)}
    features_by_reason = {
        "key": KEYS,
        "category": CATEGORICAL_COLUMNS,
        "correlated": ranks,
    }
    selected = {}
    for reason, features in features_by_reason.items():
        for feature in features:
            selected.setdefault(
                feature, SelectedFeature(feature, reason, ranks.get(feature))
            )
    measures = set(get_measure_names(dataset))
    ranges = {
        row.feature: (row.low, row.high)
        for row in top_features
        if row.feature in measures
    }
    return FeatureSelection(tuple(selected.values()), ranges, flags)


def _get_top_correlated_features(dataset: DataFrame, settings: Settings) -> list[Row]:
    # Round so that scores differing only by floating-point summation order tie and sort by name.
    score = F.round(
        F.abs("correlation") if settings.rank_by_strength else "correlation", 9
    )
    ranked_df = feature_statistics(dataset).dropna().orderBy(score.desc(), "feature")
    return ranked_df.take(settings.correlated_features)
