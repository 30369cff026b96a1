"""Gradient-boosted trees that predict the probability of a customer buying again."""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.config import Boosting, Settings
from resow.model.boosting import fit_in_blocks
from resow.model.categories import Codes, Rates
from resow.model.encoding import VECTOR_COLUMN, Encoding
from resow.model.flags import HashedFlags
from resow.model.selection import FeatureSelection, select_features
from resow.operators.packing import KEYS, LABEL
from resow.session import map_concurrently, run_concurrently
from resow.storage.files import Folder
from resow.storage.scratch import materialize

PROBABILITY_COLUMN = "stay_probability"
TREES = "trees"
# Also the probability predicted for every customer when there are no training examples.
DECISION_THRESHOLD = 0.5
# Maximum size (examples x features) for dense Spark ML training; larger sets use compact blocks.
DENSE_CELLS = 1 << 25


@dataclass(frozen=True)
class RetentionModel:
    """Fitted trees together with their feature definitions and encoding."""

    # Settings used to build the training rows. Rows to be scored must use the same settings.
    settings: Settings
    encoding: Encoding
    # None if the training set was empty.
    trees: GBTClassificationModel | None

    def score(self, rows: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` and the ``stay_probability`` of each row."""
        return with_probability(self.encoding.vectors(rows, keep_columns), self.trees)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Predict whether each customer will buy again (1) or not (0), with that class's probability."""
        return self.score(rows, KEYS).selectExpr(
            *KEYS,
            f"int({PROBABILITY_COLUMN} > {DECISION_THRESHOLD}) AS prediction",
            f"greatest({PROBABILITY_COLUMN}, 1 - {PROBABILITY_COLUMN}) AS probability",
        )

    def save(self, folder: Folder) -> None:
        """Save all artifacts needed for scoring to an empty folder."""
        folder.write_text("settings.json", json.dumps(asdict(self.settings), indent=2))
        self.encoding.save(folder)
        if self.trees is not None:
            self.trees.write().session(folder.spark).save((folder / TREES).path)

    @classmethod
    def load(cls, folder: Folder) -> "RetentionModel":
        """Load a saved model from a folder."""
        reader = GBTClassificationModel.read().session(folder.spark)
        trees = reader.load((folder / TREES).path) if folder.has(TREES) else None
        return cls(cls.load_settings(folder), Encoding.load(folder), trees)

    @staticmethod
    def load_settings(folder: Folder) -> Settings:
        """Load only the settings of a saved model."""
        return Settings.from_dict(json.loads(folder.read_text("settings.json")))


@dataclass(frozen=True)
class TrainingSet:
    """Preprocessed training data that can be reused to fit multiple models."""

    settings: Settings
    selection: FeatureSelection
    encoding: Encoding
    # The label and feature vector of each training row.
    examples: DataFrame
    example_count: int

    @classmethod
    def prepare(
        cls,
        dataset: DataFrame,
        before_season: int,
        settings: Settings,
        preselected: FeatureSelection | None = None,
    ) -> "TrainingSet":
        """Select and encode features on all rows, using those before ``before_season`` as examples.

        The dataset is read several times, so it should be materialized. Pass ``preselected`` to
        reuse a feature selection already computed on it.
        """
        spark = dataset.sparkSession
        train_df = dataset.filter(f"season < {before_season}")
        use_target_encoding = settings.rate_categories
        num_buckets = settings.flag_slots
        selection, codes, hashed_flags, count = run_concurrently(
            spark,
            lambda: preselected or select_features(dataset, settings),
            lambda: (
                Rates.fit(dataset, before_season)
                if use_target_encoding
                else Codes.fit(dataset)
            ),
            lambda: HashedFlags.fit(dataset, num_buckets) if num_buckets else None,
            train_df.count,
        )
        encoding = Encoding(codes, selection.ranges, hashed_flags or selection.flags)
        boosting = settings.boosting
        num_partitions = max(
            boosting.partitions, math.ceil(count / boosting.partition_rows)
        )
        # Split points come from a seeded sample, so a fixed row order makes the trees reproducible.
        vectors_df = encoding.vectors(train_df, [*KEYS, LABEL]).repartition(
            num_partitions, *KEYS
        )
        examples = materialize(
            vectors_df.sortWithinPartitions(*KEYS).select(LABEL, VECTOR_COLUMN)
        )
        return cls(settings, selection, encoding, examples, count)

    def fit(self, boosting: Boosting) -> RetentionModel:
        """Fit boosted trees with logistic loss and no row or feature subsampling."""
        return self.fit_all([boosting])[0]

    def fit_all(self, param_grid: Sequence[Boosting]) -> list[RetentionModel]:
        """Fit one model per parameter set. The sets may differ only in depth and learning rate."""
        classifiers = list(map(_build_classifier, param_grid))
        count = self.example_count
        num_numeric = len(self.encoding.numbers)
        num_flags = self.encoding.flags.count
        if count * (num_numeric + num_flags) > DENSE_CELLS:
            models = fit_in_blocks(
                classifiers, self.examples, count, num_numeric, num_flags
            )
        elif count:
            spark = self.examples.sparkSession
            models = map_concurrently(
                spark, lambda clf: clf.fit(self.examples), classifiers
            )
        else:
            models = [None] * len(param_grid)
        return [
            RetentionModel(
                replace(self.settings, boosting=boosting), self.encoding, trees
            )
            for boosting, trees in zip(param_grid, models, strict=True)
        ]


def with_probability(
    vectors_df: DataFrame, trees: GBTClassificationModel | None
) -> DataFrame:
    """Replace the feature vector with the predicted retention probability."""
    keep_columns = [column for column in vectors_df.columns if column != VECTOR_COLUMN]
    if trees is None:
        return vectors_df.select(
            *keep_columns, F.lit(DECISION_THRESHOLD).alias(PROBABILITY_COLUMN)
        )
    probability = vector_to_array(F.col(trees.getProbabilityCol()))[1]
    return trees.transform(vectors_df).select(
        *keep_columns, probability.alias(PROBABILITY_COLUMN)
    )


def _build_classifier(boosting: Boosting) -> GBTClassifier:
    return GBTClassifier(
        featuresCol=VECTOR_COLUMN,
        labelCol=LABEL,
        lossType="logistic",
        maxIter=boosting.trees,
        maxDepth=boosting.max_depth,
        stepSize=boosting.learning_rate,
        maxBins=boosting.max_bins,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=boosting.seed,
    )
