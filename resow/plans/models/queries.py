"""Queries for retention model training, evaluation and inference.

Queries that need the run season's model load it from ``store_dir``, training it first if missing.
Without ``store_dir`` they share a store scoped to the Spark application and keyed by the current
contents of the input tables, so a stale model is never used after the inputs change.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from resow import jobs
from resow.config import DEFAULTS, Settings
from resow.functions.sql import aliased_columns
from resow.model import (
    categories,
    correlation,
    encoding,
    explanations,
    flags,
    scoring,
    selection,
)
from resow.model.classifier import PROBABILITY_COLUMN, RetentionModel
from resow.operators.contacts import activity_flags
from resow.operators.datasets import (
    build_customer_histories,
    build_scoring_contexts,
    scoring_dataset,
    training_dataset,
)
from resow.operators.packing import CATEGORICAL_COLUMNS, KEYS, LABEL
from resow.session import map_concurrently, run_concurrently
from resow.sources.tables import Tables
from resow.storage.scratch import staged
from resow.storage.store import open_store

# Number of hash buckets to evaluate for contact flags when ``flag_slots`` is not set.
TRIAL_FLAG_SLOTS = 64


def label_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation of each numeric training feature with the retention label.

    Uses Pearson correlation across all seasons. The result is null for constant features.
    """
    statistics = correlation.feature_statistics(
        _build_dataset_without_flags(spark, data_dir, settings)
    )
    return statistics.select("feature", "correlation")


def feature_correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations of numeric training features to identify redundant ones."""
    return correlation.correlation_matrix(
        _build_dataset_without_flags(spark, data_dir, settings)
    )


def select_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Select the model's columns, store the list under the run season, and return it.

    Keeps the keys, the categorical features, the features most correlated with the label, and all
    contact flags.
    """
    selected_features = selection.select_features(
        staged(_build_training_dataset(spark, data_dir, settings)), settings
    )
    store = open_store(spark, store_dir)
    store.write("columns", settings.run_season, selected_features.table(spark))
    return (
        store.read("columns", settings.run_season).orderBy("position").drop("position")
    )


def reduced_feature_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Write the selected columns of the training dataset to CSV and read them back.

    The table defines the scoring schema: keys, label, categorical features, ``flags``, and the
    selected numeric features, most correlated first. ``flags`` lists each row's contact flags by
    their exact names. Training writes the same table and pins its model to that version.
    """
    dataset = staged(_build_training_dataset(spark, data_dir, settings))
    feature_table = selection.select_features(dataset, settings).reduce(dataset)
    store = open_store(spark, store_dir)
    version = jobs.store_features_csv(feature_table, store, settings.run_season)
    return store.read_version(jobs.SHEET, version, csv=True)


def category_codes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ordinal encoding for each value of each categorical feature.

    Values are indexed from 0 in lexicographic order, so month 10 comes before month 2.
    """
    return categories.category_codes(
        _build_dataset_without_flags(spark, data_dir, settings)
    )


def out_of_fold_encoding(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute out-of-fold target encodings (retention rates per category) for each training row.

    Customers are split into five folds by ID. Training rows use rates from the other folds and
    holdout rows use all five, which prevents label leakage. Rates are smoothed towards the global
    ``prior`` with a weight of 20 rows. The model trains on them when ``rate_categories`` is set.
    """
    dataset = staged(
        _build_dataset_without_flags(spark, data_dir, settings).select(
            *KEYS, LABEL, *CATEGORICAL_COLUMNS
        )
    )
    encoded = categories.Rates.fit(dataset, settings.run_season).with_rates(dataset)
    territory_columns = ("main_region", "main_area", "ret_main_region", "ret_main_area")
    category_columns = (
        *territory_columns,
        "size_tier",
        "fav_product",
        "fav_month",
        "fav_retailer",
    )
    rate_columns = map(categories.RATE_COLUMNS.get, category_columns)
    return encoded.selectExpr(
        *KEYS,
        LABEL,
        encoding.holdout_split_expr(settings),
        "fold",
        "prior",
        *rate_columns,
    )


def hashed_flag_slots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report hash collisions between contact flags, to help tune ``flag_slots``.

    ``row_count`` is the number of customer-season pairs with the flag. ``slot_share`` is the flag's
    share of its hash bucket's total count; a value near 1 means few collisions.
    """
    contact_flags = activity_flags(Tables(spark, data_dir).contacts, settings)
    counts = contact_flags.groupBy("flag").agg(*aliased_columns(row_count="count(*)"))
    return flags.slot_collisions(counts, settings.flag_slots or TRIAL_FLAG_SLOTS)


def model_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the encoded and scaled training dataset, with the run season as the holdout set.

    Numeric features are min-max scaled to [0, 1] over all rows. Constant features are set to 0.
    """
    return encoding.model_matrix(
        staged(_build_training_dataset(spark, data_dir, settings)), settings
    )


def train_retention_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the training job, and score its stored feature table with the reloaded model.

    The model is trained on seasons before the run season. Run season rows are marked 'holdout'.
    """
    tables = Tables(spark, data_dir)
    jobs.train(tables, jobs.resolve_model_store(tables, settings, store_dir), settings)
    model, feature_table = _load_model_and_features(
        spark, data_dir, settings, store_dir
    )
    scored = model.score(feature_table, [*KEYS, LABEL])
    return scored.selectExpr(
        *KEYS, LABEL, encoding.holdout_split_expr(settings), PROBABILITY_COLUMN
    )


def predict_next_season(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Run the prediction job and return the stored retention predictions for next season.

    ``prediction`` is 1 for a retained customer. ``probability`` refers to the predicted class, so
    it is always at least 0.5.
    """
    tables = Tables(spark, data_dir)
    store = jobs.resolve_model_store(tables, settings, store_dir)
    jobs.predict(tables, store, settings)
    return jobs.read_predictions(store, settings.next_season)


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Decompose the stored model's log-odds for each current customer into feature contributions.

    Contributions are exact Shapley values. ``base_log_odds`` (the training set mean) plus the five
    feature group totals equals the retention log-odds. ``risk_features`` lists the three features
    with the most negative contributions, as a starting point for field staff.
    """
    tables = Tables(spark, data_dir)
    store = jobs.resolve_model_store(tables, settings, store_dir)
    histories = jobs.histories_if_untrained(tables, store, settings)
    jobs.train_if_missing(tables, store, settings, histories)
    model_dir = store.folder(jobs.MODEL, settings.run_season)
    model = RetentionModel.load(model_dir)
    leaves, customers = run_concurrently(
        spark,
        lambda: explanations.read_leaves(model, model_dir),
        lambda: _build_scoring_dataset(spark, data_dir, model, settings, histories),
    )
    return explanations.explain(customers, model, leaves, ["customer_id", "size_tier"])


def score_saved_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Score the reloaded feature CSV and next season's rows aligned to its schema.

    Uses the CSV that the model was trained with. ``known_flags`` counts a row's flags that occur in
    the CSV, and ``unknown_flags`` counts the rest, which are ignored. Next season has no label.
    """
    model, saved_features = _load_model_and_features(
        spark, data_dir, settings, store_dir, csv=True
    )
    return scoring.score_with_saved_schema(
        saved_features, _build_scoring_dataset(spark, data_dir, model, settings), model
    )


def next_best_campaign(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Rank the campaigns each current customer has not yet received by predicted response.

    ``campaign_probability`` is the retention probability with the campaign's most common flag
    added, and ``expected_gain`` is the resulting incremental volume. The model captures correlation
    between visits and retention, not causation, so treat the gains as hypotheses to test.
    """
    tables = Tables(spark, data_dir)
    store = jobs.resolve_model_store(tables, settings, store_dir)
    histories = jobs.histories_if_untrained(tables, store, settings)
    jobs.train_if_missing(tables, store, settings, histories)
    model, feature_table = jobs.read_model_with_features(store, settings.run_season)
    customers = _build_scoring_dataset(spark, data_dir, model, settings, histories)
    return scoring.rank_campaigns(
        customers,
        scoring.get_most_common_flags(feature_table, settings.campaigns),
        model,
    )


def season_model_store(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Store the previous and current seasons' models and compare them on the run season's rows.

    Each model scores the rows twice: as fitted, and reloaded by season after both models are saved.
    The two probabilities must be equal.
    """
    dataset = staged(_build_training_dataset(spark, data_dir, settings))
    holdout = dataset.filter(f"season = {settings.run_season}")
    store = open_store(spark, store_dir)
    seasons = [settings.run_season - 1, settings.run_season]

    def fit_model(season: int) -> RetentionModel:
        dataset_to_date = dataset.filter(f"season <= {season}")
        return jobs.fit_and_store(dataset_to_date, store, settings.as_of(season))

    def compare_scores(season: int, model: RetentionModel) -> DataFrame:
        fitted_scores = model.score(holdout, ["customer_id", LABEL])
        reloaded_scores = jobs.read_model(store, season).score(holdout, ["customer_id"])
        return (
            fitted_scores.withColumnRenamed(PROBABILITY_COLUMN, "fitted_probability")
            .join(
                reloaded_scores.withColumnRenamed(
                    PROBABILITY_COLUMN, "reloaded_probability"
                ),
                "customer_id",
            )
            .selectExpr(f"{season} AS run_season", "*")
        )

    models = map_concurrently(spark, fit_model, seasons)
    return reduce(
        DataFrame.unionByName, map_concurrently(spark, compare_scores, seasons, models)
    )


def _build_training_dataset(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    tables = Tables(spark, data_dir)
    return training_dataset(tables.orders, tables.contacts, settings, tables.shares)


def _build_dataset_without_flags(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Build the training dataset without reading contacts, for analyses that do not use flags."""
    tables = Tables(spark, data_dir)
    return training_dataset(tables.orders, None, settings, tables.shares)


def _build_scoring_dataset(
    spark: SparkSession,
    data_dir: str,
    model: RetentionModel,
    settings: Settings,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Build the scoring dataset for current customers the same way as the prediction job."""
    tables = Tables(spark, data_dir)
    scoring_settings = settings.for_scoring(model.settings)
    # Another run may have stored a model with different settings since the histories were built.
    reusable_histories = histories if scoring_settings == settings else None
    return scoring_dataset(
        tables.orders,
        tables.contacts,
        scoring_settings,
        tables.shares,
        reusable_histories,
    )


def _load_model_and_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    store_dir: str | None,
    csv: bool = False,
) -> tuple[RetentionModel, DataFrame]:
    """Load the run season's model and its feature table, training the model first if missing."""
    tables = Tables(spark, data_dir)
    store = jobs.resolve_model_store(tables, settings, store_dir)
    jobs.train_if_missing(tables, store, settings)
    return jobs.read_model_with_features(store, settings.run_season, csv)
