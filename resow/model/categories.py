"""Categorical feature encoding: alphabetical ordinal codes or out-of-fold target encoding."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import array_sql, double_array_sql, aliased_columns, stack
from resow.operators.packing import CATEGORICAL_COLUMNS, LABEL
from resow.scaling.lookup import Lookup, get_broadcast_threshold, estimated_size_bytes
from resow.scaling.ordering import with_row_number
from resow.storage.files import Folder
from resow.storage.scratch import materialize

# Code assigned to categories that were not seen during fitting.
UNSEEN_CODE = -1
CODE_COLUMNS = {name: f"{name}_code" for name in CATEGORICAL_COLUMNS}
RATE_COLUMNS = {name: f"{name}_rate" for name in CATEGORICAL_COLUMNS}
NUM_FOLDS = 5
# Smoothing strength: the number of pseudo-observations at the global rate added to each category.
PRIOR_ROWS = 20
RATES_FILE = "rates.json"
# Assign all of a customer's seasons to the same fold to prevent label leakage between seasons.
FOLD_EXPR = f"int(aggregate(split(customer_id, ''), 0L, (total, c) -> total + ascii(c)) % {NUM_FOLDS})"
_UNPIVOT_CATEGORIES_EXPR = stack(
    {name: f"string({name})" for name in CATEGORICAL_COLUMNS}, "feature", "category"
)


def category_codes(dataset: DataFrame) -> DataFrame:
    """Assign 0-based codes to each categorical feature's values in lexicographic order."""
    counts_df = (
        dataset.selectExpr(_UNPIVOT_CATEGORIES_EXPR)
        .groupBy("feature", "category")
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return with_row_number(counts_df, "position", ["feature"], ["category"]).selectExpr(
        "feature", "category", "int(position - 1) AS code", "row_count"
    )


@dataclass(frozen=True)
class ByCategory:
    """A lookup table that maps each ``feature`` and ``category`` to a ``value``.

    Retailer cardinality grows with the data, so the mapping stays distributed; a StringIndexer
    would collect it to the driver.
    """

    table: DataFrame
    # Size in bytes of each feature's rows, estimated from the data.
    sizes: Mapping[str, int]

    @classmethod
    def of(cls, df: DataFrame, value_expr: str) -> "ByCategory":
        """Materialize the lookup table from a SQL value expression and estimate its size."""
        table = materialize(
            df.select("feature", "category", *aliased_columns(value=value_expr))
        )
        return cls(
            table,
            dict(table.groupBy("feature").agg(estimated_size_bytes(table)).collect()),
        )

    def attach(self, df: DataFrame, output_columns: Mapping[str, str]) -> DataFrame:
        """Look up each feature's value into its output column. Unknown categories get null."""
        keyed_df = self.table.selectExpr(
            "feature", "feature || '=' || category AS key", "value"
        )
        full_lookup = Lookup(keyed_df.drop("feature"), sum(self.sizes.values()))
        # Spark reuses one broadcast for all joins to the full table. Each join still counts it
        # towards task memory, so their combined size must fit within the broadcast threshold.
        reuse_broadcast = full_lookup.size * len(
            output_columns
        ) <= get_broadcast_threshold(df.sparkSession)
        for name, column in output_columns.items():
            feature_df = keyed_df.filter(f"feature = '{name}'").drop("feature")
            lookup = (
                full_lookup
                if reuse_broadcast
                else Lookup(feature_df, self.sizes.get(name, 0))
            )
            left_df = df.withColumn("key", F.expr(f"'{name}=' || string({name})"))
            df = (
                lookup.join_to(left_df, ["key"])
                .drop("key")
                .withColumnRenamed("value", column)
            )
        return df

    def save(self, folder: Folder) -> None:
        """Save the table with its schema and sizes so that loading it triggers no Spark job."""
        self.table.write.parquet((folder / "categories").path)
        metadata = {"schema": self.table.schema.toDDL(), "sizes": self.sizes}
        folder.write_text("categories.json", json.dumps(metadata))

    @classmethod
    def load(cls, folder: Folder) -> "ByCategory":
        """Load a saved lookup table from a folder."""
        metadata = json.loads(folder.read_text("categories.json"))
        reader = folder.spark.read.schema(metadata["schema"])
        return cls(reader.parquet((folder / "categories").path), metadata["sizes"])


@dataclass(frozen=True)
class Codes:
    """Alphabetical ordinal encoding, which limits tree splits to ranges of category names."""

    values: ByCategory

    @classmethod
    def fit(cls, dataset: DataFrame) -> "Codes":
        """Assign a code to each category in the dataset."""
        return cls(ByCategory.of(category_codes(dataset), "code"))

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the ``CODE_COLUMNS``."""
        return self.values.attach(df, CODE_COLUMNS).fillna(
            UNSEEN_CODE, list(CODE_COLUMNS.values())
        )

    def save(self, folder: Folder) -> None:
        """Save the codes in the format read by ``load_categories``."""
        self.values.save(folder)


@dataclass(frozen=True)
class Rates:
    """Target encoding that maps each category to its smoothed retention rate.

    Training rows get out-of-fold rates, while later rows get rates computed from all folds. Each
    list of rates has one entry per held-out fold, followed by the rate over all folds.
    """

    values: ByCategory
    # Global retention rates; None where there are no rows to compute one from.
    priors: Sequence[float | None]
    before_season: int

    @classmethod
    def fit(cls, dataset: DataFrame, before_season: int) -> "Rates":
        """Fit on the rows before ``before_season``, in a single pass with map-side aggregation."""
        folds = range(NUM_FOLDS + 1)
        agg_exprs = {
            "rows": array_sql(f"count_if(fold <> {fold})" for fold in folds),
            "stayed": array_sql(
                f"count_if(fold <> {fold} AND {LABEL} = 1)" for fold in folds
            ),
        }
        counts_df = materialize(
            dataset.filter(f"season < {before_season}")
            .select(*CATEGORICAL_COLUMNS, LABEL, *aliased_columns(fold=FOLD_EXPR))
            .selectExpr("fold", LABEL, _UNPIVOT_CATEGORIES_EXPR)
            .groupBy("feature", "category")
            .agg(*aliased_columns(agg_exprs))
        )
        # Each row is counted once per feature, so any single feature gives the global totals.
        prior_exprs = (
            f"try_divide(sum(stayed[{fold}]), sum(rows[{fold}]))" for fold in folds
        )
        priors = list(
            counts_df.filter(f"feature = '{CATEGORICAL_COLUMNS[0]}'")
            .selectExpr(*prior_exprs)
            .first()
        )
        smoothing_expr = f"(prior, n) -> (stayed[n] + {PRIOR_ROWS} * prior) / (rows[n] + {PRIOR_ROWS})"
        values = ByCategory.of(
            counts_df, f"transform({_double_array_sql(priors)}, {smoothing_expr})"
        )
        return cls(values, priors, before_season)

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add ``fold``, ``prior`` and the ``RATE_COLUMNS``. Unseen categories fall back to the prior."""
        holdout_fold = f"IF(season < {self.before_season}, fold, {NUM_FOLDS})"
        folds_df = df.withColumn("fold", F.expr(FOLD_EXPR))
        folds_df = folds_df.withColumn(
            "prior", F.expr(f"{_double_array_sql(self.priors)}[{holdout_fold}]")
        )
        rates = {
            c: F.expr(f"coalesce({c}[{holdout_fold}], prior)")
            for c in RATE_COLUMNS.values()
        }
        return self.values.attach(folds_df, RATE_COLUMNS).withColumns(rates)

    def attach(self, df: DataFrame) -> DataFrame:
        """Add the rates as the ``CODE_COLUMNS``."""
        codes = {
            CODE_COLUMNS[c]: f"coalesce({RATE_COLUMNS[c]}, {UNSEEN_CODE})"
            for c in CATEGORICAL_COLUMNS
        }
        return self.with_rates(df).select(*df.columns, *aliased_columns(codes))

    def save(self, folder: Folder) -> None:
        """Save the rates in the format read by ``load_categories``."""
        self.values.save(folder)
        metadata = {"priors": self.priors, "before_season": self.before_season}
        folder.write_text(RATES_FILE, json.dumps(metadata))


def load_categories(folder: Folder) -> Codes | Rates:
    """Load saved category codes or rates from a folder."""
    values = ByCategory.load(folder)
    if folder.has(RATES_FILE):
        return Rates(values, **json.loads(folder.read_text(RATES_FILE)))
    return Codes(values)


def _double_array_sql(values: Sequence[float | None]) -> str:
    return double_array_sql(
        "NULL" if value is None else f"{value!r}D" for value in values
    )
