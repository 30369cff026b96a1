"""Feature encoding: encode categoricals, min-max scale measures and binary-encode flags."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.config import Settings
from resow.functions.sql import double_array_sql
from resow.model.categories import CODE_COLUMNS, Codes, Rates, load_categories
from resow.model.correlation import per_measure
from resow.model.flags import FLAG_VECTOR_COLUMN, HashedFlags, KnownFlags, load_flags
from resow.operators.packing import (
    CATEGORICAL_COLUMNS,
    FLAGS,
    KEYS,
    LABEL,
    MEASURES,
    build_measure_array,
    get_measure_names,
    select_measures_expr,
)
from resow.session import run_concurrently
from resow.sources.tables import create_local_df
from resow.storage.files import Folder

VECTOR_COLUMN = "inputs"
FEATURE_FAMILIES = ("customer", "retailer", "product", "company", "activity")
FAMILY_PREFIXES = {"ret": "retailer", "kpi": "company", "product": "product"}


def holdout_split_expr(settings: Settings) -> str:
    """Return a SQL expression that marks the run season as holdout and all others as train."""
    return f"IF(season = {settings.run_season}, 'holdout', 'train') AS split"


def model_matrix(dataset: DataFrame, settings: Settings) -> DataFrame:
    """Encode and scale the full training dataset, and add the train/holdout split."""
    codes, min_max_rows = run_concurrently(
        dataset.sparkSession,
        lambda: Codes.fit(dataset),
        lambda: per_measure(dataset, low="min(value)", high="max(value)").collect(),
    )
    ranges = dict.fromkeys(get_measure_names(dataset), (0.0, 0.0))
    ranges |= {row.feature: (row.low, row.high) for row in min_max_rows}
    encoded_df = _encode_features(dataset, [*KEYS, LABEL], codes, ranges)
    code_exprs = (f"{code} AS {name}" for name, code in CODE_COLUMNS.items())
    return encoded_df.selectExpr(
        *KEYS, holdout_split_expr(settings), LABEL, *code_exprs, FLAGS, MEASURES
    )


@dataclass(frozen=True)
class Encoding:
    """Feature columns, category codes and scaling fitted on one dataset and reusable on others."""

    codes: Codes | Rates
    # The (min, max) of each measure.
    ranges: dict[str, tuple[float, float]]
    flags: KnownFlags | HashedFlags

    @property
    def numbers(self) -> list[str]:
        """Names of the categorical and measure features, which precede the flags in the vector."""
        return [*CATEGORICAL_COLUMNS, *self.ranges]

    def inputs(self) -> DataFrame:
        """Return each ``feature`` with its ``family`` and vector index (``place``)."""
        names, flags_df = self.numbers, self.flags.table
        families = [
            FAMILY_PREFIXES.get(name.partition("_")[0], "customer") for name in names
        ]
        schema = "feature string, family string, place int"
        numeric_df = create_local_df(
            flags_df.sparkSession, zip(names, families, count()), schema
        )
        return numeric_df.union(
            flags_df.selectExpr("flag", "'activity'", f"place + {len(names)}")
        )

    def vectors(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` and the feature vector.

        The input may be packed or unpacked, and may contain measures beyond the fitted ones.
        """
        return self.assembled(self.encoded(df, keep_columns), keep_columns)

    def encoded(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Encode categoricals and scale measures, leaving flags as an array (step 1 of ``vectors``)."""
        return _encode_features(df, keep_columns, self.codes, self.ranges)

    def assembled(
        self, encoded_df: DataFrame, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Assemble the encoded features and flags into one vector (step 2 of ``vectors``)."""
        numeric_vector = array_to_vector(
            F.expr(f"concat({double_array_sql(CODE_COLUMNS.values())}, {MEASURES})")
        )
        if not self.flags.count:
            return encoded_df.select(*keep_columns, numeric_vector.alias(VECTOR_COLUMN))
        # Size metadata saves VectorAssembler from running a job to inspect the first row.
        sized_vector = numeric_vector.alias(
            "numbers", metadata={"ml_attr": {"num_attrs": len(self.numbers)}}
        )
        vectorized_df = self.flags.with_marks(encoded_df.select("*", sized_vector))
        assembler = VectorAssembler(
            inputCols=["numbers", FLAG_VECTOR_COLUMN], outputCol=VECTOR_COLUMN
        )
        return assembler.transform(vectorized_df).select(*keep_columns, VECTOR_COLUMN)

    def save(self, folder: Folder) -> None:
        """Save the ranges, category codes and flags to ``folder``."""
        folder.write_text("ranges.json", json.dumps(self.ranges))
        self.codes.save(folder)
        self.flags.save(folder)

    @classmethod
    def load(cls, folder: Folder) -> "Encoding":
        """Load an encoding from ``folder``, including the saved sizes of its tables."""
        saved_ranges = json.loads(folder.read_text("ranges.json"))
        ranges = {name: tuple(bounds) for name, bounds in saved_ranges.items()}
        return cls(load_categories(folder), ranges, load_flags(folder))


def _encode_features(
    df: DataFrame,
    keep_columns: Sequence[str],
    codes: Codes | Rates,
    ranges: dict[str, tuple[float, float]],
) -> DataFrame:
    """Return ``keep_columns``, the ``CODE_COLUMNS``, the flags and the scaled measures."""
    input_columns = dict.fromkeys([*keep_columns, *KEYS, *CATEGORICAL_COLUMNS, FLAGS])
    scaled_df = df.select(*input_columns, _min_max_scale(df, ranges))
    output_columns = dict.fromkeys(
        [*keep_columns, *CODE_COLUMNS.values(), FLAGS, MEASURES]
    )
    return codes.attach(scaled_df).select(*output_columns)


def _min_max_scale(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> Column:
    """Scale each measure so its fitted range maps to [0, 1]. A zero-width range yields 0."""
    names = list(ranges)
    mins_sql = double_array_sql(f"{low!r}D" for low, _ in ranges.values())
    spans_sql = double_array_sql(f"{high - low!r}D" for low, high in ranges.values())
    scale_sql = (
        f"(x, i) -> IF({spans_sql}[i] > 0, (x - {mins_sql}[i]) / {spans_sql}[i], 0D)"
    )
    return build_measure_array(
        f"transform({select_measures_expr(df, names)}, {scale_sql})", names
    )
