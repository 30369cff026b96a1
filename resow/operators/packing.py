"""Helpers for packing a table's numeric features (measures) into a single array column.

Joins copy an array as one block, and array operations compile to a short loop, whereas two hundred
columns would generate code too large for the JVM to compile. Measure names are stored in the
array's column metadata, and ``unpack_measures`` restores one column per measure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import double_array_sql

KEYS = ("customer_id", "season")
LABEL = "is_active"
CATEGORICAL_COLUMNS = (
    "main_region",
    "main_area",
    "size_tier",
    "fav_product",
    "fav_retailer",
    "fav_month",
    "ret_main_region",
    "ret_main_area",
)
FLAGS = "flags"
MEASURES = "features"
# Feature table columns that are not measures, in output order.
NON_MEASURE_COLUMNS = (
    "customer_id",
    "retailer_id",
    "season",
    LABEL,
    *CATEGORICAL_COLUMNS,
    FLAGS,
)


def build_measure_array(
    sql: str, names: Sequence[str], column: str = MEASURES
) -> Column:
    """Build an array column of doubles with its element names stored in the column metadata."""
    return F.expr(sql).alias(column, metadata={"names": list(names)})


def get_measure_names(df: DataFrame, column: str = MEASURES) -> list[str]:
    """Return the measure names from a packed column's metadata, in array order."""
    return list(df.schema[column].metadata["names"])


def pack_measures(df: DataFrame) -> DataFrame:
    """Pack the measure columns into a single array, ordered by column name."""
    columns = df.columns
    names = sorted(set(columns) - set(NON_MEASURE_COLUMNS))
    non_measure_cols = [column for column in NON_MEASURE_COLUMNS if column in columns]
    return df.select(
        *non_measure_cols, build_measure_array(double_array_sql(names), names)
    )


def unpack_measures(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Unpack the measure array into one column per measure, limited to ``names`` if given."""
    index_by_name = {name: index for index, name in enumerate(get_measure_names(df))}
    selected_names = index_by_name if names is None else names
    other_cols = [column for column in df.columns if column != MEASURES]
    return df.selectExpr(
        *other_cols,
        *(f"{MEASURES}[{index_by_name[name]}] AS {name}" for name in selected_names),
    )


def select_measures_expr(df: DataFrame, names: Sequence[str]) -> str:
    """Return SQL for an array of the named measures in order, whether or not ``df`` is packed."""
    if MEASURES not in df.columns:
        return double_array_sql(names)
    packed_names = get_measure_names(df)
    if packed_names == list(names):
        return MEASURES
    return double_array_sql(f"{MEASURES}[{packed_names.index(name)}]" for name in names)
