"""Read and write CSV with a header, preserving whitespace, quotes and line breaks exactly.

Arrays are serialized as JSON in one field. CSV has no null string, so those are read back as empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a configured CSV writer for the DataFrame. The caller supplies the output path."""
    serialized_df = df.withColumns(
        {name: F.to_json(name) for name in _array_columns(df.schema)}
    )
    return serialized_df.write.format("csv").options(**CSV_OPTIONS)


def read_csv(
    spark: SparkSession, paths: Sequence[str], schema: StructType, **options
) -> DataFrame:
    """Read files written by ``csv_writer``, using the given schema."""
    array_types = _array_columns(schema)
    csv_schema = StructType(
        [
            StructField(f.name, StringType()) if f.name in array_types else f
            for f in schema
        ]
    )
    df = (
        spark.read.options(**CSV_OPTIONS, **options)
        .csv(list(paths), csv_schema)
        .fillna("")
    )
    return df.withColumns(
        {name: F.from_json(name, data_type) for name, data_type in array_types.items()}
    )


def _array_columns(schema: StructType) -> dict[str, ArrayType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }
