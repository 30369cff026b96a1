"""Skew-resistant many-to-one joins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
)

from resow.scaling.hot_keys import ROWS_PER_TASK, HotKeys, get_task_count
from resow.storage.files import get_file_size
from resow.storage.scratch import materialize

# Session config key for the maximum in-memory size of a broadcast table, in bytes.
BROADCAST_BYTES_CONFIG_KEY = "spark.resow.broadcastBytes"
BROADCAST_BYTES = 64 << 20
# Conservative estimate of the ratio of in-memory size to compressed file size.
FILE_EXPANSION_FACTOR = 64


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one or a few rows per key, and its estimated size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize the DataFrame and estimate its size."""
        return cls.of_stored(materialize(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup from a DataFrame that is cheap to re-read, without materializing it."""
        return cls(df, df.agg(estimated_size_bytes(df)).first()[0])

    @property
    def is_small(self) -> bool:
        """Whether the table is within the session's broadcast threshold."""
        return self.size <= get_broadcast_threshold(self.table.sparkSession)

    def join_to(
        self,
        rows: DataFrame,
        on: Sequence[str],
        how: str = "left",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join ``rows`` to this table with a 'left', 'inner', 'left_semi' or 'left_anti' join.

        A small table is broadcast to avoid shuffling ``rows``. A larger one uses a shuffle join
        with hot keys salted across several partitions. Hot keys are detected eagerly unless ``hot``
        is provided. The partition count scales with the row count to keep partition size bounded.
        """
        if self.is_small:
            return rows.join(F.broadcast(self.table), list(on), how)
        hot = HotKeys.find(rows, on) if hot is None else hot
        return _salted_join(rows, self.table, on, how, hot)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the source files are small enough; otherwise let Spark pick the join.

    Intended for manually maintained tables and their aggregates.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    remaining_bytes = get_broadcast_threshold(spark) // FILE_EXPANSION_FACTOR
    for file in files:
        remaining_bytes -= get_file_size(spark, file)
        if remaining_bytes < 0:
            return df
    return F.broadcast(df) if files else df


def estimated_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` as an in-memory hash table."""
    size_exprs = [f"{32 + 16 * len(df.columns)}L"]
    for field in df.schema:
        data_type = field.dataType
        column = f"`{field.name}`"
        if isinstance(data_type, ArrayType):
            data_type = data_type.elementType
            words_per_element = (
                2 + len(data_type) if isinstance(data_type, StructType) else 1
            )
            size_exprs.append(
                f"coalesce({8 * words_per_element}L * array_size({column}), 0)"
            )
        if not _is_fixed_width(data_type):
            size_exprs.append(f"coalesce(octet_length(string({column})), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _is_fixed_width(kind: DataType) -> bool:
    if isinstance(kind, StructType):
        return all(_is_fixed_width(field.dataType) for field in kind)
    return isinstance(kind, (NumericType, BooleanType, DateType))


def get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONFIG_KEY, str(BROADCAST_BYTES)))


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return _sort_merge_join(rows, lookup_df, on, how, hot.all_rows)
    # Derive the salt from the input partition ID: it is stable across task retries,
    # and it can separate rows that are identical in every column.
    salted_df = rows.withColumn("salt", F.spark_partition_id() % hot.spread)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), hot.spread - 1))
    )
    return _sort_merge_join(
        salted_df, replicated_df, [*on, "salt"], how, hot.all_rows
    ).drop("salt")


def _sort_merge_join(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str, count: int
) -> DataFrame:
    """Run a sort-merge join, sizing partitions by row count where Spark uses compressed bytes."""
    spark = rows.sparkSession
    if count > ROWS_PER_TASK:
        rows, lookup_df = (
            df.repartition(get_task_count(spark, count), *on)
            for df in (rows, lookup_df)
        )
    return rows.join(lookup_df.hint("merge"), list(on), how)
