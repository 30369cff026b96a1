"""Helpers for multi-stage and sort-based aggregations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from resow.functions.sql import aliased_columns
from resow.scaling.hot_keys import ROWS_PER_TASK, HotKeys, get_task_count


def summarize_by(
    rows: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``agg_func``, a chain of aggregations whose grouping columns all include ``key``.

    Most keys have too few rows to benefit from partial aggregation. They are repartitioned once by
    ``key``, so the chain needs no further shuffles. Hot keys are processed separately with the
    default plan, where each stage partially aggregates before shuffling on its finer-grained
    grouping keys. Hot keys are detected eagerly unless ``hot`` is provided.
    """
    hot = HotKeys.find(rows, [key]) if hot is None else hot
    if not hot:
        return agg_func(dealt(rows, key, hot.ordinary_rows))
    non_hot_result = agg_func(dealt(rows.filter(~hot.is_hot), key, hot.ordinary_rows))
    return non_hot_result.unionByName(agg_func(rows.filter(hot.is_hot)))


def sorted_aggregate(
    rows: DataFrame, by: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate like ``groupBy(by).agg(agg_exprs)``, but faster for strings, structs and arrays.

    Spark sorts on an eight-byte prefix of the first key and fetches full rows to break ties.
    Most IDs share that prefix, so a hash of the key is prepended to the grouping columns.
    """
    grouped = rows.groupBy(*aliased_columns(key_hash=f"hash({', '.join(by)})"), *by)
    return grouped.agg(*aliased_columns(agg_exprs)).drop("key_hash")


def dealt(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition by ``key``, sizing partitions by row count where Spark uses compressed bytes."""
    if count <= ROWS_PER_TASK:
        return rows.repartition(key)
    return rows.repartition(get_task_count(rows.sparkSession, count), key)
