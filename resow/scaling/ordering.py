"""Exact ranks and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resow.scaling.hot_keys import ROWS_PER_TASK, get_task_count
from resow.storage.scratch import materialize


def with_running_totals(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    count: int = 0,
) -> DataFrame:
    """Add running totals per group, including the current row. ``order_by`` must have no ties.

    A window over ``partition_by`` would put each group in one task. Instead, rows are
    range-partitioned into even slices, and each slice's running totals are offset by the totals of
    the preceding slices. The ``partition_by`` columns must not be null. If the row ``count`` is
    provided, the number of slices scales with it, with one task per slice. Otherwise it is capped
    at the session's shuffle partition count.
    """
    partition_args = (
        [get_task_count(rows.sparkSession, count)] if count > ROWS_PER_TASK else []
    )
    # Checkpoint to keep the slices stable, since Spark picks range boundaries by sampling.
    sliced_df = materialize(
        rows.repartitionByRange(*partition_args, *partition_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    slice_keys = [*partition_by, "slice"]
    slice_window = Window.partitionBy(*partition_by).orderBy("slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = sliced_df.groupBy(*slice_keys).agg(
        *(
            F.sum(F.sum(value)).over(preceding_window).alias(name)
            for name, value in totals.items()
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.coalesce(name, F.lit(0)) + F.sum(value).over(running_window)).alias(name)
        for name, value in totals.items()
    ]
    if partition_args:
        sliced_df, offsets_df = (
            df.repartitionById(*partition_args, "slice")
            for df in (sliced_df, offsets_df)
        )
    # The window reuses the join's partitioning, so it needs no extra shuffle.
    return sliced_df.join(offsets_df.hint("shuffle_hash"), slice_keys).select(
        *rows.columns, *running_totals
    )


def with_row_number(
    rows: DataFrame,
    name: str,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    count: int = 0,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_totals(rows, partition_by, order_by, {name: F.lit(1)}, count)
