"""Exact quantiles without sorting the values or collecting them on one node."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins per natural log unit in the first pass. The log scale bounds the bin count over all doubles.
BINS_PER_LOG_UNIT = 256
# Number of sub-bins that each refinement pass splits a bin into.
BINS_PER_REFINEMENT = 4096


class HistogramBin(NamedTuple):
    """The minimum, maximum and count of the values in one histogram bin."""

    low: float
    high: float
    size: int


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute linearly interpolated quantiles of a column of finite numbers.

    A bounded-size histogram locates the bin containing each target position, and that bin is
    refined recursively until all its values are equal. Integer quantities almost always need only
    one pass. Each quantile is None if the column has no non-null values.
    """
    value = F.col("value")
    values_df = df.select(F.col(column).cast("double").alias("value")).filter(
        value.isNotNull()
    )
    bins = _build_histogram(
        values_df, F.signum(value) * F.log1p(F.abs(value)) * BINS_PER_LOG_UNIT
    )
    count = sum(hist_bin.size for hist_bin in bins)
    if count == 0:
        return [None] * len(probabilities)
    positions = [probability * (count - 1) for probability in probabilities]
    adjacent_positions = {
        round_func(position)
        for position in positions
        for round_func in (math.floor, math.ceil)
    }
    values_by_position = _values_at_positions(values_df, bins, adjacent_positions)

    def interpolate(position: float) -> float:
        lower = values_by_position[math.floor(position)]
        upper = values_by_position[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return [interpolate(position) for position in positions]


def _build_histogram(values_df: DataFrame, bin_expr: Column) -> list[HistogramBin]:
    """Bin values by the floor of an increasing ``bin_expr`` and return non-empty bins in order."""
    grouped = values_df.groupBy(F.floor(bin_expr).alias("step"))
    bins_df = grouped.agg(F.min("value"), F.max("value"), F.count("*")).drop("step")
    return sorted(HistogramBin(*row) for row in bins_df.collect())


def _values_at_positions(
    values_df: DataFrame,
    bins: Sequence[HistogramBin],
    positions: set[int],
    offset: int = 0,
) -> dict[int, float]:
    """Return the values at ``positions`` in sort order, given ``offset`` values before ``bins``."""
    values_by_position = {}
    for low, high, size in bins:
        bin_positions = {
            position for position in positions if offset <= position < offset + size
        }
        if low == high:
            values_by_position |= dict.fromkeys(bin_positions, low)
        elif bin_positions:
            value = F.col("value")
            bin_expr = (value - low) / (high - low) * BINS_PER_REFINEMENT
            sub_bins = _build_histogram(
                values_df.filter(value.between(low, high)), bin_expr
            )
            values_by_position |= _values_at_positions(
                values_df, sub_bins, bin_positions, offset
            )
        offset += size
    return values_by_position
