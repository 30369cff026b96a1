"""Helpers for pivoting metrics by season and filling in seasons that have no order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resow.functions.sql import array_sql, aliased_columns
from resow.storage.scratch import materialize


def season_volumes(
    lines: DataFrame, by: Sequence[str], seasons: Sequence[int]
) -> DataFrame:
    """Aggregate each group to a ``volumes`` array of quantity per season, null for empty seasons.

    Rows have a fixed size and are partially aggregated before the shuffle, so large groups do not
    cause skew. They also serve as streaming aggregation state.
    """
    volumes_expr = array_sql(
        f"sum(IF(season = {season}, qty, NULL))" for season in seasons
    )
    return lines.groupBy(*by).agg(*aliased_columns(volumes=volumes_expr))


def season_matrix(
    lines: DataFrame, by: Sequence[str], seasons: Sequence[int]
) -> DataFrame:
    """Pivot to one row per group, with quantity and line count columns for each season."""
    return lines.groupBy(*by).agg(
        *aliased_columns(
            {
                f"qty_{season}": f"sum(IF(season = {season}, qty, 0))"
                for season in seasons
            }
        ),
        *aliased_columns(
            {f"lines_{season}": f"count_if(season = {season})" for season in seasons}
        ),
    )


def season_axis(orders: DataFrame) -> DataFrame:
    """Return each season in the orders with its offset from the latest season and its line count."""
    season_counts = materialize(
        orders.filter("season IS NOT NULL")
        .groupBy("season")
        .agg(*aliased_columns(lines="count(*)"))
    )
    latest_season = season_counts.agg(F.max("season")).scalar()
    return season_counts.select(
        "season", (latest_season - F.col("season")).alias("seasons_back"), "lines"
    )


def pad_seasons(df: DataFrame, seasons: range) -> DataFrame:
    """Append a row of nulls for each season so that grouping by season includes every season."""
    padding_df = df.sparkSession.range(seasons.start, seasons.stop, numPartitions=1)
    return df.unionByName(
        padding_df.selectExpr("int(id) AS season"), allowMissingColumns=True
    )


def fill_missing_entity_seasons(df: DataFrame, entity_col: str) -> DataFrame:
    """Return every combination of the entities and seasons in ``df``, with nulls where missing."""
    df = materialize(df)
    seasons = df.agg(F.collect_set("season")).scalar()
    grid = df.select(entity_col).distinct().withColumn("seasons", seasons)
    grid = grid.select(entity_col, F.explode("seasons").alias("season"))
    return grid.join(df, [entity_col, "season"], "left")
