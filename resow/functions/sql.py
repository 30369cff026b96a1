"""Helpers for defining many columns as SQL strings.

Wide tables are declared as a mapping from column name to SQL. Spark parses each expression in
one call, whereas the Column API needs a round trip to the JVM for every operator.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **extra_exprs: str
) -> list[Column]:
    """Return an aliased column for each pair of name and SQL expression."""
    return [
        F.expr(f"{sql} AS `{name}`")
        for name, sql in {**(expressions or {}), **extra_exprs}.items()
    ]


def array_sql(expressions: Iterable[str]) -> str:
    """Build SQL for an array of the expressions."""
    return f"array({', '.join(expressions)})"


def double_array_sql(expressions: Iterable[str]) -> str:
    """Build SQL that casts numeric expressions to an array of doubles, preserving nulls."""
    return (
        f"CAST({array_sql(f'double({expr})' for expr in expressions)} AS ARRAY<DOUBLE>)"
    )


def previous_season_sql(value: str, partition_by: str) -> str:
    """Build SQL for ``value`` exactly one season earlier; null if the partition has no such row."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY season)"
    return f"IF(lag(season) {window} = season - 1, lag({value}) {window}, NULL)"


def growth_sql(value: str, partition_by: str) -> str:
    """Build SQL for fractional season-over-season growth; null if the prior value is 0 or missing."""
    previous_value = previous_season_sql(value, partition_by)
    return f"try_divide({value} - {previous_value}, {previous_value})"


def stack(expressions: Mapping[str, str], label_col: str, value_col: str) -> str:
    """Build SQL that unpivots named expressions into one (``label_col``, ``value_col``) row each."""
    pairs = ", ".join(
        f"{text_literal(name)}, {sql}" for name, sql in expressions.items()
    )
    return f"stack({len(expressions)}, {pairs}) AS ({label_col}, {value_col})"


def text_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
