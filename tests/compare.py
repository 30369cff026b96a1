"""Helpers for running reference SQL on DuckDB and comparing tables regardless of row order."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from resow.session import changed_setting
from resow.sources.schemas import TABLE_SCHEMAS


def run_reference_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def rows_by_key(table: DataFrame | list[dict], *key: str) -> dict:
    """Index rows by a unique key: a scalar for a single column, or a tuple for a composite key."""
    rows = table if isinstance(table, list) else collect_rows(table)
    indexed_rows = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(indexed_rows) == len(rows), f"{key} is not unique"
    return indexed_rows


def column_by_key(table: DataFrame | list[dict], column: str, *key: str) -> dict:
    return {
        key_value: row[column] for key_value, row in rows_by_key(table, *key).items()
    }


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    with changed_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = df.select("*")
        replanned_df.collect()
    stack = [replanned_df._jdf.queryExecution().executedPlan()]
    row_count = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_count += node.longMetric("shuffleRecordsWritten").value()
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return row_count


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert list(got) == list(
            wanted
        ), f"columns {list(got)} instead of {list(wanted)}"
        mismatches = {
            c: (got[c], wanted[c]) for c in got if not _values_match(got[c], wanted[c])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {wanted}"


def _sort_key(row: dict) -> tuple:
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list))
    ]
    return repr(exact_values), [
        value for value in row.values() if isinstance(value, float)
    ]


def _values_match(got, wanted) -> bool:
    if type(got) is not type(wanted):
        return False
    if isinstance(got, list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
