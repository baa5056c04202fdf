"""Helpers for running SQL in DuckDB and comparing results regardless of row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    expected = run_sql(data_dir, sql)
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types))
    assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        rows_match = len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        )
        assert rows_match, f"found  {found}\nwanted {wanted}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so rounding errors do not reorder rows."""
    exact_values = [None if isinstance(value, float) else value for value in row]
    return repr(exact_values), [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
