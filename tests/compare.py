"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its schema, using Spark type names, and its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        duckdb_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(dtype, dtype))
            for name, dtype, *_ in duckdb_schema
        ]
        return dtypes, connection.sql(sql).fetchall()


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point error."""
    actual = _sort_rows(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the query result."""
    expected_dtypes, expected_rows = run_sql(sql, data_dir)
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
    assert_same_rows(actual, expected_rows)
