"""Helpers for comparing Spark results with expected rows or DuckDB reference queries."""

import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from tillbook import schema
from tillbook.queries.sql import statement


def _to_comparable(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order and converting times to naive UTC."""
    table = result.toArrow()
    return [
        _to_comparable(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-numeric values first so that floating-point error cannot reorder rows."""
    numeric_mask = [isinstance(value, int | float | Decimal) for value in row]
    non_numeric_key = [
        "" if is_number else repr(value) for value, is_number in zip(row, numeric_mask)
    ]
    return non_numeric_key, [
        float(f"{value:.9e}")
        for value, is_number in zip(row, numeric_mask)
        if is_number
    ]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-12)
    return found == wanted


def assert_rows_equal(
    result: DataFrame, expected: Iterable[Sequence] | DataFrame
) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    expected_rows = (
        rows_of(expected)
        if isinstance(expected, DataFrame)
        else map(_to_comparable, expected)
    )
    actual_rows = sorted(rows_of(result), key=_sort_key)
    expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_equal = len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        )
        assert is_equal, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def query_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the raw tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in schema.TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def sql_rows(data_dir: str, query_name: str) -> list[tuple]:
    """Run the named DuckDB reference query and return its rows."""
    return query_duckdb(data_dir, statement(query_name))[1]


def assert_matches_sql(result: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that the result has the same columns and rows as the named DuckDB reference query."""
    columns, rows = query_duckdb(data_dir, statement(query_name))
    assert result.columns == columns
    assert_rows_equal(result, rows)


def run_sql_as_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run the named DuckDB reference query and return a pandas DataFrame, decimals as floats."""
    columns, rows = query_duckdb(data_dir, statement(query_name))
    return pd.DataFrame.from_records(rows, columns=columns, coerce_float=True)
