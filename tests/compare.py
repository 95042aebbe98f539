"""Helpers for comparing a Spark result with the equivalent DuckDB query."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.schemas import INPUT_SCHEMAS


def run_concurrently(function: Callable, arguments: Iterable) -> dict[object, Future]:
    """Call `function` on each argument in a thread pool and return the completed futures, keyed by argument."""
    with ThreadPoolExecutor(4) as pool:
        return {argument: pool.submit(function, argument) for argument in arguments}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual_df: DataFrame, expected: pa.Table, abs_tol: float = 1e-10
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = actual_df.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _close(
            actual_row, expected_row, abs_tol
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            repr(value.timestamp() if isinstance(value, datetime) else value)
            for value in row
            if not isinstance(value, float | list)
        ]

    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=sort_key)


def _close(actual, expected, abs_tol: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _close(*pair, abs_tol) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=abs_tol) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
