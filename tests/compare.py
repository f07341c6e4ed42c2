"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
                )
        return pyarrow.table(connection.sql(sql))


def as_tuples(table: pyarrow.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Iterable[tuple] | DataFrame, expected: Iterable[tuple] | DataFrame
) -> None:
    actual, expected = (
        sorted(as_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame | pyarrow.Table, sql: str, data_dir: str
) -> None:
    """Assert that ``result`` has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    if not _tables_identical(actual, expected):
        assert_same_rows(as_tuples(actual), as_tuples(expected))


def _tables_identical(actual: pyarrow.Table, expected: pyarrow.Table) -> bool:
    """Check exact equality as a fast path for large tables. Rounding differences and lists need a row-by-row check."""
    if any(pyarrow.types.is_list(field.type) for field in actual.schema):
        return False
    sort_keys = [(name, "ascending") for name in actual.column_names]
    return actual.sort_by(sort_keys).columns == expected.sort_by(sort_keys).columns


def _columns(table: pyarrow.Table) -> list[tuple[str, str]]:
    return [(field.name, _normalize_type(field.type)) for field in table.schema]


def _normalize_type(data_type: pyarrow.DataType) -> str:
    if pyarrow.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pyarrow.types.is_timestamp(data_type) else str(data_type)


def _sort_key(row: tuple) -> list[str]:
    values = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    non_float_keys = [
        repr(value)
        for value, original in zip(values, row)
        if not isinstance(original, float)
    ]
    return non_float_keys + [
        f"{value + 0.0:.9g}" for value in row if isinstance(value, float)
    ]


def _approx_equal(actual_row: tuple, expected_row: tuple) -> bool:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-12) or (
                math.isnan(a) and math.isnan(b)
            )
        return a == b

    return len(actual_row) == len(expected_row) and all(
        map(values_match, actual_row, expected_row)
    )
