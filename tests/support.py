"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import io
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(tables_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``tables_dir`` registered as a view of the same name."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``df.explain()`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def column(df: DataFrame, col_name: str) -> list:
    """Collect a column's values into a list, preserving row order."""
    return [row[col_name] for row in df.collect()]


def collect_by_key(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect a dict mapping ``key_col`` to ``value_col``, asserting that the keys are unique."""
    rows = df.select(key_col, value_col).collect()
    assert len(dict(rows)) == len(rows), f"{key_col} is not unique"
    return dict(rows)


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match ``expected`` within floating-point tolerance, ignoring row order."""
    _assert_rows_match(_to_tuples(df.toArrow()), expected)


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns and rows, ignoring row order."""
    assert left_df.columns == right_df.columns
    assert_rows(left_df, _to_tuples(right_df.toArrow()))


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that the column names, types and rows match the DuckDB result for ``sql``."""
    actual = df.toArrow()
    expected = run_sql(tables_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    _assert_rows_match(_to_tuples(actual), _to_tuples(expected))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        return (
            f"list of {format_type(dtype.value_type)}"
            if pa.types.is_list(dtype)
            else str(dtype)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(values.to_pylist() for values in table.columns)))


def _assert_rows_match(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    cells = (cell for row in (*actual, *expected) for cell in enumerate(row))
    inexact_indices = {i for i, value in cells if isinstance(value, (float, list))}

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for i, value in enumerate(row) if i not in inexact_indices
        ]
        return exact_values, [
            value if isinstance(value, (int, float)) else -math.inf for value in row
        ]

    mismatches = [
        pair
        for pair in zip(sorted(actual, key=sort_key), sorted(expected, key=sort_key))
        if not _is_close(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first is\n{mismatches[0][0]}\ninstead of\n{mismatches[0][1]}"


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, (tuple, list)) and isinstance(expected, (tuple, list)):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected
