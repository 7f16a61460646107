"""Assertion helpers for comparing Spark results with DuckDB results and literal rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that ``df`` and the SQL result have the same column names, order, types and rows, ignoring row order."""
    actual = df.drop(*ignore_columns).toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    sort_keys = [(name, "ascending") for name in actual.column_names]
    if (
        not actual.sort_by(sort_keys)
        .cast(expected.schema)
        .equals(expected.sort_by(sort_keys))
    ):
        assert_same_rows(to_tuples(actual), to_tuples(expected))


def assert_rows(df: DataFrame, expected: Iterable[Sequence[object]]) -> None:
    assert_same_rows(to_tuples(df.toArrow()), expected)


def assert_same_rows(
    actual: Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that the rows are equal, ignoring order.

    Floats use a tolerance because summation order can vary. NaN equals only NaN, and null equals only null.
    """
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def list_input_files(df: DataFrame) -> list[Path]:
    """Return the DataFrame's input files, sorted by path."""
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: Sequence[object]) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.8e}" if isinstance(value, float) else "" for value in row
    ]
