"""Assertion helpers for comparing results against expected rows and DuckDB queries."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from staymart.sources.inputs import SCHEMAS

_SPARK_TYPE_NAMES = {"VARCHAR": "string", "INTEGER": "int"}


def collect_rows(df: DataFrame) -> list[tuple]:
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    *,
    ordered: bool = False,
) -> None:
    """Assert that rows match, including duplicates. The float tolerance only allows for summation order."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = (
            actual_row == expected_row
            or len(actual_row) == len(expected_row)
            and all(map(_values_match, actual_row, expected_row))
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, *, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match ``query`` run in DuckDB over the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = conn.execute(query)
        expected_dtypes = [
            (name, _SPARK_TYPE_NAMES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        assert df.dtypes == expected_dtypes
        expected_rows = result.fetchall()
        assert (
            expected_rows
        ), "the statement gives no rows, so the comparison would show nothing"
        assert_same_rows(df, expected_rows, ordered=ordered)


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return found == wanted
