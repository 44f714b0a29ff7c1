"""Helpers for comparing results as multisets of rows, with floating-point tolerance."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_key,
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other


def collect_sorted_rows(result: DataFrame | Iterable) -> list[tuple]:
    """Collect rows as plain tuples in a deterministic order."""
    rows = result.toArrow().to_pylist() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, rows), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows)
        if pair[0] != pair[1] and not _is_close(*pair)
    ]
    assert not mismatches[
        :3
    ], f"{len(actual_rows)} rows against {len(expected_rows)} expected"
    assert len(actual_rows) == len(expected_rows)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect(data_dir) as connection:
        connection.from_arrow(df.toArrow()).create("actual")
        connection.sql(sql).create("expected")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert_rows_equal(
            connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall(),
            connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall(),
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
