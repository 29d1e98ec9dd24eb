"""Helpers for comparing results regardless of row order and running the SQL definitions in DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from monthwise.schemas import INPUT_SCHEMAS


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, preserving their order."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_sql(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the Parquet inputs in `folder` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in INPUT_SCHEMAS:
            if (path := Path(folder, f"{table}.parquet")).exists():
                conn.execute(f"CREATE VIEW {table} AS SELECT * FROM '{path}'")
        result = conn.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, folder: str) -> None:
    """Assert that `df` has the same columns, column order and rows as the query result."""
    columns, rows = run_sql(query, folder)
    assert df.columns == columns
    assert_same_rows(df, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Doubles are compared with a small tolerance."""
    left, right = (
        rows_of(side) if isinstance(side, DataFrame) else list(side)
        for side in (actual, expected)
    )
    if Counter(map(repr, left)) == Counter(map(repr, right)):
        return
    for found, wanted in zip(_sorted(left), _sorted(right), strict=False):
        assert len(found) == len(wanted) and all(
            map(_values_match, found, wanted)
        ), f"found {found}, expected {wanted}"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted


def _sorted(rows: Iterable[Sequence]) -> list[Sequence]:
    def row_sort_key(row: Sequence) -> list[tuple]:
        def value_sort_key(value: object) -> tuple:
            is_number = isinstance(value, int | float)
            return (is_number, float(f"{value:.9e}") if is_number else repr(value))

        return [
            *map(value_sort_key, row),
            *((value,) for value in row if isinstance(value, int | float)),
        ]

    return sorted(rows, key=row_sort_key)
