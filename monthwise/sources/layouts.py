"""Schema validation for stored inputs. Without it, Spark would read a renamed column as nulls."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from monthwise.schemas import INPUT_SCHEMAS, SchemaError


class SchemaDiff(NamedTuple):
    """Sorted names of the columns that differ. Names must match exactly; column order and nullability are ignored."""

    missing_columns: list[str]
    extra_columns: list[str]
    mistyped_columns: list[str]


def diff_schema(table: str, df: DataFrame) -> SchemaDiff:
    """Compare the schema of `df` with the one declared for `table`."""
    expected = INPUT_SCHEMAS[table]
    actual = dict(df.dtypes)
    mistyped = (
        name
        for name in expected.keys() & actual.keys()
        if expected[name] != actual[name]
    )
    return SchemaDiff(
        *map(
            sorted,
            (
                expected.keys() - actual.keys(),
                actual.keys() - expected.keys(),
                mistyped,
            ),
        )
    )


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Select the declared columns in schema order. Raises `SchemaError` on a missing column or type mismatch."""
    missing, _, mistyped = diff_schema(table, df)
    if missing or mistyped:
        raise SchemaError(
            f"{table} cannot be read (missing: {missing}, of another type: {mistyped})"
        )
    return (
        df
        if df.columns == list(INPUT_SCHEMAS[table])
        else df.selectExpr(*INPUT_SCHEMAS[table])
    )
