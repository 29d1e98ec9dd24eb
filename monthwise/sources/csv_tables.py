"""Lossless loading of build inputs from CSV using their declared schemas.

Files go through the same validation and parsing as delivered extracts, so large files are read in parallel. Use this
for manually maintained or exported files; deliveries that need an audit trail go through `monthwise.ingest`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.functions.numbers import null_to_zero
from monthwise.functions.text import parse_literal
from monthwise.ingest.landing import CHUNK_BYTES, LandedFileReader
from monthwise.ingest.raw_layer import read_records
from monthwise.ingest.validation import (
    inspect_chunks,
    validate_inspected_chunks,
    rejection_reason,
)
from monthwise.operators.tables import union_all
from monthwise.schemas import BUILD_INPUT_SCHEMAS, INPUT_SCHEMAS
from monthwise.session import run_concurrently
from monthwise.sources.files import Folder
from monthwise.sources.literals import literal_table
from monthwise.sources.scratch import materialize, scratch_table
from monthwise.sources.warehouse import Release, Warehouse

# Spark CSV writer options that produce the format this module reads: UTF-8 with a header, ISO dates, and
# quotes doubled inside quoted fields. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_LISTING_SCHEMA = {
    "table_name": "string",
    "file_name": "string",
    "size_bytes": "bigint",
}

# Cast expressions for the types whose column stats are aggregated together with bigint.
_COUNTED_AS = {"int": "bigint({})", "date": "bigint(unix_date({}))"}


class CsvError(ValueError):
    """Raised when a CSV file cannot be loaded without losing or altering data."""


def read_csv(
    spark: SparkSession, folder: str, table: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read `<folder>/<table>.csv`, a file or a folder of files, as a typed DataFrame. Empty fields become null.

    Raises `CsvError` for invalid UTF-8, a missing or incorrect header, a malformed record, or any non-empty field
    that is not a plain literal of its column's type.
    """
    reader = _open(spark, folder, table, chunk_bytes)
    schema = INPUT_SCHEMAS[table]
    with scratch_table(
        spark, inspect_chunks(reader.examine(reader.chunks()), (table,)), "chunks"
    ) as chunks:
        _raise_on_invalid_rows(
            table,
            validate_inspected_chunks(chunks, (table,)),
            F.concat("file_name", F.lit(": "), rejection_reason()),
        )
        typed_values = F.struct(
            *(
                parse_literal(F.col(name), dtype).alias(name)
                for name, dtype in schema.items()
            )
        )
        invalid_columns = (
            F.when(F.isnotnull(name) & F.isnull(f"typed.{name}"), name)
            for name in schema
        )
        error = F.concat(
            "file_name",
            F.lit(": row "),
            "row_number",
            F.lit(" has an unreadable "),
            F.coalesce(*invalid_columns),
        )
        records = read_records(reader, chunks, table).withColumn("typed", typed_values)
        parsed_df = materialize(records.select("typed.*", error.alias("fault")), table)
    _raise_on_invalid_rows(table, parsed_df, F.col("fault"))
    return parsed_df.drop("fault")


def load_csv_tables(
    folder: str,
    warehouse: Warehouse,
    tables: Iterable[str] = BUILD_INPUT_SCHEMAS,
    chunk_bytes: int = CHUNK_BYTES,
) -> Release:
    """Overwrite each table from `<folder>/<table>.csv`. Defaults to the seven build inputs.

    An error in any file raises `CsvError` and leaves the previous load intact.
    """
    draft = warehouse.draft()

    def load_table(table: str) -> None:
        draft.replace(table, read_csv(warehouse.spark, folder, table, chunk_bytes))

    run_concurrently(warehouse.spark, [partial(load_table, table) for table in tables])
    return draft.commit()


def compute_column_stats(release: Release) -> DataFrame:
    """Count rows, nulls, distinct values and text bytes per build input column, for reconciliation with the source."""
    columns = [
        (table, name, dtype)
        for table, schema in BUILD_INPUT_SCHEMAS.items()
        for name, dtype in schema.items()
    ]
    tables = {table: release.read(table) for table in BUILD_INPUT_SCHEMAS}

    def compute_stats(dtypes: tuple[str, ...]) -> DataFrame:
        # Keep values typed and identify columns by index. Using strings for either costs more than the aggregation.
        exprs_by_table = defaultdict(list)
        for index, (table, name, dtype) in enumerate(columns):
            if dtype in dtypes:
                exprs_by_table[table].append(
                    f"{_COUNTED_AS.get(dtype, '{}').format(name)} AS `{index}`"
                )
        unpivoted_df = union_all(
            tables[table].selectExpr(*exprs).unpivot([], None, "number", "value")
            for table, exprs in exprs_by_table.items()
        ).selectExpr("int(number) AS number", "value")
        return (
            unpivoted_df.groupBy("number", "value")
            .count()
            .groupBy("number")
            .agg(
                F.sum("count").alias("row_count"),
                F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
                F.count("value").alias("distinct_count"),
                F.sum(
                    F.col("count")
                    * (F.octet_length("value") if "string" in dtypes else 0)
                ).alias("text_bytes"),
            )
        )

    stats_df = union_all(
        map(compute_stats, [("string",), ("double",), ("bigint", *_COUNTED_AS)])
    )
    columns_df = literal_table(
        release.spark,
        {
            "number": "int",
            "table_name": "string",
            "column_name": "string",
            "kind": "string",
        },
        ((index, *column) for index, column in enumerate(columns)),
    )
    return columns_df.join(stats_df, "number", "left").select(
        "table_name",
        "column_name",
        *(
            null_to_zero(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ),
        F.when(F.col("kind") == "string", null_to_zero("text_bytes")).alias(
            "text_bytes"
        ),
    )


def _open(
    spark: SparkSession, folder: str, table: str, chunk_bytes: int
) -> LandedFileReader:
    parent = Folder(spark, folder)
    name = f"{table}.csv"
    sizes = parent.entries(name)
    if not sizes or None in sizes.values():
        raise CsvError(f"{name} must be a file, or a folder of files")
    listing = literal_table(
        spark, _LISTING_SCHEMA, ((table, *entry) for entry in sizes.items())
    )
    return LandedFileReader(
        listing,
        parent.child(name) if parent.is_folder(name) else parent.uri,
        chunk_bytes,
    )


def _raise_on_invalid_rows(table: str, df: DataFrame, error: Column) -> None:
    error_count, example = df.agg(F.count(error), F.min(error)).first()
    if error_count:
        raise CsvError(f"{table}.csv has {error_count} fault(s), such as {example}")
