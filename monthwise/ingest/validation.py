"""File-level validation of deliveries. A schema change or invalid encoding fails the whole file."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.flags import first_matching_label, alias_columns
from monthwise.functions.reuse import reused
from monthwise.ingest.landing import chunk_text
from monthwise.ingest.records import (
    count_records,
    first_record,
    has_column_count,
    try_split_lines,
    lines_have_column_count,
    split_cells,
    unquote,
)
from monthwise.operators.tables import spread
from monthwise.schemas import DELIVERY_SCHEMA, EXTRACT_SCHEMAS, INPUT_SCHEMAS, Schema

OK = "ok"
INCOMPLETE = "incomplete"
NOT_UTF8 = "not_utf8"
BAD_HEADER = "bad_header"
BAD_ROW = "bad_row"

EXTRACT_TABLES = tuple(EXTRACT_SCHEMAS)


def inspect_chunks(
    chunks: DataFrame, tables: tuple[str, ...] = EXTRACT_TABLES
) -> DataFrame:
    """Replace each chunk's `content` with the summary columns needed for validation and loading."""
    decoded = chunks.withColumn("text", chunk_text()).withColumn(
        "lines", try_split_lines(F.col("text"))
    )
    return decoded.withColumns(_chunk_check_columns(tables)).drop(
        "content", "text", "lines"
    )


def validate_inspected_chunks(
    inspected: DataFrame, tables: tuple[str, ...] = EXTRACT_TABLES
) -> DataFrame:
    """Aggregate inspected chunks into one `checksum` and `verdict` per file. Only files for `tables` can be valid.

    `row_count` counts a valid file's data records; `missing_columns` and `extra_columns` describe a header mismatch.
    Cell values are not validated. The checksum chains the SHA-256 digests of blocks at fixed offsets, so it depends
    only on the file's bytes.
    """
    delivery_columns = [name for name in DELIVERY_SCHEMA if name in inspected.columns]
    files = inspected.groupBy(*delivery_columns).agg(*alias_columns(_file_aggregates()))
    return files.select(
        *delivery_columns, "checksum", *alias_columns(_verdict_columns(tables))
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Validate files from their `content` column without landing them. See `validate_inspected_chunks`."""
    chunks = spread(files).withColumns(
        {"start": F.lit(0), "digests": F.array().cast("array<string>")}
    )
    return validate_inspected_chunks(inspect_chunks(chunks)).drop("checksum")


@reused
def rejection_reason() -> Column:
    """Return the alert message for a file's verdict, or null if the file is valid."""
    return (
        F.when(
            F.col("verdict") == INCOMPLETE,
            "the file is missing or does not have the size in its manifest",
        )
        .when(F.col("verdict") == NOT_UTF8, "the file is not valid UTF-8")
        .when(
            F.col("verdict") == BAD_ROW,
            "a record has the wrong number of cells or an unclosed quote",
        )
        .when(
            F.col("verdict") == BAD_HEADER,
            F.format_string(
                "the header is not that of %s (missing: [%s], unexpected: [%s])",
                "table_name",
                F.concat_ws(", ", "missing_columns"),
                F.concat_ws(", ", "extra_columns"),
            ),
        )
    )


@reused
def _chunk_check_columns(tables: tuple[str, ...]) -> Mapping[str, Column]:
    text, lines = F.col("text"), F.col("lines")

    def is_well_formed(schema: Schema) -> Column:
        return F.coalesce(
            lines_have_column_count(lines, len(schema)),
            has_column_count(text, len(schema)),
        )

    return {
        "is_complete": F.isnotnull("content"),
        "is_utf8": F.is_valid_utf8(F.col("content").cast("string")),
        "is_well_formed": _lookup_by_table(tables, is_well_formed),
        "record_count": F.coalesce(F.array_size(lines), count_records(text)),
        "first_record": first_record(text),
    }


@reused
def _file_aggregates() -> Mapping[str, Column]:
    """Build the aggregations over a file's chunks. The collected digest list has one entry per block, not per row."""

    def chain_digest(acc: Column, digest: Column) -> Column:
        return F.coalesce(F.sha2(F.concat(acc, digest), 256), digest)

    digests = F.flatten(
        F.sort_array(F.collect_list(F.struct("start", "digests"))).getField("digests")
    )
    header = F.min_by("first_record", F.when(F.col("record_count") > 0, F.col("start")))
    return {
        "checksum": F.aggregate(digests, F.lit(None).cast("string"), chain_digest),
        **{
            check: F.bool_and(check)
            for check in ("is_complete", "is_utf8", "is_well_formed")
        },
        "record_count": F.sum("record_count"),
        "header": F.coalesce(F.transform(split_cells(header), unquote), F.array()),
    }


@reused
def _verdict_columns(tables: tuple[str, ...]) -> Mapping[str, Column]:
    header = F.col("header")
    is_utf8 = F.col("is_utf8")
    expected_header = _lookup_by_table(tables, lambda schema: F.lit(list(schema)))
    failure_conditions = {
        INCOMPLETE: ~F.col("is_complete"),
        NOT_UTF8: ~is_utf8,
        BAD_HEADER: ~header.eqNullSafe(expected_header),
        BAD_ROW: ~F.col("is_well_formed"),
    }
    verdict = first_matching_label(failure_conditions, otherwise=OK)
    return {
        "verdict": verdict,
        "row_count": F.when(verdict == OK, F.col("record_count") - 1),
        "missing_columns": F.when(is_utf8, F.array_except(expected_header, header)),
        "extra_columns": F.when(
            is_utf8,
            F.filter(header, lambda cell: ~F.array_contains(expected_header, cell)),
        ),
    }


def _lookup_by_table(
    tables: tuple[str, ...], build_expr: Callable[[Schema], Column]
) -> Column:
    """Apply `build_expr` to the schema for the row's `table_name`. Return null if that table is not in `tables`."""
    return F.coalesce(
        *(
            F.when(F.col("table_name") == table, build_expr(INPUT_SCHEMAS[table]))
            for table in tables
        )
    )
