"""The raw layer: an exact, string-typed, append-only copy of every valid file, and a ledger of all processed files.

Rows are not cleaned or deduplicated on ingestion. A load commits its rows and ledger entries atomically, so
readers never see a partial file and an interrupted load can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.flags import first_matching_label, is_true
from monthwise.functions.numbers import null_to_zero
from monthwise.functions.reuse import reused
from monthwise.functions.text import parse_literal
from monthwise.ingest.landing import LandingFolder, LandedFileReader, chunk_text
from monthwise.ingest.records import split_cells, split_records, unquote
from monthwise.ingest.validation import (
    OK,
    inspect_chunks,
    validate_inspected_chunks,
    rejection_reason,
)
from monthwise.operators.lookups import lookup_join, semi_join, add_salt
from monthwise.operators.ordered import latest_per_key
from monthwise.operators.tables import union_all
from monthwise.schemas import EXTRACT_SCHEMAS, INPUT_SCHEMAS
from monthwise.session import run_concurrently
from monthwise.sources.scratch import materialize, scratch_table
from monthwise.sources.warehouse import Draft, Release, Warehouse

LEDGER = "file_ledger"

LOADED = "loaded"
SKIPPED = "skipped"
REJECTED = "rejected"

# Sort keys that order the files of one feed and table from oldest to newest.
FILE_ORDER = ["extract_date", "delivered_at", "file_name"]

# Metadata columns that trace each raw row to its source.
_LINEAGE_COLUMNS = [
    "file_name AS _file_name",
    "checksum AS _file_checksum",
    "extract_date AS _extract_date",
    "loaded_at AS _loaded_at",
    "row_number AS _row_number",
]


def raw_table_name(table: str) -> str:
    """Return the name of the raw table for an extract table."""
    return f"raw_{table}"


def load_files(
    landing: LandingFolder, warehouse: Warehouse, deliveries: DataFrame | None = None
) -> RawLayer:
    """Load the deliveries that are not yet in the ledger and return the updated raw layer.

    Invalid, missing and truncated files are rejected in full, and files whose content is already loaded are skipped.
    A file name redelivered with a later timestamp is revalidated. However, row lineage relies on the file name, so
    different content under an already loaded name is rejected with an alert. `deliveries` are the manifest rows to
    consider and default to the whole manifest.
    """
    draft = warehouse.draft()
    # The landing folder holds only the latest file for each name.
    pending = latest_per_key(
        landing.manifest() if deliveries is None else deliveries,
        ["file_name"],
        ["delivered_at"],
    )
    if LEDGER in draft:
        processed = draft.read(LEDGER).selectExpr(
            "file_name AS seen_name", "delivered_at AS seen_at"
        )
        is_processed = F.expr(
            "file_name = seen_name AND (delivered_at > seen_at) IS NOT TRUE"
        )
        pending = pending.join(processed, is_processed, "left_anti")
    reader = landing.open(pending)
    if LEDGER in draft and not reader.count:
        return RawLayer(warehouse.current())

    def append_rows(table: str, chunks: DataFrame) -> None:
        records = read_records(reader, chunks, table)
        draft.append(
            raw_table_name(table),
            records.selectExpr(*EXTRACT_SCHEMAS[table], *_LINEAGE_COLUMNS),
        )

    with scratch_table(
        draft.spark, inspect_chunks(reader.examine(reader.chunks())), "chunks"
    ) as inspected:
        entries = draft.append(
            LEDGER, _build_ledger_entries(validate_inspected_chunks(inspected), draft)
        )
        files_to_load = entries.where(F.col("outcome") == LOADED).select(
            "file_name", "checksum", "loaded_at"
        )
        chunks_to_load = inspected.join(files_to_load, "file_name")
        run_concurrently(
            draft.spark,
            [partial(append_rows, table, chunks_to_load) for table in EXTRACT_SCHEMAS],
        )
    return RawLayer(draft.commit())


def read_records(reader: LandedFileReader, chunks: DataFrame, table: str) -> DataFrame:
    """Parse one table's valid files into data rows with string cells, a `row_number` and the chunk's columns.

    `chunks` come from `inspect_chunks`, whose record counts let each task number its rows independently.
    """
    file_window = Window.partitionBy("file_name").orderBy("start")
    filtered = chunks.where(F.col("table_name") == table).drop(
        "first_record", "digests"
    )
    indexed = filtered.withColumn(
        "records_before",
        F.sum("record_count").over(file_window) - F.col("record_count"),
    )
    return (
        reader.read(indexed)
        .select(
            *indexed.columns,
            F.posexplode(split_records(chunk_text())).alias("position", "record"),
        )
        .withColumn("row_number", F.col("records_before") + F.col("position"))
        # Skip the header, which is row 0.
        .where("row_number > 0")
        .withColumn("cells", split_cells(F.col("record")))
        .withColumns(
            {
                name: _parse_cell(index)
                for index, name in enumerate(INPUT_SCHEMAS[table])
            }
        )
    )


@reused
def _parse_cell(index: int) -> Column:
    cell = F.col("cells")[index]
    return F.when(~cell.isin("", '""'), unquote(cell))


def _build_ledger_entries(validated: DataFrame, draft: Draft) -> DataFrame:
    """Assign each file's outcome. Valid files are deduplicated by checksum, keeping the first loaded or delivered."""
    entries = validated.withColumns(
        {"load_number": F.lit(draft.number), "loaded_at": F.lit(datetime.now(UTC))}
    )
    sort_keys = ["load_number", "delivered_at", "file_name"]
    loaded = (
        RawLayer(draft).loaded_files() if LEDGER in draft else entries.limit(0)
    ).select("checksum", *sort_keys)
    joined = entries.join(
        loaded.selectExpr("file_name", "checksum AS loaded_checksum"),
        "file_name",
        "left",
    )
    has_name_conflict = is_true(F.col("checksum") != F.col("loaded_checksum"))
    is_valid = (F.col("verdict") == OK) & ~has_name_conflict

    candidates = joined.where(is_valid).select(*loaded.columns).union(loaded)
    checksums = candidates.groupBy("checksum").agg(
        F.min(F.struct(*sort_keys)).alias("first"), F.count("*").alias("n")
    )
    is_duplicate = is_valid & (F.col("first") != F.struct(*sort_keys))
    name_alert = F.when(
        has_name_conflict,
        "another file has been loaded under this name; send it under a new one",
    )
    return lookup_join(
        add_salt(joined, ["file_name"]), checksums.where("n > 1"), ["checksum"]
    ).select(
        *entries.columns,
        first_matching_label(
            {REJECTED: ~is_valid, SKIPPED: is_duplicate}, otherwise=LOADED
        ).alias("outcome"),
        F.when(is_duplicate, F.col("first.file_name")).alias("duplicate_of"),
        F.coalesce(rejection_reason(), name_alert).alias("alert"),
    )


class RawLayer:
    """The raw tables and their ledger as of one release."""

    def __init__(self, release: Release) -> None:
        self.release = release

    def ledger(self) -> DataFrame:
        """Return one row per processed delivery, with its file, verdict, `outcome` and an `alert` if rejected."""
        return self.release.read(LEDGER)

    def loaded_files(self, table: str | None = None) -> DataFrame:
        """Return the ledger entries for loaded files, optionally filtered to one table."""
        loaded = self.ledger().where(F.col("outcome") == LOADED)
        return loaded if table is None else loaded.where(F.col("table_name") == table)

    def rows(self, table: str, load_numbers: Iterable[int] | None = None) -> DataFrame:
        """Read a table's raw rows, optionally restricted to the given `load_numbers`."""
        return self.release.read(raw_table_name(table), load_numbers)

    def rows_of(self, table: str, files: DataFrame) -> DataFrame:
        """Read the raw rows for the given ledger entries, pruning unrelated loads and extract dates."""
        table_files = files.where(F.col("table_name") == table)
        load_numbers, dates = table_files.agg(
            F.collect_set("load_number"), F.collect_set("extract_date")
        ).first()
        candidates = self.rows(table, load_numbers).where(
            F.col("_extract_date").isin(dates)
        )
        return semi_join(
            candidates,
            table_files.withColumnRenamed("file_name", "_file_name"),
            ["_file_name"],
        )

    def positions(self) -> DataFrame:
        """Return the `table_name` and lineage columns of every raw row."""
        return union_all(
            self.rows(table).drop(*schema).withColumn("table_name", F.lit(table))
            for table, schema in EXTRACT_SCHEMAS.items()
        )

    def ledger_with_row_counts(self) -> DataFrame:
        """Return the ledger with `rows_loaded`, counted from the raw tables independently of the recorded counts."""
        counts = (
            self.positions()
            .groupBy(F.col("_file_name").alias("file_name"))
            .agg(F.count("*").alias("rows_loaded"))
        )
        rows_loaded = null_to_zero(
            F.when(F.col("outcome") == LOADED, F.col("rows_loaded"))
        )
        return (
            self.ledger()
            .join(counts, "file_name", "left")
            .withColumn("rows_loaded", rows_loaded)
        )

    def extract_dates(self) -> list[date]:
        """Return the distinct extract dates of the loaded files, oldest first."""
        return sorted(self.loaded_files().agg(F.collect_set("extract_date")).first()[0])

    def current_files(self, as_of: date = date.max) -> DataFrame:
        """Return the latest loaded file per feed and table with an extract date on or before `as_of`."""
        keys = ["feed_id", "table_name"]
        eligible = (
            self.loaded_files()
            .where(F.col("extract_date") <= as_of)
            .select(*keys, *FILE_ORDER, "load_number")
        )
        return materialize(latest_per_key(eligible, keys, FILE_ORDER), "current-files")

    def current_tables(self, as_of: date = date.max) -> dict[str, DataFrame]:
        """Return the three extract tables from `current_files`, cast to their schemas.

        Each extract is a full snapshot, so older files are ignored: deleted rows stay deleted and updates do not
        conflict. A cell that is not a plain literal of its type, such as `n/a` or `1,204`, becomes null.
        """
        files = self.current_files(as_of)

        def read_typed_table(table: str) -> DataFrame:
            return self.rows_of(table, files).select(*_typed_columns(table))

        tables = run_concurrently(
            self.release.spark,
            [partial(read_typed_table, table) for table in EXTRACT_SCHEMAS],
        )
        return dict(zip(EXTRACT_SCHEMAS, tables, strict=True))


@reused
def _typed_columns(table: str) -> tuple[Column, ...]:
    return tuple(
        parse_literal(F.col(name), dtype).alias(name)
        for name, dtype in EXTRACT_SCHEMAS[table].items()
    )
