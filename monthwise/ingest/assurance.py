"""Completeness and freshness checks for the raw layer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import month_range
from monthwise.functions.flags import first_matching_label
from monthwise.functions.numbers import null_to_zero
from monthwise.functions.text import parse_literal
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import LOADED, RawLayer, read_records
from monthwise.ingest.validation import inspect_chunks
from monthwise.operators.tables import union_all
from monthwise.schemas import EXTRACT_SCHEMAS
from monthwise.sources.scratch import materialize

# An extract is due this many days after the end of the month it reports on.
EXTRACT_DUE_DAYS = 12


def reconcile(landing: LandingFolder, raw: RawLayer) -> DataFrame:
    """Compare row counts and checksums between the source files and the raw layer, per loaded file and column.

    The checksum is the sum of the cell hashes, so it ignores order but detects changed, missing or duplicated cells.
    """
    delivery_key = ["file_name", "delivered_at"]
    sizes = landing.manifest().select(*delivery_key, "size_bytes").distinct()
    files = landing.open(
        raw.loaded_files().select(*delivery_key, "table_name").join(sizes, delivery_key)
    )
    chunks = materialize(inspect_chunks(files.read(files.chunks())), "chunks")

    comparisons = []
    for table, schema in EXTRACT_SCHEMAS.items():
        source = _compute_checksums(
            read_records(files, chunks, table), list(schema), "source"
        )
        stored = _compute_checksums(
            raw.rows(table).withColumnRenamed("_file_name", "file_name"),
            list(schema),
            "loaded",
        )
        joined = (
            raw.loaded_files(table)
            .join(source, "file_name", "left")
            .join(stored, "file_name", "left")
        )
        exploded_columns = F.posexplode(F.lit(list(schema))).alias(
            "position", "column_name"
        )
        comparisons.append(
            joined.select(
                "file_name",
                "source_rows",
                "source",
                "loaded_rows",
                "loaded",
                exploded_columns,
            )
        )

    source = F.col("source")[F.col("position")]
    loaded = F.col("loaded")[F.col("position")]
    column_stats = union_all(comparisons).select(
        "file_name",
        "column_name",
        null_to_zero("source_rows").alias("source_rows"),
        null_to_zero("loaded_rows").alias("loaded_rows"),
        null_to_zero(loaded["filled"]).alias("filled_cells"),
        null_to_zero(loaded["bytes"]).alias("cell_bytes"),
        null_to_zero(source["checksum"]).cast("string").alias("source_checksum"),
        null_to_zero(loaded["checksum"]).cast("string").alias("loaded_checksum"),
    )
    return column_stats.withColumn(
        "is_match",
        F.expr("source_rows = loaded_rows AND source_checksum = loaded_checksum"),
    )


def _compute_checksums(df: DataFrame, columns: list[str], side: str) -> DataFrame:
    def summarize_column(name: str) -> Column:
        checksum = f"sum(CAST(xxhash64({name}) AS DECIMAL(28, 0)))"
        return F.expr(
            f"struct(count({name}) AS filled, sum(octet_length({name})) AS bytes, {checksum} AS checksum)"
        )

    return df.groupBy("file_name").agg(
        F.count("*").alias(f"{side}_rows"),
        F.array(*map(summarize_column, columns)).alias(side),
    )


def find_cast_failures(raw: RawLayer) -> DataFrame:
    """Return non-null values in the current files that a build parses as null, with their file, row and column."""
    files, failures = raw.current_files(), []
    for table, schema in EXTRACT_SCHEMAS.items():
        invalid_values = {
            name: F.when(parse_literal(F.col(name), data_type).isNull(), F.col(name))
            for name, data_type in schema.items()
            if data_type != "string"
        }
        df = raw.rows_of(table, files).withColumns(invalid_values)
        unpivoted = df.unpivot(
            ["_file_name", "_row_number"], list(invalid_values), "column_name", "cell"
        )
        failures.append(
            unpivoted.where(F.isnotnull("cell")).select(
                F.lit(table).alias("table_name"), "*"
            )
        )
    return union_all(failures).withColumnsRenamed(
        {"_file_name": "file_name", "_row_number": "row_number"}
    )


def summarize_loads(raw: RawLayer) -> DataFrame:
    """Count stored files, rows and duplicate (file, row number) pairs per table and extract date."""
    extract_key = ["table_name", F.col("_extract_date").alias("extract_date")]
    position_counts = (
        raw.positions()
        .groupBy(*extract_key, "_file_name", "_row_number")
        .agg(F.count("*").alias("copies"))
    )
    return position_counts.groupBy("table_name", "extract_date").agg(
        F.count_distinct("_file_name").alias("files"),
        F.sum("copies").alias("row_count"),
        F.sum(F.col("copies") - 1).alias("repeated_positions"),
    )


def count_deliveries_by_checksum(raw: RawLayer) -> DataFrame:
    """Count deliveries, loaded files and loaded rows per table and file checksum."""
    by_checksum = raw.ledger_with_row_counts().groupBy(
        "table_name", "checksum", "verdict"
    )
    return by_checksum.agg(
        F.min("file_name").alias("first_file_name"),
        F.count("*").alias("copies"),
        F.count_if(F.col("outcome") == LOADED).alias("files_loaded"),
        F.sum("rows_loaded").alias("rows_loaded"),
    ).select(
        "first_file_name",
        "table_name",
        "copies",
        "verdict",
        "files_loaded",
        "rows_loaded",
    )


def check_freshness(
    deliveries: DataFrame,
    validation_results: DataFrame,
    due_days: int = EXTRACT_DUE_DAYS,
) -> DataFrame:
    """Check whether a valid, non-empty submissions file arrived on time for each feed and month.

    `deliveries` lists all files and `validation_results` has their verdicts; the ledger can be passed for both. An
    extract covers the month before its extract date. The latest delivery of any file is used as the current date.
    """
    period_month = F.add_months(F.trunc("extract_date", "month"), -1)
    delivery_date = F.to_date("delivered_at")
    first_month, last_month, as_of_date = (
        F.lit(value).cast("date")
        for value in deliveries.agg(
            F.min(period_month), F.max(period_month), F.max(delivery_date)
        ).first()
    )
    is_submission_file = F.col("table_name") == "kpi_monthly"
    feeds = deliveries.where(is_submission_file).select("feed_id").distinct()
    expected = feeds.withColumn(
        "period_month", F.explode(month_range(first_month, last_month))
    )
    received = (
        validation_results.where(is_submission_file & (F.col("row_count") > 0))
        .groupBy("feed_id", period_month.alias("period_month"))
        .agg(F.min(delivery_date).alias("delivered_on"))
    )
    due_date = F.date_add(F.last_day("period_month"), due_days)
    delivered_on = F.col("delivered_on")
    status = first_matching_label(
        {
            "on_time": delivered_on <= due_date,
            "late": delivered_on > due_date,
            "overdue": as_of_date > due_date,
        },
        "pending",
    )
    return expected.join(received, ["feed_id", "period_month"], "left").select(
        "feed_id",
        "period_month",
        due_date.alias("due_date"),
        "delivered_on",
        status.alias("status"),
    )
