"""Entry points for ingestion jobs. Each reads the delivered files from a folder's `extract_files` table.

Files are landed in scratch storage, and also loaded there unless an `output_dir` is provided.
To use an existing landing folder or raw layer, call the underlying functions directly.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.ingest.assurance import find_cast_failures, check_freshness, reconcile
from monthwise.ingest.changes import (
    merge_company_history,
    restatements_by_load,
    detect_submission_changes,
)
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import RawLayer, load_files
from monthwise.ingest.validation import validate_files
from monthwise.operators.versions import build_restatement_log
from monthwise.plans.from_raw import build_models_from_raw
from monthwise.sources.inputs import Inputs
from monthwise.sources.warehouse import Warehouse


def validate_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file and return its verdict: `not_utf8`, `bad_header`, `bad_row` or `ok`."""
    validated = validate_files(Inputs.from_folder(spark, data_dir).extract_files)
    return validated.select(
        "file_name",
        "table_name",
        "verdict",
        "row_count",
        "missing_columns",
        "extra_columns",
    )


def check_extract_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the extract for each feed and month is on time, late, overdue or pending."""
    files = Inputs.from_folder(spark, data_dir).extract_files
    return check_freshness(files, validate_files(files))


def ingest_extract_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the files into the raw layer and report whether each was loaded, skipped or rejected."""
    ledger = _load_raw_layer(
        spark, data_dir, output_dir=output_dir
    ).ledger_with_row_counts()
    return ledger.select(
        "file_name",
        "feed_id",
        "table_name",
        "extract_date",
        "outcome",
        "duplicate_of",
        "rows_loaded",
    )


def raw_submission_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the raw submissions table: every loaded record as strings, with its source file and row number."""
    return _load_raw_layer(spark, data_dir, "kpi_monthly", output_dir=output_dir).rows(
        "kpi_monthly"
    )


def reconcile_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw layer against the delivered files, per file and column."""
    landing = _land_extracts(spark, data_dir)
    return reconcile(landing, load_files(landing, Warehouse(spark)))


def stage_from_raw(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rebuild the staged submissions from each feed's latest raw extract and register them as a view."""
    models = build_models_from_raw(
        _load_raw_layer(spark, data_dir), Inputs.from_folder(spark, data_dir), config
    )
    return models.view("staged_submissions")


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numeric and date cells in the latest extracts that staging casts to null, such as `n/a` or `1,204`."""
    return find_cast_failures(_load_raw_layer(spark, data_dir))


def diff_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submissions inserted, deleted or updated between each feed's consecutive extracts."""
    return detect_submission_changes(_load_raw_layer(spark, data_dir, "kpi_monthly"))


def company_master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge successive company extracts into a history of each company's attributes."""
    return merge_company_history(
        _load_raw_layer(spark, data_dir, "companies"), Warehouse(spark)
    )


def restatements_since_last_load(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    previous_load: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish each restatement with the load in which it first appeared. `previous_load` defaults to a month ago."""
    raw_layer = _load_raw_layer(spark, data_dir)
    models = build_models_from_raw(
        raw_layer, Inputs.from_folder(spark, data_dir), config
    ).staged_once()
    restatement_log = build_restatement_log(models.staged_submissions)
    restatements = restatements_by_load(
        restatement_log, raw_layer, previous_load or config.reporting_day(-1)
    )
    return Warehouse(spark, output_dir).publish(
        "restatements_since_last_load", restatements
    )


def _land_extracts(spark: SparkSession, data_dir: str, *tables: str) -> LandingFolder:
    """Land the files for `tables` (default: all). Filtering changes no outcome: no content is valid for two tables."""
    files = Inputs.from_folder(spark, data_dir).extract_files
    landing = LandingFolder(spark)
    landing.deliver(files.where(F.col("table_name").isin(*tables)) if tables else files)
    return landing


def _load_raw_layer(
    spark: SparkSession, data_dir: str, *tables: str, output_dir: str | None = None
) -> RawLayer:
    return load_files(
        _land_extracts(spark, data_dir, *tables), Warehouse(spark, output_dir)
    )
