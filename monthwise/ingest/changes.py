"""Change detection between extracts. The source updates and deletes in place, so only the raw layer has history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_start
from monthwise.functions.flags import any_of, is_distinct_from, is_true
from monthwise.functions.text import parse_literal
from monthwise.ingest.raw_layer import FILE_ORDER, RawLayer
from monthwise.operators.lookups import lookup_join, add_salt
from monthwise.operators.ordered import latest_per_key, sequence_rows
from monthwise.operators.tables import change_type
from monthwise.operators.versions import LOG_NAMES
from monthwise.schemas import COMPANY_MONTH, EXTRACT_SCHEMAS, SUBMISSION_COLUMNS
from monthwise.sources.scratch import materialize
from monthwise.sources.warehouse import Warehouse

COMPANY_HISTORY = "company_master_history"
_MERGE_WATERMARK = "company_history_merged_through_load"

_COMPANY_COLUMNS = list(EXTRACT_SCHEMAS["companies"])
_RECORD_KEY = ["company_code", "period_month", "source_extract_date"]


def detect_submission_changes(raw: RawLayer) -> DataFrame:
    """Return the submissions inserted, deleted or updated between each feed's consecutive files, compared as raw text.

    Each record counts as new in its own file's comparison and as old in the next file's. This compares all file
    pairs with one scan and two aggregations, avoiding a self-join.
    """
    files = sequence_rows(
        raw.loaded_files("kpi_monthly"),
        ["feed_id"],
        list(map(F.asc, FILE_ORDER)),
        ["file_name"],
    )
    file_pairs = files.where("position > 1").selectExpr(
        "feed_id", "file_name", "previous.file_name AS previous_file_name"
    )
    comparisons = file_pairs.withColumn(
        "_file_name", F.explode(F.array("file_name", "previous_file_name"))
    )
    pair_key = file_pairs.columns
    is_new = F.col("_file_name") == F.col("file_name")
    record_counts = (
        lookup_join(
            add_salt(raw.rows("kpi_monthly")), comparisons, ["_file_name"], "inner"
        )
        .groupBy(*pair_key, *SUBMISSION_COLUMNS)
        .agg(
            F.count_if(~is_new).alias("old_rows"), F.count_if(is_new).alias("new_rows")
        )
    )
    key_counts = record_counts.groupBy(*pair_key, *_RECORD_KEY).agg(
        F.bool_or(is_distinct_from("old_rows", "new_rows")).alias("is_changed"),
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
    )
    change = change_type(F.col("old_rows") > 0, F.col("new_rows") > 0).alias("change")
    return key_counts.where("is_changed").select(
        *pair_key, *_RECORD_KEY, change, "old_rows", "new_rows"
    )


def restatements_by_load(
    restatement_log: DataFrame, raw: RawLayer, previous_load: date
) -> DataFrame:
    """Return the logged restatements that changed a metric, with the extract in which each first appeared.

    A restatement is repeated in every later extract; `is_new` flags those first seen after `previous_load`.
    """
    version_key = {
        "restating_code": F.col("company_code"),
        "period_month": month_start("period_month"),
        "restated_at": parse_literal(F.col("source_extract_date"), "date"),
    }
    is_changed = any_of(
        is_distinct_from(f"old_{name}", f"new_{name}") for name in LOG_NAMES.values()
    )
    changed = materialize(restatement_log.where(is_changed), "restatements")
    first_seen = (
        raw.rows("kpi_monthly")
        .withColumns(version_key)
        .groupBy(*version_key)
        .agg(F.min("_extract_date").alias("detected_in_load"))
        .join(changed.select(*version_key).distinct(), list(version_key))
    )
    return lookup_join(add_salt(changed), first_seen, list(version_key)).select(
        *COMPANY_MONTH,
        "version_number",
        "restated_at",
        *(f"{name}_delta" for name in LOG_NAMES.values()),
        "detected_in_load",
        is_true(F.col("detected_in_load") > previous_load).alias("is_new"),
    )


def merge_company_history(raw: RawLayer, warehouse: Warehouse) -> DataFrame:
    """Merge new raw extracts into the SCD Type 2 company history table and return it.

    Each row covers consecutive extracts in which a company is unchanged, valid from the first of them until the
    feed's next extract after them. Each feed is reprocessed only from its earliest new extract onwards, which
    handles out-of-order arrivals and keeps the merge idempotent.
    """
    draft = warehouse.draft()
    watermark = draft.notes.get(_MERGE_WATERMARK, 0)
    if watermark >= raw.release.number:
        return draft.read(COMPANY_HISTORY)

    files = materialize(_files_to_merge(raw, watermark), "company-files")
    validity = files.selectExpr(
        "file_name AS _file_name", "feed_id", "extract_date AS valid_from", "valid_to"
    )
    incoming = lookup_join(
        add_salt(raw.rows_of("companies", files)), validity, ["_file_name"]
    )
    intervals = incoming.select("feed_id", *_COMPANY_COLUMNS, "valid_from", "valid_to")
    if COMPANY_HISTORY in draft:
        feed_cutoffs = files.select("feed_id", "reopened").distinct()
        existing = lookup_join(
            add_salt(draft.read(COMPANY_HISTORY)), feed_cutoffs, ["feed_id"]
        )
        retained = existing.where(~is_true(F.col("valid_from") >= F.col("reopened")))
        truncated = retained.withColumn("valid_to", F.least("valid_to", "reopened"))
        intervals = intervals.unionByName(truncated.select(*intervals.columns))
    draft.replace(COMPANY_HISTORY, _merge_adjacent_intervals(intervals))
    draft.notes[_MERGE_WATERMARK] = raw.release.number
    return draft.commit().read(COMPANY_HISTORY)


def _files_to_merge(raw: RawLayer, watermark: int) -> DataFrame:
    """Return the latest company file per feed and day, starting at `reopened`, the feed's earliest unmerged date."""
    loaded = raw.loaded_files("companies").select(
        "feed_id", "table_name", "load_number", *FILE_ORDER
    )
    daily_files = latest_per_key(
        loaded, ["feed_id", "extract_date"], ["delivered_at", "file_name"]
    )
    feed_window = Window.partitionBy("feed_id").orderBy("extract_date")
    unmerged_date = F.when(F.col("load_number") > watermark, F.col("extract_date"))
    with_bounds = daily_files.withColumns(
        {
            "valid_to": F.lead("extract_date").over(feed_window),
            "reopened": F.min(unmerged_date).over(feed_window),
        }
    )
    return with_bounds.where(F.isnotnull("reopened"))


def _merge_adjacent_intervals(intervals: DataFrame) -> DataFrame:
    """Merge a company's adjacent intervals with identical attributes. Each company has at most one per extract."""
    company_window = Window.partitionBy("feed_id", "company_id").orderBy("valid_from")
    attributes = F.struct(*_COMPANY_COLUMNS)
    extends_previous = (
        F.lag("valid_to").over(company_window) == F.col("valid_from")
    ) & (F.lag(attributes).over(company_window) == attributes)
    return (
        intervals.withColumn("opens_run", ~is_true(extends_previous))
        .withColumn("run", F.count_if("opens_run").over(company_window))
        .groupBy("feed_id", *_COMPANY_COLUMNS, "run")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .withColumn("is_current", F.isnull("valid_to"))
        .drop("run")
    )
