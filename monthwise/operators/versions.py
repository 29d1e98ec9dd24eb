"""Version submissions per company-month. All versions are retained, the latest is used, and changes are tracked."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.flags import any_of, is_distinct_from, is_true, alias_columns
from monthwise.functions.numbers import safe_subtract, safe_divide
from monthwise.functions.reuse import reused
from monthwise.operators.lookups import lookup_join, add_salt
from monthwise.operators.ordered import latest_per_key, sequence_rows
from monthwise.operators.staging import (
    CORRECTION_FLAGS,
    LOOKUP_COLUMNS,
    RAW_METRICS,
    STAGED_COLUMNS,
    STAGED_REDUNDANT_COLUMNS,
    STAGING_FLAGS,
    SUPPLIED_COLUMNS,
    complete_staging,
    flag_labels,
)
from monthwise.operators.tables import with_redundant_values_elided
from monthwise.schemas import COMPANY_MONTH, METRICS, RESTATEMENT_SCHEMA

# Higher values rank as newer. Only the first column has business meaning. The rest break ties between same-day
# conflicts, which the data quality checks block, so that even a blocked run is deterministic.
VERSION_ORDER = [
    "source_extract_date",
    *RAW_METRICS,
    "raw_period_end_date",
    "raw_currency",
    "raw_company_code",
    "currency",
]

# Columns retained from the first version. They are a prefix of VERSION_ORDER, so the minimum struct is that version.
_FIRST_VERSION = ["source_extract_date", *RAW_METRICS]

# Restatement column names for each metric: (flag, original value, delta).
RESTATEMENT_COLUMNS = {
    "revenue": (
        "is_revenue_restated",
        "original_revenue_local",
        "revenue_restatement_delta_local",
    ),
    "arr": ("is_arr_restated", "original_arr_local", "arr_restatement_delta_local"),
    "gross_churn_pct": (
        "is_gross_churn_restated",
        "original_gross_churn_pct",
        "gross_churn_restatement_delta_pp",
    ),
    "headcount": (
        "is_headcount_restated",
        "original_headcount",
        "headcount_restatement_delta",
    ),
}

# The staged columns read by the restatement log, and each metric's name in the log.
LOGGED_COLUMNS = [*COMPANY_MONTH, *VERSION_ORDER, *METRICS]
LOG_NAMES = {
    "revenue": "revenue",
    "arr": "arr",
    "gross_churn_pct": "churn",
    "headcount": "headcount",
}


def rank_versions(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Return every resolved submission with its rank (1 is the latest), version count and original values."""
    renames = {
        "position": "version_number",
        "group_size": "version_count",
        "final": "first_version",
    }
    return _to_versioned_submissions(
        add_salt(_rank_newest_first(staged, _FIRST_VERSION)).withColumnsRenamed(
            renames
        ),
        companies,
    )


def summarise_versions(staged: DataFrame) -> DataFrame:
    """Return one row per company-month with the latest version's core columns, `version_count` and `first_version`.

    `first_version` is null for months with a single version, which is the common case.
    """
    core_df = _filter_resolved(staged).selectExpr(
        *COMPANY_MONTH, "source_extract_date", *SUPPLIED_COLUMNS, *LOOKUP_COLUMNS
    )
    return merge_summaries(
        core_df.withColumns(
            {"version_count": F.lit(1), "first_version": F.struct(*_FIRST_VERSION)}
        )
    )


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Merge summaries of disjoint sets of submissions into one per company-month. Input order does not matter."""
    merged_df = latest_per_key(
        summaries,
        COMPANY_MONTH,
        VERSION_ORDER,
        version_count=F.sum("version_count"),
        first_version=F.min(_first_version()),
    )
    return merged_df.withColumn(
        "first_version", F.when(F.col("version_count") > 1, F.col("first_version"))
    )


def latest_versions(
    summaries: DataFrame, companies: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Derive the latest rows of `rank_versions` from summaries, without ranking older versions."""
    staged_df = complete_staging(
        summaries.withColumn("first_version", _first_version()), overrides
    )
    return _to_versioned_submissions(
        staged_df.withColumn("version_number", F.lit(1).cast("bigint")), companies
    )


def repartition_by_company(df: DataFrame) -> DataFrame:
    """Repartition latest versions by company, shuffling identical raw, cleaned and original values only once."""
    original_to_raw = {f"original_{metric}": f"raw_{metric}" for metric in METRICS}
    column_map = {
        **STAGED_REDUNDANT_COLUMNS,
        **original_to_raw,
        "original_extract_date": "source_extract_date",
    }
    # Keep mostly null or constant columns adjacent so that they compress well in the shuffle.
    sparse_columns = [
        *column_map,
        "dq_flags",
        *(name for name in df.columns if name.startswith(("is_", "version_"))),
    ]
    reordered_df = df.select(
        *(name for name in df.columns if name not in sparse_columns), *sparse_columns
    )
    return with_redundant_values_elided(
        reordered_df, column_map, lambda rows: rows.repartition("company_id")
    ).select(*df.columns)


def infer_currency(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Fill null currencies from the staged master and flag them. A supplied currency is never overwritten."""
    filled_df = lookup_join(
        df, companies.select("company_id", "reporting_currency"), ["company_id"]
    ).selectExpr(
        "* EXCEPT (currency, reporting_currency)",
        "coalesce(currency, reporting_currency) AS currency",
        "currency IS NULL AND reporting_currency IS NOT NULL AS is_currency_inferred",
    )
    return filled_df.withColumn(
        "dq_flags", flag_labels(*STAGING_FLAGS, "is_currency_inferred")
    )


@reused
def restatement_columns() -> Mapping[str, Column]:
    """Return expressions comparing the latest version to the first; false or null for months with no resubmission.

    Resubmitting the original values reverts a restatement: the flags are false and the deltas are zero.
    """
    is_resubmitted = is_true(F.col("version_count") > 1)
    columns = {
        "original_extract_date": F.when(is_resubmitted, F.col("original_extract_date"))
    }
    for metric, (flag, original_column, delta_column) in RESTATEMENT_COLUMNS.items():
        source_column = f"original_{metric}"
        columns[flag] = is_resubmitted & is_distinct_from(metric, source_column)
        columns[original_column] = F.when(is_resubmitted, F.col(source_column))
        columns[delta_column] = F.when(
            is_resubmitted, safe_subtract(metric, source_column)
        )
    columns["is_restated"] = any_of(
        columns[flag] for flag, _, _ in RESTATEMENT_COLUMNS.values()
    )
    return {name: columns[name] for name in RESTATEMENT_SCHEMA}


def build_restatement_log(staged: DataFrame) -> DataFrame:
    """Pair each superseded version with its successor. `restating_code` is the successor's raw company code."""
    ranked_df = _rank_newest_first(
        staged, [*METRICS, "source_extract_date", "raw_company_code"]
    )
    columns = {
        "version_number": F.col("position"),
        "submitted_at": F.col("source_extract_date"),
        "restated_at": F.col("previous.source_extract_date"),
    }
    for metric, name in LOG_NAMES.items():
        old = F.col(metric)
        new = F.col(f"previous.{metric}")
        delta = safe_subtract(new, old)
        columns |= {
            f"old_{name}": old,
            f"new_{name}": new,
            f"{name}_delta": delta,
            f"{name}_pct": safe_divide(delta, old),
        }
    columns["restating_code"] = F.col("previous.raw_company_code")
    return ranked_df.where(F.col("position") > 1).select(
        *COMPANY_MONTH, *alias_columns(columns)
    )


def _first_version() -> Column:
    return F.coalesce("first_version", F.struct(*_FIRST_VERSION))


def _filter_resolved(staged: DataFrame) -> DataFrame:
    return staged.where(F.isnotnull("company_id"))


def _rank_newest_first(staged: DataFrame, value_columns: list[str]) -> DataFrame:
    sort_order = [F.desc_nulls_last(name) for name in VERSION_ORDER]
    return sequence_rows(
        _filter_resolved(staged), COMPANY_MONTH, sort_order, value_columns
    )


def _to_versioned_submissions(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Convert staged rows with `version_number`, `version_count` and `first_version` to versioned submissions."""
    # Overrides apply to every version, so a corrected value also replaces the original value.
    original_exprs = [
        f"if({flag}, {metric}, first_version.raw_{metric}) AS original_{metric}"
        for metric, flag in CORRECTION_FLAGS.items()
    ]
    return infer_currency(df, companies).selectExpr(
        *STAGED_COLUMNS,
        "is_currency_inferred",
        "version_number",
        "version_number = 1 AS is_latest",
        "version_count",
        *original_exprs,
        "first_version.source_extract_date AS original_extract_date",
    )
