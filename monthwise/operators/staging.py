"""Clean and stage the company master and submissions.

Every correction is rule-based or comes from a reviewed table, is flagged, and preserves the raw value.
Invalid rows are not dropped, and lookups with multiple matches fan out. The data quality checks then block the
run, which is safer than silently picking a match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.functions.dates import is_valid_in, month_start
from monthwise.functions.flags import matching_labels
from monthwise.functions.reuse import reused
from monthwise.functions.text import clean_code
from monthwise.operators.lookups import lookup_join, add_salt, required_salt_buckets
from monthwise.operators.tables import with_redundant_values_elided
from monthwise.schemas import COMPANY_MONTH, METRIC_TYPES, METRICS, SUBMISSION_COLUMNS
from monthwise.sources.scratch import materialize

# Maps each metric to the flag column set when a reviewed override is applied.
CORRECTION_FLAGS = {
    "revenue": "is_revenue_corrected",
    "arr": "is_arr_corrected",
    "gross_churn_pct": "is_churn_value_corrected",
    "headcount": "is_headcount_corrected",
}
STAGING_FLAGS = [
    "is_code_aliased",
    "is_code_normalised",
    "is_currency_mapped",
    *CORRECTION_FLAGS.values(),
    "is_period_end_derived",
    "is_period_under_query",
]
RAW_METRICS = [f"raw_{metric}" for metric in METRICS]
SUPPLIED_COLUMNS = [
    "raw_company_code",
    "raw_period_end_date",
    "raw_currency",
    *RAW_METRICS,
]
# Maps each cleaned column to the raw column it usually equals.
STAGED_REDUNDANT_COLUMNS = {
    name.removeprefix("raw_"): name for name in SUPPLIED_COLUMNS
}
LOOKUP_COLUMNS = ["currency", "is_code_aliased", "is_currency_mapped"]
STAGED_COLUMNS = [
    "company_id",
    "company_code",
    "raw_company_code",
    "period_month",
    "period_end_date",
    "raw_period_end_date",
    "currency",
    "raw_currency",
    *METRICS,
    *RAW_METRICS,
    "source_extract_date",
    *STAGING_FLAGS,
    "dq_flags",
]


def stage_companies(companies: DataFrame) -> DataFrame:
    """Normalise codes and currencies in the company master, and add the investment and exit months."""
    return companies.withColumns(lifecycle_months()).select(
        "company_id",
        clean_code("company_code").alias("company_code"),
        "company_name",
        "fund",
        "sector",
        "hq_country",
        clean_code("reporting_currency").alias("reporting_currency"),
        "investment_date",
        "investment_month",
        "status",
        "exit_date",
        "exit_month",
    )


def lifecycle_months() -> dict[str, Column]:
    """Return the column expressions for `investment_month` and `exit_month`."""
    return {
        f"{event}_month": F.trunc(f"{event}_date", "month")
        for event in ("investment", "exit")
    }


def resolve_submission_keys(
    submissions: DataFrame,
    companies: DataFrame,
    code_aliases: DataFrame,
    currency_aliases: DataFrame,
) -> DataFrame:
    """Resolve the company, month and currency of each submission (first staging step).

    The caller must drop exact duplicates first, as batch, streaming and refresh jobs each deduplicate differently.
    """
    return (
        add_salt(submissions, SUBMISSION_COLUMNS)
        .transform(normalise_codes)
        .transform(resolve_companies, companies, code_aliases)
        .transform(map_currencies, currency_aliases)
        .withColumn("period_month", month_start("period_month"))
    )


def complete_staging(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Derive all `STAGED_COLUMNS` from the key, `SUPPLIED_COLUMNS` and `LOOKUP_COLUMNS` (second staging step).

    Steps that shuffle or store many versions carry only those input columns and call this on the rows they retain.
    """
    code = clean_code("raw_company_code")
    found_in_master = F.expr("company_id IS NOT NULL AND NOT is_code_aliased")
    code_columns = {
        "company_code": code,
        "is_code_normalised": found_in_master & (code != F.col("raw_company_code")),
    }
    staged_df = apply_metric_overrides(rows, overrides).withColumns(
        {**code_columns, **period_columns()}
    )
    return staged_df.withColumn("dq_flags", flag_labels(*STAGING_FLAGS))


def store_staged(staged: DataFrame) -> DataFrame:
    """Materialize staged submissions to a scratch table, storing cleaned values only where they differ from raw."""
    return with_redundant_values_elided(
        staged, STAGED_REDUNDANT_COLUMNS, lambda rows: materialize(rows, "staged")
    )


def drop_exact_duplicates(submissions: DataFrame) -> DataFrame:
    """Deduplicate submissions on their raw values, so `abc` and `ABC` are treated as distinct."""
    return submissions.select(*SUBMISSION_COLUMNS).distinct()


def find_new_submissions(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of `batch` that are not already in `stored`."""
    # Duplicates share an extract date, so stored files outside the batch's date range can be pruned.
    extract_date = F.col("source_extract_date")
    min_date, max_date = batch.agg(F.min(extract_date), F.max(extract_date)).first()
    existing_df = stored.where(
        extract_date.between(min_date, max_date) | extract_date.isNull()
    )
    # A single aggregation deduplicates both within the batch and against stored rows.
    df = batch.selectExpr(*SUBMISSION_COLUMNS, "true AS _is_new").union(
        existing_df.selectExpr(*SUBMISSION_COLUMNS, "false")
    )
    return (
        df.groupBy(*SUBMISSION_COLUMNS)
        .agg(F.every("_is_new").alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def normalise_codes(submissions: DataFrame) -> DataFrame:
    """Normalise company code and currency, keeping source values as `raw_` columns. Blank currency becomes null."""
    raw_df = submissions.withColumnsRenamed(
        {name.removeprefix("raw_"): name for name in SUPPLIED_COLUMNS}
    )
    return raw_df.withColumns(
        {
            "company_code": clean_code("raw_company_code"),
            "currency": F.nullif(clean_code("raw_currency"), F.lit("")),
        }
    )


def resolve_companies(
    rows: DataFrame, companies: DataFrame, code_aliases: DataFrame
) -> DataFrame:
    """Add `company_id` and `is_code_aliased` to rows that have a normalised `company_code` and a month key.

    An alias valid for the month takes precedence over the staged master. Unmatched rows get a null `company_id`.
    """
    alias_df = code_aliases.selectExpr(
        "raw_code AS company_code", "valid_from", "valid_to", "company_id AS aliased_id"
    )
    master_df = companies.selectExpr("company_code", "company_id AS master_id")
    salt_buckets = required_salt_buckets(rows, ["company_code"])
    joined_df = lookup_join(
        rows,
        alias_df,
        ["company_code"],
        where=is_valid_in("period_month"),
        slices=salt_buckets,
    )
    return lookup_join(
        joined_df, master_df, ["company_code"], slices=salt_buckets
    ).selectExpr(
        *rows.columns,
        "coalesce(aliased_id, master_id) AS company_id",
        "aliased_id IS NOT NULL AS is_code_aliased",
    )


def get_first_receipts(
    submissions: DataFrame, companies: DataFrame, code_aliases: DataFrame
) -> DataFrame:
    """Return the earliest extract date (`first_received`) and resolved `company_id` per normalised code and month.

    Timeliness reporting needs no metrics, so rows are aggregated before the lookups instead of being fully staged.
    """
    receipts_df = submissions.groupBy(
        clean_code("company_code").alias("company_code"), "period_month"
    ).agg(F.min("source_extract_date").alias("first_received"))
    resolved_df = resolve_companies(receipts_df, companies, code_aliases)
    return resolved_df.withColumn("period_month", month_start("period_month")).drop(
        "is_code_aliased"
    )


def build_code_mapping(companies: DataFrame, code_aliases: DataFrame) -> DataFrame:
    """Return all code-to-ID pairs in the staged master and aliases, ignoring validity dates. May contain duplicates."""
    return companies.select("company_code", "company_id").union(
        code_aliases.select("raw_code", "company_id")
    )


def map_currencies(rows: DataFrame, currency_aliases: DataFrame) -> DataFrame:
    """Map currency symbols and aliases such as `US$` to ISO codes, and add `is_currency_mapped`."""
    alias_df = currency_aliases.selectExpr(
        "raw_currency AS currency", "currency AS iso_code"
    )
    return lookup_join(rows, alias_df, ["currency"]).selectExpr(
        "* EXCEPT (currency, iso_code)",
        "coalesce(iso_code, currency) AS currency",
        "iso_code IS NOT NULL AS is_currency_mapped",
    )


def pivot_overrides(overrides: DataFrame) -> DataFrame:
    """Pivot overrides to one row per company-month, with each metric's typed maximum in a `correction` struct."""
    grouped = overrides.groupBy(
        "company_id", month_start("period_month").alias("period_month")
    )
    return grouped.agg(F.struct(*map(_max_correction, METRICS)).alias("correction"))


def apply_metric_overrides(rows: DataFrame, overrides: DataFrame) -> DataFrame:
    """Coalesce each metric's override with its raw value and flag corrections. Overrides apply to every version."""
    metric_exprs = (
        f"coalesce(correction.{metric}, raw_{metric}) AS {metric}" for metric in METRICS
    )
    flag_exprs = (
        f"correction.{metric} IS NOT NULL AS {flag}"
        for metric, flag in CORRECTION_FLAGS.items()
    )
    joined_df = lookup_join(rows, pivot_overrides(overrides), COMPANY_MONTH)
    return joined_df.selectExpr("* EXCEPT (correction)", *metric_exprs, *flag_exprs)


@reused
def period_columns() -> Mapping[str, Column]:
    """Return expressions for the month-end date and two validation flags on the raw end date.

    An end date one day late is tolerated. Any other mismatch, or a submission received before month end, marks
    the period as under query. A null end date yields null flags, unless early receipt sets the under-query flag.
    """
    last_day = F.last_day("period_month")
    offset_days = F.datediff("raw_period_end_date", last_day)
    return {
        "period_end_date": last_day,
        "is_period_end_derived": offset_days == 1,
        "is_period_under_query": ~offset_days.between(0, 1)
        | (F.col("source_extract_date") < last_day),
    }


def apply_period_overrides(staged: DataFrame, period_overrides: DataFrame) -> DataFrame:
    """Reassign staged rows under query to their confirmed month, using the latest month if overrides conflict.

    Adds `submitted_month` and `is_period_confirmed`. The row count and metric values are unchanged.
    """
    confirmed_df = period_overrides.groupBy(
        "company_id",
        month_start("period_month").alias("period_month"),
        "source_extract_date",
    ).agg(F.max(month_start("confirmed_month")).alias("_confirmed_month"))
    override_month = F.when(F.col("is_period_under_query"), F.col("_confirmed_month"))
    effective_month = F.coalesce(override_month, "period_month")
    reassigned_df = lookup_join(
        add_salt(staged), confirmed_df, [*COMPANY_MONTH, "source_extract_date"]
    ).withColumns(
        {
            "submitted_month": F.col("period_month"),
            "period_month": effective_month,
            "period_end_date": F.last_day(effective_month),
            "is_period_confirmed": override_month.isNotNull(),
            "is_period_under_query": F.col("is_period_under_query")
            & override_month.isNull(),
        }
    )
    flagged_df = reassigned_df.withColumn("dq_flags", flag_labels(*STAGING_FLAGS))
    return flagged_df.selectExpr(
        *STAGED_COLUMNS, "submitted_month", "is_period_confirmed"
    )


@reused
def flag_labels(*flags: str) -> Column:
    """Return the names of the `flags` columns that are true, without the `is_` prefix."""
    return matching_labels({flag.removeprefix("is_"): F.col(flag) for flag in flags})


@reused
def _max_correction(metric: str) -> Column:
    """Return an aggregate for a metric's maximum corrected value. Integer metrics are rounded half to even."""
    value = F.max(F.when(F.col("metric") == metric, F.col("corrected_value")))
    data_type = METRIC_TYPES[metric]
    return (value if data_type == "double" else F.rint(value).cast(data_type)).alias(
        metric
    )
