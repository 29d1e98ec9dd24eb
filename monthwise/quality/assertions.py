"""Data quality assertions on one or two tables. Each returns the violating rows or a condition that selects them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.dates import month_end
from monthwise.functions.flags import matching_labels
from monthwise.functions.text import is_uppercase_code
from monthwise.operators.lookups import anti_join
from monthwise.operators.spine import REPORTED, has_status
from monthwise.operators.staging import SUPPLIED_COLUMNS
from monthwise.schemas import COMPANY_MONTH

SUBMISSION_KEY = [*COMPANY_MONTH, "source_extract_date"]


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate keys. A null single-column key is ignored; nulls in a composite key compare as equal."""
    filtered = df.where(F.isnotnull(keys[0])) if len(keys) == 1 else df
    return (
        filtered.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .where("row_count > 1")
    )


def is_unaccepted(column: str, accepted_values: Iterable[str]) -> Column:
    """Whether a value has no exact match in `accepted_values`. Nulls are not flagged."""
    return ~F.col(column).isin(*accepted_values)


def find_orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return rows whose non-null foreign key has no match in `parent`."""
    return anti_join(child.where(F.isnotnull(key)), parent, [key])


def find_missing_months(spine: DataFrame, fact: DataFrame) -> DataFrame:
    """Return expected company-months that are missing from the fact table."""
    return spine.join(fact, COMPANY_MONTH, "left_anti")


def has_value_status_mismatch() -> Column:
    """Whether a fact row is reported but lacks a GBP amount, or is not reported but has one."""
    is_reported = has_status(REPORTED)
    return (F.isnull("revenue_gbp") == is_reported) | (
        F.isnull("arr_gbp") == is_reported
    )


def has_wrong_period_end() -> Column:
    """Whether the supplied end date is not the last day of the submission's month; null if the date is missing."""
    return F.col("period_end_date") != month_end("period_month")


def days_after_month_end() -> Column:
    """Return the days from month end to a submission's receipt; negative if it arrived before month end."""
    return F.datediff("source_extract_date", month_end("period_month"))


def has_unusual_lag(config: ReportingConfig) -> Column:
    """Whether a submission's lag after month end is outside `config.usual_lag_days`."""
    return ~days_after_month_end().between(*config.usual_lag_days)


def has_malformed_code(code_length: int) -> Column:
    """Whether a submission's raw company code is not exactly `code_length` uppercase ASCII letters."""
    return ~is_uppercase_code(F.col("company_code"), code_length)


def find_malformed_codes(submissions: DataFrame, code_length: int) -> DataFrame:
    """Return submissions with a malformed code, including its UTF-8 bytes in hex to reveal homoglyphs."""
    malformed = submissions.where(has_malformed_code(code_length))
    return malformed.select(
        "company_code", F.hex("company_code").alias("code_hex"), "period_month"
    )


def find_conflicting_submissions(staged: DataFrame) -> DataFrame:
    """Return company-months with multiple submissions on the same day, listing the supplied columns that differ."""

    def has_conflicting_values(column: str) -> Column:
        is_partly_null = F.count(column).between(1, F.count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    grouped = staged.where(F.isnotnull("company_id")).groupBy(*SUBMISSION_KEY)
    differing_columns = matching_labels(
        {column: has_conflicting_values(column) for column in SUPPLIED_COLUMNS}
    )
    return grouped.agg(
        F.count("*").alias("row_count"), differing_columns.alias("differing_columns")
    ).where("row_count > 1")


def find_unresolved_companies(staged: DataFrame, companies: DataFrame) -> DataFrame:
    """Return codes excluded from the reports because they are unmapped or alias an id not in the company master."""
    problem = F.when(F.isnull("company_id"), "unmapped_code").otherwise(
        "unknown_company"
    )
    unmatched = anti_join(staged, companies, ["company_id"])
    return unmatched.groupBy(
        "company_code", "company_id", problem.alias("problem")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("period_month").alias("months"),
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
    )
