"""Build the company-month spine and reporting statuses. Every expected month has a row, even if unreported."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.dates import month_number, month_range
from monthwise.functions.flags import first_matching_label
from monthwise.functions.reuse import reused
from monthwise.schemas import COMPANY_MONTH

REPORTED = "reported"
UNDER_QUERY = "reported_under_query"
NOT_CONVERTIBLE = "reported_not_convertible"
NOT_EXPECTED = "not_expected"
NOT_YET_REPORTED = "not_yet_reported"
MISSING = "missing"
REPORTING_STATUSES = (
    UNDER_QUERY,
    NOT_CONVERTIBLE,
    REPORTED,
    NOT_EXPECTED,
    NOT_YET_REPORTED,
    MISSING,
)

SPINE_COLUMNS = [
    *COMPANY_MONTH,
    "period_end_date",
    "submission_due_date",
    "is_exit_month",
    "as_of_date",
]


def company_history_window() -> WindowSpec:
    """Return a per-company window ordered by month. Assumes one row per company-month, which bounds partition size."""
    return Window.partitionBy("company_id").orderBy("period_month")


def reporting_months(spark: SparkSession, config: ReportingConfig) -> DataFrame:
    """Return every `period_month` from the start of history to the last complete month."""
    months = month_range(F.lit(config.history_start), F.lit(config.last_month))
    return spark.range(1, numPartitions=1).select(
        F.explode(months).alias("period_month")
    )


def holding_period(config: ReportingConfig) -> tuple[Column, Column]:
    """Return a staged company's first and last expected months. Null dates and company status are ignored."""
    return F.greatest("investment_month", F.lit(config.history_start)), F.least(
        "exit_month", F.lit(config.last_month)
    )


def with_holidays(config: ReportingConfig, holidays: DataFrame) -> ReportingConfig:
    """Return a copy of `config` with `holidays` added. The distinct dates are few enough to collect to the driver."""
    (holiday_dates,) = holidays.agg(F.collect_set("holiday_date")).first()
    return replace(config, holidays=tuple(sorted({*holiday_dates, *config.holidays})))


def due_date(config: ReportingConfig) -> Column:
    """Return the submission due date for a `period_month` in the reporting range."""
    if not config.due_in_working_days:
        return F.date_add(F.last_day("period_month"), config.submission_due_days)
    due_dates = F.array(
        *(F.lit(config.due_date(month)) for month in config.months)
    ).cast("array<date>")
    return F.get(
        due_dates,
        month_number("period_month") - month_number(F.lit(config.history_start)),
    )


def build_company_spine(
    companies: DataFrame, config: ReportingConfig, num_partitions: int | None = None
) -> DataFrame:
    """Expand each staged company to one row per month of its holding period, adding `SPINE_COLUMNS`.

    Months are exploded per company to avoid a range join against a calendar table. Repartitioning before the
    explode keeps the shuffle small and leaves the output partitioned by company for downstream joins and windows.
    `num_partitions` sets the partition count.
    """
    months = F.explode(month_range(*holding_period(config)))
    last_day = F.last_day("period_month")
    df = (
        companies.repartition(num_partitions, "company_id")
        if num_partitions
        else companies.repartition("company_id")
    )
    return df.withColumn("period_month", months).withColumns(
        {
            "period_end_date": last_day,
            "submission_due_date": due_date(config),
            "is_exit_month": F.col("period_month").eqNullSafe(F.col("exit_month")),
            "as_of_date": F.lit(config.as_of_date),
        }
    )


def densify(
    companies: DataFrame,
    df: DataFrame,
    config: ReportingConfig,
    num_partitions: int | None = None,
) -> DataFrame:
    """Left join the spine from `build_company_spine` to `df`, which must have at most one row per company-month."""
    # Use a sort-merge join: both sides are similar in size, and the surrounding windows need the same sort order.
    return build_company_spine(companies, config, num_partitions).join(
        df.hint("merge"), COMPANY_MONTH, "left"
    )


def build_status_panel(
    companies: DataFrame,
    latest: DataFrame,
    config: ReportingConfig,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return every expected company-month with its latest submission, if any, and its `reporting_status`.

    `latest` must have one row per company-month and an `fx_rate` column. Submissions outside the spine are dropped.
    """
    panel_df = densify(
        companies,
        latest.drop("company_code", "period_end_date"),
        config,
        num_partitions,
    )
    return panel_df.withColumn("reporting_status", reporting_status())


def arrivals(
    companies: DataFrame, receipts: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Return the spine with `first_received`: the earliest submission date regardless of validity, or null."""
    resolved_df = receipts.where(F.isnotnull("company_id"))
    earliest_df = resolved_df.groupBy(*COMPANY_MONTH).agg(
        F.min("first_received").alias("first_received")
    )
    return densify(companies, earliest_df, config).select(
        *SPINE_COLUMNS, "first_received"
    )


@reused
def reporting_status() -> Column:
    """Derive the status of an expected month from its spine columns and latest submission."""
    submitted_status = first_matching_label(
        {
            UNDER_QUERY: F.col("is_period_under_query"),
            NOT_CONVERTIBLE: F.isnull("fx_rate"),
        },
        otherwise=REPORTED,
    )
    return F.when(F.isnull("source_extract_date"), absence_status()).otherwise(
        submitted_status
    )


def absence_status() -> Column:
    """Derive the status of an expected month with no submission. It counts as missing only after the due date."""
    is_pending = F.col("as_of_date") <= F.col("submission_due_date")
    return first_matching_label(
        {NOT_EXPECTED: F.col("is_exit_month"), NOT_YET_REPORTED: is_pending},
        otherwise=MISSING,
    )


def has_status(*statuses: str) -> Column:
    """Return whether `reporting_status` is one of `statuses`."""
    return F.col("reporting_status").isin(*statuses)
