"""Submission timeliness and reporting gap analysis."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import month_number, working_days_between
from monthwise.functions.flags import first_matching_label, is_true
from monthwise.functions.numbers import safe_divide
from monthwise.operators.spine import (
    MISSING,
    NOT_YET_REPORTED,
    absence_status,
    company_history_window,
    has_status,
)
from monthwise.schemas import COMPANY_MONTH

DUE_WORKING_DAYS = 12
PROGRESS_DAYS = 31


def progress_by_day(arrivals: DataFrame, max_days: int = PROGRESS_DAYS) -> DataFrame:
    """Return the share of expected companies that had reported by each day after month end, from 0 to `max_days`."""
    lag = F.datediff("first_received", "period_end_date")
    histogram = arrivals.groupBy(
        "period_month", F.when(lag <= max_days, F.greatest(lag, F.lit(0))).alias("lag")
    ).agg(F.count_if(~F.col("is_exit_month") | lag.isNotNull()).alias("companies"))
    received_count = F.when(
        F.col("lag") <= F.col("days_after_month_end"), F.col("companies")
    ).otherwise(0)
    return (
        histogram.withColumn(
            "days_after_month_end", F.explode(F.sequence(F.lit(0), F.lit(max_days)))
        )
        .groupBy("period_month", "days_after_month_end")
        .agg(
            F.sum("companies").alias("companies_expected"),
            F.sum(received_count).alias("companies_received"),
        )
        .withColumn(
            "share_received", safe_divide("companies_received", "companies_expected")
        )
    )


def assess_timeliness_in_working_days(
    arrivals: DataFrame, holidays: Iterable[date]
) -> DataFrame:
    """Classify every expected company-month against its due date, measuring late submissions in working days."""
    due = F.col("submission_due_date")
    received = F.col("first_received")
    timeliness = F.coalesce(
        first_matching_label({"late": received > due, "on_time": received <= due}),
        absence_status(),
    )
    return arrivals.select(
        *COMPANY_MONTH,
        due,
        received,
        timeliness.alias("timeliness"),
        F.when(received > due, working_days_between(due, received, holidays)).alias(
            "working_days_late"
        ),
    )


def find_reporting_gaps(fact: DataFrame) -> DataFrame:
    """Return each company's runs of consecutive outstanding months, with days overdue and last known ARR."""
    is_outstanding = has_status(MISSING, NOT_YET_REPORTED)
    running_window = company_history_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = company_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    months = fact.withColumns(
        {
            # Gaps and islands: months in the same run share a running count of non-outstanding months.
            "run": F.count_if(~is_outstanding).over(running_window),
            "known_arr": F.last("arr_gbp", ignorenulls=True).over(running_window),
            "last_sent": F.max(
                F.when(F.isnotnull("source_extract_date"), F.col("period_month"))
            ).over(full_window),
        }
    )
    gaps = months.where(is_outstanding).groupBy("company_id", "fund", "run")
    return gaps.agg(
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("last_month"),
        F.count_if(has_status(MISSING)).alias("months_missing"),
        F.count_if(has_status(NOT_YET_REPORTED)).alias("months_pending"),
        F.greatest(
            F.max(F.datediff("as_of_date", "submission_due_date")), F.lit(0)
        ).alias("days_overdue"),
        F.max("known_arr").alias("last_known_arr_gbp"),
        F.bool_and(~is_true(F.col("last_sent") > F.col("period_month"))).alias(
            "is_open"
        ),
    ).drop("run")


def compare_across_gaps(latest: DataFrame) -> DataFrame:
    """Return the ratios of the metrics after each reporting gap to those before it.

    A revenue ratio near the gap's length plus one suggests that the submission includes the missing months' revenue.
    """
    snapshot = F.struct("period_month", "currency", "revenue", "arr", "headcount")
    with_previous = latest.withColumn(
        "before", F.lag(snapshot).over(company_history_window())
    )
    gap_months = month_number("period_month") - month_number("before.period_month") - 1
    is_same_currency = F.col("currency") == F.col("before.currency")
    return with_previous.where(gap_months > 0).select(
        *COMPANY_MONTH,
        F.col("before.period_month").alias("previous_month"),
        gap_months.alias("gap_months"),
        F.when(is_same_currency, safe_divide("revenue", "before.revenue")).alias(
            "revenue_ratio"
        ),
        F.when(is_same_currency, safe_divide("arr", "before.arr")).alias("arr_ratio"),
        safe_divide("headcount", "before.headcount").alias("headcount_ratio"),
    )
