"""Outlier detection for headcount and churn. Outliers are flagged for review, never modified or excluded."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.dates import month_start
from monthwise.functions.flags import is_true
from monthwise.functions.reuse import reused
from monthwise.operators.spine import company_history_window
from monthwise.schemas import COMPANY_MONTH

MEDIAN_MONTHS = 12


class OutlierMetric(NamedTuple):
    """A metric checked for outliers and the names of its result columns."""

    metric: str
    median: str
    flag: str
    confirmed: str


HEADCOUNT = OutlierMetric(
    "headcount",
    "headcount_trailing_median",
    "is_headcount_outlier",
    "is_headcount_confirmed",
)
CHURN = OutlierMetric(
    "gross_churn_pct",
    "churn_trailing_median",
    "is_churn_value_outlier",
    "is_churn_confirmed",
)
OUTLIER_METRICS = (HEADCOUNT, CHURN)


def with_medians(
    df: DataFrame, median_specs: dict[str, tuple[str, WindowSpec]]
) -> DataFrame:
    """Add an exact median column for each `name: (column, window)` entry, ignoring nulls. Use small window frames."""
    collected_df = df.withColumns(
        {
            name: F.sort_array(F.collect_list(column).over(window))
            for name, (column, window) in median_specs.items()
        }
    )
    return collected_df.withColumns(
        {name: _median_of_sorted(name) for name in median_specs}
    )


@reused
def _median_of_sorted(sorted_values: str) -> Column:
    size = F.size(sorted_values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return lower / 2 + upper / 2


def flag_outliers(latest: DataFrame, config: ReportingConfig) -> DataFrame:
    """Add trailing medians over each company's previous 12 submitted months and flag outliers against them."""
    trailing_window = company_history_window().rowsBetween(-MEDIAN_MONTHS, -1)
    df = with_medians(
        latest,
        {spec.median: (spec.metric, trailing_window) for spec in OUTLIER_METRICS},
    )
    return df.withColumns(
        {spec.flag: is_outlier(spec, config) for spec in OUTLIER_METRICS}
    )


@reused
def is_outlier(watched: OutlierMetric, config: ReportingConfig) -> Column:
    """Return whether a value is outside `[median / multiple, median * multiple]`, treating a null result as false.

    Churn outside the configured range is also an outlier, even without history. Zero churn is never an outlier.
    """
    value = F.col(watched.metric)
    median = F.col(watched.median)
    out_of_range = ~value.between(
        median / config.outlier_multiple, median * config.outlier_multiple
    )
    if watched == CHURN:
        out_of_range = (
            out_of_range | ~value.between(config.churn_pct_min, config.churn_pct_max)
        ) & (value != 0)
    return is_true(out_of_range)


def mark_confirmed(
    df: DataFrame, confirmations: DataFrame, prefix: str = ""
) -> DataFrame:
    """For each outlier metric, flag whether the company confirmed the exact value in column `prefix + metric`.

    A resubmission with a different value needs a new confirmation. Duplicate confirmations do not fan out the join.
    """
    for spec in OUTLIER_METRICS:
        confirmed_df = confirmations.where(F.col("metric") == spec.metric).select(
            "company_id",
            month_start("period_month").alias("period_month"),
            "confirmed_value",
            F.lit(True).alias(spec.confirmed),
        )
        df = (
            df.withColumn("confirmed_value", F.col(prefix + spec.metric).cast("double"))
            .join(confirmed_df.distinct(), [*COMPANY_MONTH, "confirmed_value"], "left")
            .withColumn(spec.confirmed, is_true(spec.confirmed))
        )
    return df.drop("confirmed_value")
