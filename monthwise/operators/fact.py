"""Build the company fact table from the latest submission for each company-month."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.flags import is_true, matching_labels
from monthwise.functions.numbers import growth_rate, safe_divide
from monthwise.functions.reuse import reused
from monthwise.operators.fx import attach_fx_rate
from monthwise.operators.outliers import OUTLIER_METRICS, flag_outliers
from monthwise.operators.spine import (
    NOT_CONVERTIBLE,
    REPORTED,
    company_history_window,
    has_status,
    build_status_panel,
)
from monthwise.operators.staging import flag_labels
from monthwise.operators.versions import restatement_columns
from monthwise.schemas import FACT_SCHEMA, require_schema

AMOUNT_METRICS = ("arr", "revenue")

# Growth horizons as (short name, lagged column suffix, lag in months).
HORIZONS = (("mom", "prior_month", 1), ("yoy", "prior_year", 12))

LTM_MONTHS = 12


def enrich_latest_submissions(
    latest_df: DataFrame, staged_rates: DataFrame, config: ReportingConfig
) -> DataFrame:
    """Add the monthly exchange rate and outlier flags to the latest submissions, and extend `dq_flags`."""
    new_flags = [
        matching_labels({"fx_rate_missing": F.isnull("fx_rate")}),
        flag_labels(
            "is_fx_rate_overridden",
            *(outlier_metric.flag for outlier_metric in OUTLIER_METRICS),
        ),
    ]
    enriched_df = flag_outliers(attach_fx_rate(latest_df, staged_rates), config)
    return enriched_df.withColumn("dq_flags", F.concat("dq_flags", *new_flags))


def build_company_fact(
    companies: DataFrame,
    enriched_df: DataFrame,
    config: ReportingConfig,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per expected company-month, matching `schemas.FACT_SCHEMA` exactly.

    If `enriched_df` is already partitioned by company into `num_partitions`, that partitioning is preserved.
    """
    fact_df = (
        build_status_panel(companies, enriched_df, config, num_partitions)
        # Compute restatements first: they compare churn values that the next step may null out based on status.
        .withColumns(restatement_columns())
        .withColumns(shown_figures())
        .withColumns(look_backs())
        .withColumns(ratios())
        .withColumnsRenamed(
            {"status": "company_status", "revenue": "revenue_local", "arr": "arr_local"}
        )
        .selectExpr(*FACT_SCHEMA)
    )
    return require_schema(fact_df, FACT_SCHEMA)


@reused
def shown_figures() -> Mapping[str, Column]:
    """Return GBP amount, churn and flag columns. Metrics not valid for the row's status are null, never imputed."""
    is_reported = has_status(REPORTED)
    return {
        **{
            f"{amount}_gbp": F.when(is_reported, F.col(amount) * F.col("fx_rate"))
            for amount in AMOUNT_METRICS
        },
        "gross_churn_pct": F.when(
            has_status(REPORTED, NOT_CONVERTIBLE), F.col("gross_churn_pct")
        ),
        "is_headcount_included": is_reported,
        **{
            outlier_metric.flag: is_true(outlier_metric.flag)
            for outlier_metric in OUTLIER_METRICS
        },
        "dq_flags": F.coalesce("dq_flags", F.array()),
    }


@reused
def look_backs() -> Mapping[str, Column]:
    """Return lagged GBP amounts and last-twelve-months (LTM) revenue, which requires all twelve months.

    The panel has no gaps, so a lag of n rows equals n months.
    """
    window = company_history_window()
    ltm_window = window.rowsBetween(1 - LTM_MONTHS, 0)
    months_available = F.count("revenue_gbp").over(ltm_window)
    lagged_cols = {
        f"{amount}_gbp_{suffix}": F.lag(f"{amount}_gbp", months).over(window)
        for amount in AMOUNT_METRICS
        for _, suffix, months in HORIZONS
    }
    return {
        **lagged_cols,
        "revenue_ltm_months_available": months_available,
        "revenue_ltm_gbp": F.when(
            months_available == LTM_MONTHS, F.sum("revenue_gbp").over(ltm_window)
        ),
    }


@reused
def ratios() -> Mapping[str, Column]:
    """Return columns for the growth rate over each horizon and for revenue per head."""
    growth_cols = {
        f"{amount}_growth_{horizon}_pct": growth_rate(
            f"{amount}_gbp", f"{amount}_gbp_{suffix}"
        )
        for amount in AMOUNT_METRICS
        for horizon, suffix, _ in HORIZONS
    }
    return {
        **growth_cols,
        "revenue_per_head_gbp": safe_divide("revenue_gbp", "headcount"),
    }
