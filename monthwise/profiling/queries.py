"""Entry points that run each profile on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.plans.models import Models
from monthwise.profiling import estimates, rates, submissions
from monthwise.profiling.extract import run_profiles
from monthwise.sources.inputs import Inputs
from monthwise.sources.warehouse import Warehouse


def profile_extract(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Run all 14 profiles, write their findings, and return the finding counts for triage."""
    return run_profiles(
        Inputs.from_folder(spark, data_dir), config, Warehouse(spark, output_dir)
    )


def profile_orphan_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions whose company code has no match in the company master."""
    inputs = Inputs.from_folder(spark, data_dir)
    return submissions.orphan_codes(inputs.kpi_monthly, inputs.companies)


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact duplicate submissions that would be double-counted."""
    return submissions.duplicates(Inputs.from_folder(spark, data_dir).kpi_monthly)


def profile_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each resubmitted month, with its change from the previous version."""
    return submissions.restatements(Inputs.from_folder(spark, data_dir).kpi_monthly)


def profile_churn_units(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return companies that appear to report churn as a fraction instead of percentage points."""
    return submissions.churn_units(
        Inputs.from_folder(spark, data_dir).kpi_monthly, config
    )


def profile_revenue_arr_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare annualised revenue with ARR per company to detect unusual revenue mixes and incorrect units."""
    return submissions.revenue_arr_ratio(
        _submissions_with_current_code(Inputs.from_folder(spark, data_dir))
    )


def profile_headcount_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount changes above 50% between submitted months, with the corresponding revenue change."""
    return submissions.headcount_jumps(
        _submissions_with_current_code(Inputs.from_folder(spark, data_dir))
    )


def profile_missing_months(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return months between investment and exit that have no submission in the extract."""
    inputs = Inputs.from_folder(spark, data_dir)
    return submissions.missing_months(
        _submissions_with_current_code(inputs), inputs.companies, config
    )


def profile_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions whose currency is blank, not in ISO format, or not the company's reporting currency."""
    inputs = Inputs.from_folder(spark, data_dir)
    return submissions.currency_problems(inputs.kpi_monthly, inputs.companies)


def profile_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions whose period end date is not the last day of the reporting month."""
    return submissions.wrong_period_ends(
        Inputs.from_folder(spark, data_dir).kpi_monthly
    )


def profile_submission_lag(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return submissions received outside the expected window after month end."""
    return submissions.unusual_lags(
        Inputs.from_folder(spark, data_dir).kpi_monthly, config
    )


def profile_out_of_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions for months before the investment or after the exit."""
    inputs = Inputs.from_folder(spark, data_dir)
    return submissions.out_of_lifecycle(inputs.kpi_monthly, inputs.companies)


def profile_rate_jumps(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return raw exchange rates with implausibly large changes."""
    return rates.rate_jumps(
        Inputs.from_folder(spark, data_dir).fx_rates_monthly, config
    )


def profile_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (month, currency) pairs missing from the exchange rate feed."""
    return rates.rate_gaps(Inputs.from_folder(spark, data_dir).fx_rates_monthly)


def profile_unconvertible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that cannot be converted to GBP because the exchange rate is missing."""
    inputs = Inputs.from_folder(spark, data_dir)
    return rates.unconvertible(inputs.kpi_monthly, inputs.fx_rates_monthly)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts per submission column and month in a single pass."""
    return estimates.profile_columns(
        Inputs.from_folder(spark, data_dir).kpi_monthly, "period_month"
    )


def approx_metric_percentiles(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each metric's percentiles per sector, to help set outlier thresholds."""
    return estimates.estimate_metric_percentiles(
        Models.from_folder(spark, data_dir, config).company_kpi_monthly
    )


def _submissions_with_current_code(inputs: Inputs) -> DataFrame:
    return submissions.with_current_code(
        inputs.kpi_monthly, inputs.companies, inputs.company_code_aliases
    )
