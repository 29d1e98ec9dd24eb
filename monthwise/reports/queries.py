"""Entry points for running individual reports on a folder of input tables.

Each computes the models it needs. To use published marts, call the underlying functions on the stored tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.functions.flags import alias_columns
from monthwise.operators import versions
from monthwise.operators.spine import with_holidays
from monthwise.plans.models import Models
from monthwise.reports import timeliness
from monthwise.schemas import COMPANY_MONTH
from monthwise.sources.inputs import Inputs
from monthwise.sources.scratch import materialize
from monthwise.sources.warehouse import Warehouse


def company_restatements(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the latest metrics with the original submission for each resubmitted company-month."""
    resubmitted = Models.from_folder(spark, data_dir, config).latest_versions.where(
        "version_count > 1"
    )
    return resubmitted.select(
        *COMPANY_MONTH, *alias_columns(versions.restatement_columns())
    )


def restatement_log(
    spark: SparkSession,
    data_dir: str,
    config: ReportingConfig = DEFAULT_CONFIG,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a log of superseded versions with their old and new values, deltas and restatement dates."""
    staged = Models.from_folder(spark, data_dir, config).staged_submissions
    log = versions.build_restatement_log(
        materialize(staged.selectExpr(*versions.LOGGED_COLUMNS), "staged")
    )
    return Warehouse(spark, output_dir).publish(
        "restatement_log", log.drop("restating_code")
    )


def company_month_status(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one of the six reporting statuses for every expected company-month."""
    fact = Models.from_folder(spark, data_dir, config).company_kpi_monthly
    return fact.select(
        *COMPANY_MONTH,
        "fund",
        "submission_due_date",
        "source_extract_date",
        "reporting_status",
    )


def working_day_deadlines(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assess every expected company-month against a deadline in working days instead of calendar days."""
    inputs = Inputs.from_folder(spark, data_dir)
    deadline_config = replace(
        config,
        submission_due_days=timeliness.DUE_WORKING_DAYS,
        due_in_working_days=True,
    )
    deadline_config = with_holidays(deadline_config, inputs.finance_holidays)
    return timeliness.assess_timeliness_in_working_days(
        Models(inputs, deadline_config).arrivals, deadline_config.holidays
    )


def reporting_progress(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the share of expected companies that had reported by each day after month end, to help set the cut-off."""
    return timeliness.progress_by_day(
        Models.from_folder(spark, data_dir, config).arrivals
    )


def chase_list(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the reporting gaps to follow up, with their days overdue and last known ARR."""
    return timeliness.find_reporting_gaps(
        Models.from_folder(spark, data_dir, config).company_kpi_monthly
    )


def moves_across_gaps(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the metrics before and after each reporting gap."""
    return timeliness.compare_across_gaps(
        Models.from_folder(spark, data_dir, config).latest_versions
    )
