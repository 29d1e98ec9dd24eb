"""Entry points for running individual checks and audits on a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.operators.fx import find_rate_jumps
from monthwise.plans.models import Models
from monthwise.quality import assertions
from monthwise.quality.accounting import reconcile_submission_counts
from monthwise.quality.checks import REPORT_TABLE, CheckRun
from monthwise.quality.impact import totals_by_stage
from monthwise.quality.suites import count_business_rule_violations
from monthwise.schemas import COMPANY_MONTH
from monthwise.session import sized_for
from monthwise.sources.inputs import Inputs
from monthwise.sources.warehouse import Warehouse


def check_conflicting_submissions(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return company-months with conflicting same-day submissions, which make the latest version ambiguous."""
    return assertions.find_conflicting_submissions(
        Models.from_folder(spark, data_dir, config).staged_submissions
    )


def check_unresolved_companies(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return unresolved company codes, whose submissions would be excluded from the reports."""
    models = Models.from_folder(spark, data_dir, config)
    return assertions.find_unresolved_companies(
        models.staged_submissions, models.staged_companies
    )


def check_rate_moves(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return FX rate changes that exceed the configured limit after the reviewed overrides are applied."""
    rates = Models.from_folder(spark, data_dir, config).staged_fx_rates
    return find_rate_jumps(rates, "rate_month", config.rate_move_limit)


def check_values_match_status(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return fact rows violating the rule that GBP amounts are present if and only if the status is `reported`."""
    violations = Models.from_folder(spark, data_dir, config).company_kpi_monthly.where(
        assertions.has_value_status_mismatch()
    )
    return violations.select(
        *COMPANY_MONTH, "reporting_status", "revenue_gbp", "arr_gbp"
    )


def check_code_format(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return malformed raw company codes with their bytes in hex."""
    return assertions.find_malformed_codes(
        Inputs.from_folder(spark, data_dir).kpi_monthly, config.code_length
    )


def check_business_rules(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count violations of the row-level rules on rates, companies and submissions, with each rule's severity."""
    models = Models.from_folder(spark, data_dir, config).staged_once()
    return count_business_rule_violations(
        models.staged_fx_rates,
        models.staged_companies,
        models.staged_submissions,
        models.monthly_latest,
    )


def cleansing_impact(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the totals at each cleansing stage, from the raw submissions to the published figures."""
    return totals_by_stage(Models.from_folder(spark, data_dir, config))


def submission_funnel(
    spark: SparkSession, data_dir: str, config: ReportingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count received rows per month by outcome: duplicate, unresolved, superseded, unexpected or in the fact table."""
    return reconcile_submission_counts(Models.from_folder(spark, data_dir, config))


def _publish_report(checks: CheckRun, warehouse: Warehouse) -> DataFrame:
    draft = warehouse.draft()
    checks.record(draft)
    return draft.commit().read(REPORT_TABLE)
