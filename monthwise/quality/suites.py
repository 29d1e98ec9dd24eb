"""The 27 data quality checks that gate the monthly build, plus optional business rule checks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthwise.config import BASE_CURRENCY, ReportingConfig
from monthwise.functions.flags import any_of, matching_labels
from monthwise.operators.fx import RATE_KEY, find_rate_jumps
from monthwise.operators.lookups import lookup_join, add_salt
from monthwise.operators.spine import MISSING, REPORTING_STATUSES, has_status
from monthwise.operators.tables import union_all
from monthwise.quality.assertions import (
    SUBMISSION_KEY,
    is_unaccepted,
    find_malformed_codes,
    find_duplicate_keys,
    find_missing_months,
    has_value_status_mismatch,
    find_orphan_rows,
)
from monthwise.quality.checks import ERROR, WARN, Check, Suite
from monthwise.quality.reconciliation import fund_sum_faults
from monthwise.schemas import COMPANY_MONTH, COMPANY_STATUSES, EXITED, METRICS


def staging_suite(
    models: Mapping[str, DataFrame], raw_submissions: DataFrame, config: ReportingConfig
) -> Suite:
    """Build the 14 checks on the three staged models."""
    companies = models["staged_companies"]
    rates = models["staged_fx_rates"]
    submissions = models["staged_submissions"]
    return {
        "staged_companies": [
            Check("id_unique", find_duplicate_keys(companies, "company_id")),
            Check("id_not_null", F.isnull("company_id")),
            Check("code_unique", find_duplicate_keys(companies, "company_code")),
            Check("code_not_null", F.isnull("company_code")),
            Check("status_accepted", is_unaccepted("status", COMPANY_STATUSES)),
        ],
        "staged_fx_rates": [
            Check("key_unique", find_duplicate_keys(rates, *RATE_KEY)),
            Check("rate_not_null", F.isnull("rate")),
            Check("to_ccy_accepted", is_unaccepted("to_ccy", [BASE_CURRENCY])),
            Check(
                "rate_moves",
                find_rate_jumps(rates, "rate_month", config.rate_move_limit),
            ),
        ],
        "staged_submissions": [
            Check("key_unique", find_duplicate_keys(submissions, *SUBMISSION_KEY)),
            Check("id_not_null", F.isnull("company_id")),
            Check("id_known", find_orphan_rows(submissions, companies, "company_id")),
            Check(
                "currency_accepted",
                is_unaccepted("currency", config.accepted_currencies),
            ),
            Check(
                "code_format",
                find_malformed_codes(raw_submissions, config.code_length),
                WARN,
            ),
        ],
    }


def model_suite(models: Mapping[str, DataFrame], config: ReportingConfig) -> Suite:
    """Build the 13 checks on the intermediate tables and the marts."""
    versions = models["versioned_submissions"]
    spine = models["company_months"]
    fact = models["company_kpi_monthly"]
    rollup = models["portfolio_kpi_monthly"]
    return {
        "versioned_submissions": [
            Check(
                "latest_unique",
                find_duplicate_keys(versions.where("is_latest"), *COMPANY_MONTH),
            ),
            Check("currency_not_null", F.isnull("currency"), WARN),
        ],
        "company_months": [
            Check("key_unique", find_duplicate_keys(spine, *COMPANY_MONTH)),
        ],
        "monthly_latest": [
            Check("no_headcount_outlier", F.col("is_headcount_outlier"), WARN),
            Check("no_churn_outlier", F.col("is_churn_value_outlier"), WARN),
        ],
        "company_kpi_monthly": [
            Check("key_unique", find_duplicate_keys(fact, *COMPANY_MONTH)),
            Check("status_not_null", F.isnull("reporting_status")),
            Check(
                "status_accepted", is_unaccepted("reporting_status", REPORTING_STATUSES)
            ),
            Check("no_missing_months", has_status(MISSING), WARN),
            Check("covers_spine", find_missing_months(spine, fact)),
            Check("values_match_status", has_value_status_mismatch()),
        ],
        "portfolio_kpi_monthly": [
            Check(
                "key_unique", find_duplicate_keys(rollup, "period_month", "node_name")
            ),
            Check(
                "funds_reconcile", fund_sum_faults(rollup, config.reconcile_tolerance)
            ),
        ],
    }


def rate_not_positive() -> Column:
    """Whether a staged rate is zero or negative."""
    return F.col("rate") <= 0


def exit_status_mismatch() -> Column:
    """Whether a staged company has exited without an exit date, or has one without having exited."""
    return F.col("status").eqNullSafe(EXITED) == F.isnull("exit_date")


def count_business_rule_violations(
    rates: DataFrame, companies: DataFrame, staged: DataFrame, latest: DataFrame
) -> DataFrame:
    """Count the violations of each row-level rule per subject (a currency or a company) and month.

    Takes the three staged models and the latest versions with their rates. The version rules read the staged rows
    because they need no ranking, and a currency inferred from the company master cannot differ from it.
    """
    company_id = F.col("company_id")
    month = F.col("period_month")
    currencies = companies.select("company_id", "reporting_currency")
    versions = lookup_join(
        add_salt(staged.where(company_id.isNotNull())), currencies, ["company_id"]
    )
    version_rules = {
        "negative_metric": F.least(*METRICS) < 0,
        "period_inconsistent": F.col("is_period_end_derived")
        | F.col("is_period_under_query"),
        "currency_differs": F.col("currency") != F.col("reporting_currency"),
    }
    company_rules = {"exit_status_mismatch": exit_status_mismatch()}
    violation_dfs = [
        _find_rule_violations(
            rates,
            F.col("from_ccy"),
            F.col("rate_month"),
            ERROR,
            {"rate_not_positive": rate_not_positive()},
        ),
        _find_rule_violations(
            companies, company_id, F.lit(None).cast("date"), ERROR, company_rules
        ),
        _find_rule_violations(versions, company_id, month, WARN, version_rules),
        _find_rule_violations(
            latest, company_id, month, WARN, {"rate_missing": F.isnull("fx_rate")}
        ),
    ]
    violations = union_all(violation_dfs)
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("violations"))


def _find_rule_violations(
    df: DataFrame,
    subject: Column,
    month: Column,
    severity: str,
    rules: Mapping[str, Column],
) -> DataFrame:
    violations = df.where(any_of(rules.values())).select(
        F.explode(matching_labels(rules)), F.lit(severity), subject, month
    )
    return violations.toDF("rule", "severity", "subject", "period_month")
