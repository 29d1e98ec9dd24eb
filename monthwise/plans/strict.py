"""Strict release of reviewed marts from raw files: all error-level rules must pass, not just the 27 standard checks."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise.config import ReportingConfig
from monthwise.functions.numbers import stable_sum
from monthwise.ingest.assurance import EXTRACT_DUE_DAYS
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import LEDGER, REJECTED, RawLayer, load_files
from monthwise.operators.rollup import PORTFOLIO_NODE
from monthwise.plans.build import Candidate, build_candidate, record_run
from monthwise.plans.from_raw import build_models_from_raw
from monthwise.plans.reviewed import ReviewedModels
from monthwise.quality.checks import ERROR, Check, Suite, run_checks
from monthwise.quality.reconciliation import month_count_faults, rollup_faults
from monthwise.quality.suites import exit_status_mismatch, rate_not_positive
from monthwise.session import sized_for
from monthwise.sources.inputs import Inputs
from monthwise.sources.literals import literal_table
from monthwise.sources.warehouse import Release, Warehouse

RELEASE_REPORT = "release_report"
RELEASE_REPORT_SCHEMA = {
    "run_date": "date",
    "rule": "string",
    "violations": "bigint",
    "published": "boolean",
    "visible_arr_gbp": "double",
    "alert": "string",
}


def run_strict_release(
    landing: LandingFolder,
    reviewed: Inputs,
    config: ReportingConfig,
    policy: str,
    run_date: date,
    warehouse: Warehouse,
) -> Candidate:
    """Load the landed files, build the reviewed marts as of the latest extract, and publish atomically if valid.

    `run_date` determines which extracts are due; the system clock is not used. `release_report` gets one row per
    rule for that date, with an alert if the rule failed and the portfolio ARR summed over all months visible to
    readers after the run. Failing rows are written to `check_violations`.
    """
    raw = load_files(landing, warehouse)
    config = config.as_of(max(raw.extract_dates(), default=config.as_of_date))
    inputs = build_models_from_raw(raw, reviewed, config).inputs
    with sized_for(inputs.kpi_monthly):
        base_candidate = build_candidate(
            ReviewedModels(inputs, config, policy), warehouse
        )
        strict_checks = run_checks(
            base_candidate.models,
            strict_suite(base_candidate, raw, run_date),
            warehouse,
        )
    candidate = replace(base_candidate, checks=base_candidate.checks + strict_checks)

    violations = {"standard_checks": len(base_candidate.checks.failures(ERROR))}
    violations |= {
        result.check_name: result.violations for result in strict_checks.results
    }
    if violations["fact_length"]:
        fact_count, calendar_count = _find_row_count_mismatch(base_candidate).first()
        violations["fact_length"] = abs(fact_count - calendar_count)

    draft = warehouse.draft()
    record_run(candidate, draft)
    outcome = candidate.is_publishable, _get_published_arr(draft)
    report_rows = (
        (
            run_date,
            rule,
            count,
            *outcome,
            f"release of {run_date} blocked by {rule} ({count})" if count else None,
        )
        for rule, count in violations.items()
    )
    draft.put(
        RELEASE_REPORT,
        run_date,
        literal_table(draft.spark, RELEASE_REPORT_SCHEMA, report_rows),
    )
    draft.commit()
    return candidate


def strict_suite(candidate: Candidate, raw: RawLayer, run_date: date) -> Suite:
    """Return the eight error-level checks that a standard build covers only in separate reports."""
    models = candidate.models
    config = candidate.config
    errors = rollup_faults(
        models["portfolio_kpi_monthly"],
        models["company_kpi_monthly"],
        config.reconcile_tolerance,
    )
    empty_files = raw.loaded_files().where("row_count = 0")
    return {
        LEDGER: [
            Check("extract_stale", _find_stale_feeds(raw.ledger(), run_date)),
            Check(
                "extract_empty",
                empty_files.join(raw.current_files(), "file_name", "left_semi"),
            ),
        ],
        "staged_fx_rates": [Check("rate_not_positive", rate_not_positive())],
        "staged_companies": [Check("exit_status_mismatch", exit_status_mismatch())],
        "company_months": [
            Check(
                "calendar_length",
                month_count_faults(
                    models["staged_companies"], models["company_months"], config
                ),
            )
        ],
        "company_kpi_monthly": [
            Check("fact_length", _find_row_count_mismatch(candidate))
        ],
        "portfolio_kpi_monthly": [
            Check(rule, errors.where(F.col("rule") == rule))
            for rule in ("companies_sum", "churn_bounds")
        ],
    }


def _find_stale_feeds(ledger: DataFrame, run_date: date) -> DataFrame:
    """Return feed tables with no accepted file in or after the latest month whose extract was due before `run_date`."""
    cutoff_date = (run_date - timedelta(EXTRACT_DUE_DAYS)).replace(day=1)
    latest_extract = F.max(
        F.when(F.col("outcome") != REJECTED, F.col("extract_date"))
    ).alias("newest_extract")
    feeds = ledger.groupBy("feed_id", "table_name").agg(latest_extract)
    return feeds.where(
        F.isnull("newest_extract") | (F.col("newest_extract") < cutoff_date)
    )


def _find_row_count_mismatch(candidate: Candidate) -> DataFrame:
    """Return one row with the fact table and calendar row counts if they differ, otherwise no rows."""
    calendar_count = (
        candidate.models["company_months"]
        .agg(F.count("*"))
        .scalar()
        .alias("calendar_rows")
    )
    counts = (
        candidate.models["company_kpi_monthly"]
        .agg(F.count("*").alias("fact_rows"))
        .select("*", calendar_count)
    )
    return counts.where("fact_rows != calendar_rows")


def _get_published_arr(release: Release) -> float | None:
    if "portfolio_kpi_monthly" not in release:
        return None
    portfolio = release.read("portfolio_kpi_monthly").where(
        F.col("node_type") == PORTFOLIO_NODE
    )
    return portfolio.agg(stable_sum(F.col("arr_gbp"))).first()[0]
