"""Tests for versioning, outliers, statuses, trends and the rollup, with hand-calculated expected values."""

from __future__ import annotations

from datetime import date

import pytest

from monthwise.config import DEFAULT_CONFIG, ReportingConfig
from monthwise.operators.rollup import build_portfolio_rollup
from monthwise.plans.models import Models
from monthwise.schemas import ROLLUP_SCHEMA, SchemaError, require_schema
from monthwise.sources.literals import literal_table
from monthwise.sources.scratch import materialize
from tests.builders import company, first_day, months, rate, review, submission
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def fact_table(models_of):
    """Build the fact table with one scenario per company, each in its own fund unless the scenario tests funds."""
    june = "2026-06"
    july = "2026-07"
    august = "2026-08"
    headcounts = zip(months("2025-01", "2025-05"), [10, 30, 61, None, 9], strict=True)
    churn_rates = zip(months("2025-01", "2025-04"), [0.0, 0.5, 0.0, 0.0], strict=True)
    models = models_of(
        companies=[
            *(
                company(code, fund=code)
                for code in ("STEADY", "STATUS", "RESENT", "HEADS", "CHURNS", "LIMITS")
            ),
            company(
                "EXITED",
                fund=None,
                investment_date=date(2025, 1, 31),
                exit_date=date(2025, 3, 14),
            ),
            company("BYGONE", exit_date=date(2024, 8, 31)),
            *(company(code, fund="Pair") for code in ("BIGGER", "JOINER", "LEAVER")),
        ],
        fx_rates_monthly=[rate("2026-01", "EUR", 0.5), rate("2026-01", "EUR", 0.8)],
        kpi_overrides=[review("resent", "2025-03", "revenue", 77.0)],
        kpi_monthly=[
            *(
                submission("STEADY", month, revenue=100 + n)
                for n, month in enumerate(months("2024-08", "2025-09"))
            ),
            submission("STEADY", "2025-11", revenue=0, headcount=0),
            submission("STEADY", "2025-12"),
            submission("STATUS", "2026-01", currency="EUR"),
            submission("STATUS", "2026-02", currency="EUR"),
            submission("STATUS", "2026-03", lag=-5, currency="EUR"),
            submission("STATUS", "2026-04", currency=None),
            *(
                submission("RESENT", "2025-01", lag, revenue=value)
                for lag, value in ((7, 100), (40, 90))
            ),
            *(
                submission("RESENT", "2025-02", lag, revenue=value)
                for lag, value in ((7, 100), (40, 90), (70, 100))
            ),
            *(
                submission("RESENT", "2025-03", lag, revenue=value)
                for lag, value in ((7, 100), (40, 90))
            ),
            *(
                submission("RESENT", "2025-04", revenue=value)
                for value in (None, 80, 95)
            ),
            submission("RESENT", "2025-05"),
            submission(
                "RESENT",
                "2025-05",
                40,
                gross_churn_pct=1.5,
                period_end_date=date(2025, 5, 2),
            ),
            *(
                submission("HEADS", month, headcount=value)
                for month, value in headcounts
            ),
            *(
                submission("CHURNS", month, gross_churn_pct=value)
                for month, value in churn_rates
            ),
            submission("LIMITS", "2025-01", gross_churn_pct=0.01),
            *(
                submission("BIGGER", month, arr=value)
                for month, value in ((june, 3000), (july, 3300))
            ),
            submission("JOINER", july, arr=1100, gross_churn_pct=5.0, headcount=None),
            submission("LEAVER", june, arr=5000),
            submission("LEAVER", july, currency="XXX"),
            submission("LEAVER", august, currency="XXX"),
        ],
    )
    return materialize(models.company_kpi_monthly, "fact")


@pytest.fixture(scope="module")
def fact(fact_table):
    return {
        (row.company_id, f"{row.period_month:%Y-%m}"): row
        for row in fact_table.collect()
    }


@pytest.fixture(scope="module")
def funds(fact_table):
    rows = build_portfolio_rollup(fact_table).where("node_type = 'fund'").collect()
    return {(row.node_name, f"{row.period_month:%Y-%m}"): row for row in rows}


@pytest.mark.parametrize(
    ("month", "status", "revenue_gbp", "churn", "headcount", "flags"),
    [
        ("2026-01", "reported", 80.0, 1.0, 10, []),
        ("2026-02", "reported_not_convertible", None, 1.0, 10, ["fx_rate_missing"]),
        (
            "2026-03",
            "reported_under_query",
            None,
            None,
            10,
            ["period_under_query", "fx_rate_missing"],
        ),
        ("2026-04", "reported", 100.0, 1.0, 10, ["currency_inferred"]),
        ("2026-07", "missing", None, None, None, []),
        ("2026-08", "not_yet_reported", None, None, None, []),
    ],
)
def test_reporting_status_determines_populated_metrics(
    fact, month, status, revenue_gbp, churn, headcount, flags
):
    row = fact["status", month]
    actual = (
        row.reporting_status,
        row.revenue_gbp,
        row.gross_churn_pct,
        row.headcount,
        row.dq_flags,
    )
    assert actual == (status, revenue_gbp, churn, headcount, flags)


def test_month_is_marked_missing_from_day_after_due_date(models_of):
    models = models_of(
        DEFAULT_CONFIG.as_of(date(2026, 9, 11)), companies=[company("SILENT")]
    )
    assert_same_rows(
        models.company_kpi_monthly.select("reporting_status"), [("missing",)] * 24
    )


def test_calendar_is_limited_to_holding_period(fact):
    statuses = {
        month: row.reporting_status
        for (company_id, month), row in fact.items()
        if company_id == "exited"
    }
    assert statuses == {
        "2025-01": "missing",
        "2025-02": "missing",
        "2025-03": "not_expected",
    }
    assert "bygone" not in {company_id for company_id, _ in fact}
    assert ("steady", "2024-08") not in fact


def test_ltm_revenue_requires_all_twelve_months(fact):
    rows = [fact["steady", month] for month in ("2025-07", "2025-08", "2025-10")]
    actual = [(row.revenue_ltm_months_available, row.revenue_ltm_gbp) for row in rows]
    assert actual == [(11, None), (12, sum(range(101, 113))), (11, None)]


def test_growth_handles_missing_months_and_zero_denominators(fact):
    september = fact["steady", "2025-09"]
    assert (september.revenue_growth_mom_pct, september.revenue_growth_yoy_pct) == (
        113 / 112 - 1,
        113 / 101 - 1,
    )
    assert fact["steady", "2025-11"].revenue_gbp_prior_month is None
    assert fact["steady", "2025-11"].revenue_per_head_gbp is None
    assert fact["steady", "2025-12"].revenue_growth_mom_pct is None


@pytest.mark.parametrize(
    ("month", "latest", "first", "change", "is_restated"),
    [
        pytest.param("2025-01", 90, 100, -10, True, id="restated"),
        pytest.param("2025-02", 100, 100, 0, False, id="restored"),
        pytest.param("2025-03", 77, 77, 0, False, id="hidden by a correction"),
        pytest.param(
            "2025-04",
            95,
            None,
            None,
            True,
            id="same day, greater is newer and null oldest",
        ),
        pytest.param("2025-06", None, None, None, False, id="never sent"),
    ],
)
def test_restatements_compare_latest_version_with_first(
    fact, month, latest, first, change, is_restated
):
    row = fact["resent", month]
    actual = (
        row.revenue_local,
        row.original_revenue_local,
        row.revenue_restatement_delta_local,
        row.is_restated,
    )
    assert actual == (latest, first, change, is_restated)


def test_churn_restatement_delta_is_computed_when_churn_is_masked(fact):
    row = fact["resent", "2025-05"]
    assert (row.gross_churn_pct, row.gross_churn_restatement_delta_pp) == (None, 0.5)


def test_headcount_outlier_threshold_is_exclusive(fact):
    # The trailing medians are null, 10, 20, 30 and 30.
    flags = [
        fact["heads", month].is_headcount_outlier
        for month in months("2025-01", "2025-05")
    ]
    assert flags == [False, False, True, False, True]


def test_zero_churn_is_not_outlier_but_nonzero_churn_after_zero_is(fact):
    flags = [
        fact["churns", month].is_churn_value_outlier
        for month in months("2025-01", "2025-04")
    ]
    assert flags == [False, True, False, False]


def test_churn_range_check_applies_without_history(fact):
    assert fact["limits", "2025-01"].dq_flags == ["churn_value_outlier"]


def test_fund_metrics_are_weighted_and_like_for_like(funds):
    july = funds["Pair", "2026-07"]
    assert (
        july.companies_expected,
        july.companies_reported,
        july.arr_gbp,
        july.headcount,
    ) == (3, 2, 4400, 10)
    assert july.gross_churn_pct_arr_weighted == pytest.approx(2.0)
    assert july.revenue_per_head_gbp == 20
    assert july.arr_growth_mom_lfl_pct == pytest.approx(0.1)


def test_totals_are_null_when_no_company_has_reported_status(funds):
    august = funds["Pair", "2026-08"]
    assert (august.companies_reported, august.arr_gbp, august.headcount) == (
        0,
        None,
        None,
    )


def test_totals_include_outliers(funds):
    march = funds["HEADS", "2025-03"]
    assert (march.headcount, march.companies_headcount_flagged) == (61, 1)


def test_null_fund_name_defaults_to_portfolio(funds):
    assert funds["Portfolio", "2025-02"].companies_expected == 1
    assert funds["Portfolio", "2025-03"].companies_expected == 0


def test_output_is_independent_of_row_order_and_exact_duplicates(spark, messy_folder):
    models = Models.from_folder(spark, messy_folder, DEFAULT_CONFIG)
    raw_df = models.inputs.kpi_monthly
    shuffled_models = Models(
        models.inputs.replace(kpi_monthly=raw_df.union(raw_df).repartition(5)),
        DEFAULT_CONFIG,
    )
    assert_same_rows(shuffled_models.company_kpi_monthly, models.company_kpi_monthly)


def test_schema_mismatch_raises_error(spark):
    with pytest.raises(SchemaError, match="headcount"):
        require_schema(
            literal_table(spark, {**ROLLUP_SCHEMA, "headcount": "int"}), ROLLUP_SCHEMA
        )


def test_config_is_validated_and_round_trips_through_json():
    with pytest.raises(ValueError, match="first day"):
        ReportingConfig(date(2026, 9, 10), history_start=date(2024, 9, 15))
    config = ReportingConfig(date(2024, 3, 31), outlier_multiple=2.5)
    assert ReportingConfig.from_json(config.to_json()) == config
    assert (config.last_month, config.reporting_day(-1)) == (
        first_day("2024-02"),
        date(2024, 2, 29),
    )
    assert config.reporting_day(-3) == date(2023, 12, 31)
