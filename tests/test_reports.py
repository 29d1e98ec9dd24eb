"""Tests for reports, audits and profiles using hand-calculated results and consistency invariants."""

from __future__ import annotations

from datetime import date

import pytest
from monthwise.profiling import queries as profiles
from monthwise.quality import queries as quality
from monthwise.reports import queries as reports
from tests.builders import alias, company, months, rate, submission, write_tables
from tests.compare import assert_same_rows, rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given input tables and runs a predefined query on them."""
    return lambda query, **tables: query(spark, write_tables(tmp_path, **tables))


def test_chase_list_groups_consecutive_unreported_months(run):
    outstanding = run(
        reports.chase_list,
        companies=[company("ALPHAA", investment_date=date(2026, 3, 5))],
        kpi_monthly=[
            submission("ALPHAA", "2026-05", arr=900),
            submission("ALPHAA", "2026-06", currency="XXX"),
        ],
    )
    assert_same_rows(
        outstanding.drop("company_id", "fund"),
        [
            (date(2026, 3, 1), date(2026, 4, 1), 2, 0, 153, None, False),
            (date(2026, 7, 1), date(2026, 8, 1), 1, 1, 31, 900.0, True),
        ],
    )


def test_deadlines_skip_holidays_and_weekends(run):
    # 1 January 2026 is a Thursday and 3 January a Saturday, so the 12th working day is Monday the 19th.
    deadlines = run(
        reports.working_day_deadlines,
        companies=[company("PROMPT"), company("SUNDAY")],
        finance_holidays=[{"holiday_date": date(2026, 1, day)} for day in (1, 1, 3)],
        kpi_monthly=[
            submission("PROMPT", "2025-12", lag=19),
            submission("SUNDAY", "2025-12", lag=25),
        ],
    )
    assert_same_rows(
        deadlines.where("period_month = '2025-12-01'").select(
            "submission_due_date", "timeliness", "working_days_late"
        ),
        [(date(2026, 1, 19), "on_time", None), (date(2026, 1, 19), "late", 4)],
    )


def test_inverted_rate_causes_two_violations_unless_overridden(run):
    rates = [
        rate("2025-02", "USD", 0.8),
        rate("2025-03", "USD", 1.25),
        rate("2025-05", "USD", 0.8),
    ]
    assert_same_rows(
        run(quality.check_rate_moves, fx_rates_monthly=rates).select("pct_change"),
        [(0.5625,), (-0.36,)],
    )
    violations = run(
        quality.check_rate_moves,
        fx_rates_monthly=rates,
        fx_rate_overrides=[rate("2025-03", "USD", 0.8)],
    )
    assert violations.isEmpty()


def test_submission_funnel_reconciles_row_counts(spark, messy_folder):
    funnel = quality.submission_funnel(spark, messy_folder).collect()
    assert (
        sum(row.received for row in funnel)
        == spark.read.parquet(f"{messy_folder}/kpi_monthly.parquet").count()
    )
    for row in funnel:
        outcome_total = (
            row.unresolved
            + row.superseded
            + row.unknown_company
            + row.outside_calendar
            + row.in_fact
        )
        assert row.received - row.exact_repeats + row.multiplied == outcome_total


@pytest.mark.parametrize(
    ("profile", "order"),
    [
        (profiles.profile_duplicates, ["period_month", "company_code"]),
        (profiles.profile_unconvertible, ["period_month", "company_code"]),
        (
            profiles.profile_restatements,
            ["company_code", "period_month", "source_extract_date"],
        ),
        (profiles.profile_submission_lag, ["company_code", "period_month"]),
        (profiles.profile_rate_jumps, ["from_ccy", "month"]),
    ],
)
def test_profile_results_are_sorted_with_nulls_last(
    spark, messy_folder, profile, order
):
    keys = [
        [(row[name] is None, row[name]) for name in order]
        for row in profile(spark, messy_folder).collect()
    ]
    assert len(keys) > 1
    assert keys == sorted(keys)
