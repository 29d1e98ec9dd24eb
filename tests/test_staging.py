"""Tests for cleansing companies, FX rates and submissions in the staging layer."""

from __future__ import annotations

from datetime import date

import pytest

from monthwise.operators.staging import apply_period_overrides
from tests.builders import alias, company, first_day, rate, review, submission
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def staged(models_of):
    """Return a function that selects columns from a month's staged rows. Each month covers one scenario."""
    models = models_of(
        companies=[
            company("ALPHAA"),
            company("BRAVOS"),
            company("SHARED"),
            company("TWIN", company_code=" shared"),
        ],
        company_code_aliases=[
            alias("FORMER", "alphaa", "2025-03", "2025-04"),
            alias("BRAVOS", "alphaa", "2025-06", "2025-06"),
            alias("SHARED", "alphaa", "2025-07"),
            alias("lower", "alphaa"),
        ],
        currency_aliases=[{"raw_currency": "US$", "currency": "USD"}],
        kpi_overrides=[
            review("alphaa", "2025-10", "revenue", 50.0),
            review("alphaa", "2025-10", "revenue", 200.5),
            review("alphaa", "2025-10", "headcount", 11.5),
            review("alphaa", "2025-10", "arr", None),
            review("alphaa", "2025-10", "GROSS_CHURN_PCT", 9.0),
        ],
        kpi_monthly=[
            *[submission("ALPHAA", "2025-01")] * 2,
            submission("\N{NO-BREAK SPACE}alphaa ", "2025-01"),
            *(
                submission("former", month)
                for month in ("2025-02", "2025-03", "2025-04", "2025-05")
            ),
            submission("BRAVOS", "2025-06"),
            submission("SHARED", "2025-07"),
            *(submission(code, "2025-08") for code in ("lower", "\tALPHAA", "", None)),
            *(
                submission("ALPHAA", "2025-09", currency=currency)
                for currency in (" us$", " ", "eur")
            ),
            *(
                submission("ALPHAA", "2025-10", lag, revenue=lag, arr=2**62 + 1)
                for lag in (7, 40)
            ),
            submission("ALPHAA", "2024-02", period_end_date=date(2024, 3, 1)),
            submission("ALPHAA", "2024-03", period_end_date=date(2024, 3, 30)),
            submission("ALPHAA", "2024-04", period_end_date=None),
            submission("ALPHAA", "2024-05", lag=-1, period_end_date=None),
            submission("ALPHAA", "2024-06", lag=-1, period_end_date=date(2024, 7, 1)),
        ],
    )
    rows = models.staged_submissions.collect()
    return lambda month, *cols: [
        [row[col] for col in cols]
        for row in rows
        if row.period_month == first_day(month)
    ]


def test_deduplication_runs_before_normalisation(staged):
    assert_same_rows(
        staged("2025-01", "company_id", "dq_flags"),
        [("alphaa", []), ("alphaa", ["code_normalised"])],
    )


def test_alias_applies_only_within_inclusive_validity_range(staged):
    actual = [
        staged(month, "company_id", "dq_flags")[0]
        for month in ("2025-02", "2025-03", "2025-04", "2025-05")
    ]
    assert actual == [
        [None, []],
        ["alphaa", ["code_aliased"]],
        ["alphaa", ["code_aliased"]],
        [None, []],
    ]


def test_alias_takes_precedence_over_company_master(staged):
    assert staged("2025-06", "company_id") == [["alphaa"]]


def test_duplicate_company_code_fans_out_rows_even_when_aliased(staged):
    assert staged("2025-07", "company_id") == [["alphaa"], ["alphaa"]]


def test_rows_with_unresolved_codes_are_retained(staged):
    expected = [("LOWER", None), ("\tALPHAA", None), ("", None), (None, None)]
    assert_same_rows(staged("2025-08", "company_code", "company_id"), expected)


def test_currencies_are_normalised_then_mapped(staged):
    expected = [(" us$", "USD", True), (" ", None, False), ("eur", "EUR", False)]
    assert_same_rows(
        staged("2025-09", "raw_currency", "currency", "is_currency_mapped"), expected
    )


def test_max_override_applies_to_all_versions_and_rounds_half_to_even(staged):
    actual = staged(
        "2025-10",
        "raw_revenue",
        "revenue",
        "headcount",
        "arr",
        "gross_churn_pct",
        "dq_flags",
    )
    flags = ["revenue_corrected", "headcount_corrected"]
    assert_same_rows(actual, [(lag, 200, 12, 2**62 + 1, 1.0, flags) for lag in (7, 40)])


@pytest.mark.parametrize(
    ("month", "derived", "under_query"),
    [
        pytest.param("2024-02", True, False, id="one day late in a leap year"),
        pytest.param("2024-03", False, True, id="one day early"),
        pytest.param("2024-04", None, None, id="no end date"),
        pytest.param("2024-05", None, True, id="no end date and sent before month end"),
        pytest.param(
            "2024-06", True, True, id="one day late and sent before month end"
        ),
    ],
)
def test_period_flags(staged, month, derived, under_query):
    assert staged(month, "is_period_end_derived", "is_period_under_query") == [
        [derived, under_query]
    ]


def test_rate_overrides_update_but_never_insert(models_of):
    rates = models_of(
        fx_rates_monthly=[rate("2025-01", "usd ", 1.25), rate("2025-02", "USD", 0.8)],
        fx_rate_overrides=[
            rate("2025-01", " Usd", 0.8, reason="inverted"),
            rate("2025-02", "USD", None, reason="asked"),
            rate("2025-03", "USD", 0.7),
        ],
    ).staged_fx_rates
    assert_same_rows(
        rates.select(
            "from_ccy", "rate", "source_rate", "is_overridden", "override_reason"
        ),
        [("USD", 0.8, 1.25, True, "inverted"), ("USD", 0.8, 0.8, False, "asked")],
    )


def test_period_overrides_apply_latest_confirmed_month_to_flagged_rows_only(models_of):
    flagged = submission("ALPHAA", "2025-05", lag=-20)
    valid = submission("ALPHAA", "2025-06")
    models = models_of(
        companies=[company("ALPHAA")],
        kpi_monthly=[flagged, valid],
        period_overrides=[
            {**row, "company_id": "alphaa", "confirmed_month": month}
            for row, month in (
                (flagged, "2025-03"),
                (flagged, "2025-04"),
                (valid, "2025-01"),
            )
        ],
    )
    actual = apply_period_overrides(
        models.staged_submissions, models.inputs.period_overrides
    )
    assert_same_rows(
        actual.select(
            "submitted_month", "period_end_date", "is_period_confirmed", "dq_flags"
        ),
        [
            (date(2025, 5, 1), date(2025, 4, 30), True, []),
            (date(2025, 6, 1), date(2025, 6, 30), False, []),
        ],
    )


def test_staged_model_can_be_queried_as_sql_view(spark, models_of):
    models_of(companies=[company("ALPHAA", company_code=" älpha ")]).view(
        "staged_companies"
    )
    actual = spark.sql("SELECT company_code, investment_month FROM staged_companies")
    assert_same_rows(actual, [("ÄLPHA", date(2020, 1, 1))])
