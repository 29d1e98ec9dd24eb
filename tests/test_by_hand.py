"""Tests for profiles, checks and reports on a small portfolio, with hand-calculated expected rows."""

from __future__ import annotations
from datetime import date

import pytest
from pyspark.sql import functions as F

from monthwise.cli import QUERIES
from monthwise.config import DEFAULT_CONFIG
from monthwise.profiling.extract import run_profiles
from monthwise.sources.inputs import Inputs
from tests.builders import (
    company,
    delivery,
    months,
    rate,
    review,
    submission,
    write_tables,
)
from tests.compare import assert_same_rows, rows_of

MAY, JUNE, JULY, AUGUST = (date(2026, month, 1) for month in (5, 6, 7, 8))
INVESTMENT_DATE = date(2026, 6, 15)

COMPANIES = [
    company("ALPHAA", investment_date=INVESTMENT_DATE),
    company(
        "BRAVOS",
        investment_date=INVESTMENT_DATE,
        reporting_currency="EUR",
        fund="Fund II",
        sector=None,
    ),
]
FIRST = submission("ALPHAA", "2026-06")
RESTATED = submission("ALPHAA", "2026-06", lag=40, revenue=125, arr=1500)
PORTFOLIO = {
    "companies": COMPANIES,
    "kpi_monthly": [
        FIRST,
        FIRST,
        RESTATED,
        submission(
            "ALPHAA",
            "2026-07",
            revenue=150,
            arr=1800,
            headcount=16,
            period_end_date=AUGUST,
        ),
        submission("BRAVOS", "2026-05", currency="USD", gross_churn_pct=0.01),
        submission(
            "BRAVOS", "2026-07", currency="EUR", gross_churn_pct=0.02, revenue=200
        ),
        submission(
            "BRAVOS", "2026-07", currency="EUR", gross_churn_pct=0.04, revenue=300
        ),
        submission("NOBODY", "2026-07"),
    ],
    "kpi_overrides": [review("bravos", "2026-07", "arr", 2400.0)],
    "fx_rates_monthly": [
        rate("2026-06", "EUR", 0.8),
        rate("2026-07", "EUR", 1.0),
        rate("2026-07", "USD", 0.7),
    ],
    "fx_rate_overrides": [
        *(
            rate("2026-07", code, value)
            for code, value in [("EUR", 0.5), ("eur", 0.5), ("EUR", 0.4), ("SEK", 0.1)]
        ),
        *(rate("2026-07", "USD", value) for value in (None, 0.6)),
        rate("2026-06", "EUR", 0.8),
    ],
    "extract_files": [
        delivery(
            "old", "kpi_monthly", [FIRST, submission("BRAVOS", "2026-06")], "2026-07-10"
        ),
        delivery("new", "kpi_monthly", [FIRST, RESTATED]),
        delivery(
            "old master",
            "companies",
            [COMPANIES[0], {**COMPANIES[1], "fund": "Fund I"}],
            "2026-07-10",
        ),
        delivery("master", "companies", COMPANIES),
        delivery(
            "rates",
            "fx_rates_monthly",
            [rate("2026-06", "EUR", 0.8), rate("2026-07", "EUR", "n/a")],
        ),
    ],
}

# Expected rows for each profiling query.
EXPECTED_PROFILES = {
    "profile_orphan_codes": [tuple(submission("NOBODY", "2026-07").values())],
    "profile_duplicates": [(*FIRST.values(), 2)],
    "profile_restatements": [
        ("ALPHAA", "2026-06", date(2026, 7, 7), 100, None, None, 1200, None, None),
        ("ALPHAA", "2026-06", date(2026, 8, 9), 125, 25, 0.25, 1500, 300, 0.25),
        ("BRAVOS", "2026-07", date(2026, 8, 7), 200, None, None, 1200, None, None),
        ("BRAVOS", "2026-07", date(2026, 8, 7), 300, 100, 0.5, 1200, 0, 0.0),
    ],
    "profile_churn_units": [("BRAVOS", 0.01, 0.02, 0.04, 3)],
    "profile_revenue_arr_ratio": [
        ("BRAVOS", 1.0, 2.0, 3.0),
        ("ALPHAA", 1.0, 1.0, 1.0),
        ("NOBODY", 1.0, 1.0, 1.0),
    ],
    "profile_headcount_jumps": [("ALPHAA", "2026-07", 16, 10, 0.6, 0.2)],
    "profile_missing_months": [
        ("ALPHAA", "Active", None, "2026-08"),
        ("BRAVOS", "Active", None, "2026-06"),
        ("BRAVOS", "Active", None, "2026-08"),
    ],
    "profile_currency": [
        ("BRAVOS", "2026-05", "USD", "EUR", "differs from reporting_currency")
    ],
    "profile_rate_jumps": [("2026-07", "EUR", 1.0, 0.8, 0.25)],
    "profile_rate_gaps": [("2026-06", "USD")],
    "profile_unconvertible": [("BRAVOS", "2026-05", "USD")],
    "profile_period_end": [("ALPHAA", "2026-07", AUGUST, date(2026, 7, 31))],
    "profile_submission_lag": [("ALPHAA", "2026-06", date(2026, 8, 9), 40)],
    "profile_out_of_lifecycle": [("BRAVOS", "2026-05", INVESTMENT_DATE, None)],
}
PORTFOLIO_MONTH_FILTER = "node_type = 'portfolio' AND period_month ="


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **PORTFOLIO)


def test_run_profiles_scans_submissions_once(spark, folder, warehouse):
    inputs = Inputs.from_folder(spark, folder)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = inputs.kpi_monthly.mapInArrow(
        count_rows, inputs.kpi_monthly.schema
    )
    counts = run_profiles(
        inputs.replace(kpi_monthly=instrumented_df), DEFAULT_CONFIG, warehouse
    )
    assert_same_rows(
        counts, [(name, len(rows)) for name, rows in EXPECTED_PROFILES.items()]
    )
    for name, rows in EXPECTED_PROFILES.items():
        assert_same_rows(warehouse.read(name), rows)
    assert rows_read.value == len(PORTFOLIO["kpi_monthly"])


def test_trailing_median_uses_only_previous_twelve_months(models_of):
    submissions = [
        submission("ALPHAA", month, headcount=n)
        for n, month in enumerate(months("2025-01", "2026-02"), start=1)
    ]
    last_months_df = models_of(
        companies=COMPANIES, kpi_monthly=submissions
    ).monthly_latest.where(F.col("headcount") >= 13)
    assert_same_rows(
        last_months_df.select("headcount", "headcount_trailing_median"),
        [(13, 6.5), (14, 7.5)],
    )


def test_working_days_late_handles_far_future_date(spark, tmp_path):
    submissions = [
        submission("ALPHAA", "2026-07", source_extract_date=date(9999, 12, 31))
    ]
    holidays = [
        {"holiday_date": day}
        for day in (date(2026, 8, 3), date(2026, 12, 25), date(2026, 12, 26))
    ] * 2
    folder = write_tables(
        tmp_path,
        companies=COMPANIES,
        kpi_monthly=submissions,
        finance_holidays=holidays,
    )
    late_df = QUERIES["working_day_deadlines"](spark, folder).where(
        "timeliness = 'late'"
    )
    # Due on a Wednesday, so count two weekdays to Friday, then whole weeks. Christmas is the only holiday to subtract.
    weekdays = 2 + (date(9999, 12, 31) - date(2026, 8, 21)).days // 7 * 5
    assert_same_rows(
        late_df.select("submission_due_date", "working_days_late"),
        [(date(2026, 8, 19), weekdays - 1)],
    )
