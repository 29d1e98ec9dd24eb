"""Tests for input validation, the reviewed build and the strict release."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthwise.config import DEFAULT_CONFIG, WORKING_DAY_CONFIG
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import load_files
from monthwise.plans.strict import RELEASE_REPORT, strict_suite, run_strict_release
from monthwise.quality.checks import ERROR, run_checks
from tests.builders import (
    SimulatedCrash,
    company,
    crash_with_task_count,
    delivery,
    rate,
    review,
    submission,
)
from tests.compare import assert_same_rows

FACT = "company_kpi_monthly"
ROLLUP = "portfolio_kpi_monthly"
JULY_FILTER = "period_month = '2026-07-01'"

# July has one confirmed headcount outlier, one unconfirmed outlier and one submission mislabelled as August.
REVIEWED_INPUTS = {
    "companies": [company(code) for code in ("GROWNS", "DOUBTS", "MISKEY")],
    "kpi_monthly": [
        *(submission(code, "2026-06") for code in ("GROWNS", "DOUBTS")),
        submission("GROWNS", "2026-07", headcount=90),
        submission(
            "DOUBTS", "2026-07", headcount=500, revenue=400, gross_churn_pct=16.0
        ),
        submission("MISKEY", "2026-08", source_extract_date=date(2026, 8, 7)),
    ],
    "kpi_value_confirmations": [review("growns", "2026-07", "headcount", 90.0)],
    "period_overrides": [
        {
            "company_id": "miskey",
            "period_month": "2026-08",
            "source_extract_date": date(2026, 8, 7),
            "confirmed_month": "2026-07",
        }
    ],
    "finance_holidays": [
        {"holiday_date": date(2026, 8, 3)},
        {"holiday_date": date(2026, 8, 8)},
    ],
}


def test_each_strict_check_can_block_release(spark, models_of, warehouse):
    extracts = {
        "companies": REVIEWED_INPUTS["companies"],
        "kpi_monthly": REVIEWED_INPUTS["kpi_monthly"],
    }
    extracts["fx_rates_monthly"] = [rate("2026-07", "EUR", 0.8)]
    inputs = models_of(
        **REVIEWED_INPUTS,
        extract_files=[delivery(name, name, rows) for name, rows in extracts.items()],
    ).inputs
    landing = LandingFolder(spark)
    due = date(2026, 10, 12)
    overdue = date(2026, 10, 13)
    landing.deliver(inputs.extract_files)
    valid = run_strict_release(
        landing, inputs, WORKING_DAY_CONFIG, "hold_out", due, warehouse
    )
    published = warehouse.current().folders(FACT)
    assert not run_strict_release(
        landing, inputs, WORKING_DAY_CONFIG, "hold_out", overdue, warehouse
    ).is_publishable
    assert warehouse.current().folders(FACT) == published

    alert = f"release of {overdue} blocked by extract_stale (3)"
    report = warehouse.read(RELEASE_REPORT).groupBy(
        "run_date", "published", "visible_arr_gbp"
    )
    assert_same_rows(
        report.agg(F.count("*"), F.sum("violations"), F.max("alert")),
        [(due, True, 6000, 9, 0, None), (overdue, False, 6000, 9, 3, alert)],
    )

    # Deliberately corrupt these tables to trigger the other checks.
    landing.deliver(
        models_of(
            extract_files=[delivery("void", "companies", [], "2026-09-17")]
        ).inputs.extract_files
    )
    corruptions = {
        "staged_fx_rates": lambda df: df.withColumn("rate", F.lit(0.0)),
        "staged_companies": lambda df: df.withColumn("status", F.lit("Exited")),
        "company_months": lambda df: df.where("company_id != 'miskey'"),
        ROLLUP: lambda df: df.where(JULY_FILTER).withColumns(
            {"arr_gbp": F.lit(1.0), "gross_churn_pct_arr_weighted": F.lit(99.0)}
        ),
    }
    corrupted = replace(
        valid,
        models=valid.models
        | {name: fn(valid.models[name]) for name, fn in corruptions.items()},
    )
    checks = run_checks(
        corrupted.models,
        strict_suite(corrupted, load_files(landing, warehouse), due),
        warehouse,
    )
    assert {check.check_name: check.violations for check in checks.failures(ERROR)} == {
        "extract_empty": 1,
        "rate_not_positive": 1,
        "exit_status_mismatch": 3,
        "calendar_length": 1,
        "fact_length": 1,
        "companies_sum": 1,
        "churn_bounds": 2,
    }


def test_release_parallelism_scales_with_raw_layer_size(
    spark, monkeypatch, models_of, warehouse
):
    inputs = models_of(
        extract_files=[delivery("july", "kpi_monthly", REVIEWED_INPUTS["kpi_monthly"])]
    ).inputs
    landing = LandingFolder(spark)
    landing.deliver(inputs.extract_files)
    monkeypatch.setattr("monthwise.session.STORED_BYTES_PER_TASK", 16)
    monkeypatch.setattr("monthwise.plans.strict.build_candidate", crash_with_task_count)
    with pytest.raises(SimulatedCrash) as exc_info:
        run_strict_release(
            landing, inputs, DEFAULT_CONFIG, "hold_out", date(2026, 9, 30), warehouse
        )
    assert exc_info.value.args[0] > 100
