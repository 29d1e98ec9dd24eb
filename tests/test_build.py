"""Tests for the build, its data quality checks, and snapshots."""

from __future__ import annotations

import json
from datetime import date

import pytest

from monthwise.config import DEFAULT_CONFIG
from monthwise.ingest.landing import LandingFolder
from monthwise.ingest.raw_layer import load_files
from monthwise.plans.from_raw import replay_builds, get_run_outcomes
from monthwise.plans.snapshots import FACT_SNAPSHOTS, ROLLUP_SNAPSHOTS, store_snapshots
from tests.builders import (
    SimulatedCrash,
    company,
    crash_with_task_count,
    delivery,
    rate,
    submission,
)
from tests.compare import assert_same_rows

FACT = "company_kpi_monthly"
ROLLUP = "portfolio_kpi_monthly"
JULY = date(2026, 7, 1)
VALID_INPUTS = {
    "companies": [company("ALPHAA"), company("BRAVOS", fund="Fund II")],
    "fx_rates_monthly": [rate("2026-06", "EUR", 0.8), rate("2026-07", "EUR", 0.85)],
    "kpi_monthly": [
        submission("ALPHAA", "2026-07"),
        submission("bravos", "2026-07", currency="EUR", gross_churn_pct=0.7),
    ],
}


def test_replay_publishes_only_complete_successful_runs(
    spark, tmp_path, models_of, warehouse
):
    june = submission("ALPHAA", "2026-06")
    unmatched = submission("NOBODY", "2026-06")
    inputs = models_of(
        extract_files=[
            delivery("master", "companies", [company("ALPHAA")], "2026-06-10"),
            delivery("may", "kpi_monthly", [unmatched], "2026-06-10"),
            delivery("june", "kpi_monthly", [june], "2026-07-10"),
            delivery(
                "july",
                "kpi_monthly",
                [june, submission("ALPHAA", "2026-07", arr=9), unmatched],
                "2026-08-10",
            ),
        ]
    ).inputs
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    landing.deliver(inputs.extract_files)
    raw = load_files(landing, warehouse)
    for _ in range(2):
        replay_builds(raw, inputs, DEFAULT_CONFIG, warehouse)
    assert_same_rows(
        get_run_outcomes(warehouse),
        [
            (date(2026, 6, 10), 1, 1, False, None, None, None),
            (date(2026, 7, 10), 0, 1, True, date(2026, 7, 10), 22, 1200.0),
            (date(2026, 8, 10), 1, 1, False, date(2026, 7, 10), 22, 1200.0),
        ],
    )


def test_replay_task_count_scales_with_raw_layer_size(
    spark, monkeypatch, models_of, warehouse
):
    inputs = models_of(
        extract_files=[delivery("july", "kpi_monthly", VALID_INPUTS["kpi_monthly"])]
    ).inputs
    landing = LandingFolder(spark)
    landing.deliver(inputs.extract_files)
    monkeypatch.setattr("monthwise.session.STORED_BYTES_PER_TASK", 16)
    monkeypatch.setattr(
        "monthwise.plans.from_raw.build_candidate", crash_with_task_count
    )
    with pytest.raises(SimulatedCrash) as exc_info:
        replay_builds(load_files(landing, warehouse), inputs, DEFAULT_CONFIG, warehouse)
    assert exc_info.value.args[0] > 100


def test_snapshot_ignores_later_submissions_and_can_be_overwritten(
    models_of, warehouse
):
    versions = [
        submission("ALPHAA", "2026-06", lag, arr=arr)
        for lag, arr in ((10, 1200), (11, 900))
    ]
    models = models_of(companies=[company("ALPHAA")], kpi_monthly=versions)
    july = date(2026, 7, 10)
    august = date(2026, 8, 10)
    store_snapshots(models, [july, august], warehouse)
    before = warehouse.current().folders(FACT_SNAPSHOTS)
    store_snapshots(models, [august], warehouse)
    after = warehouse.current().folders(FACT_SNAPSHOTS)
    assert [before[day] == after[day] for day in sorted(after)] == [True, False]
    june_df = warehouse.read(ROLLUP_SNAPSHOTS).where(
        "period_month = '2026-06-01' AND node_type = 'portfolio'"
    )
    assert_same_rows(
        june_df.select("as_of_date", "arr_gbp"), [(july, 1200.0), (august, 900.0)]
    )
