"""Tests that refreshed marts match a full rebuild regardless of input arrival order."""

from __future__ import annotations

from datetime import date

import pytest
from monthwise.plans.snapshots import FACT_SNAPSHOTS, store_snapshots
from tests.builders import alias, company, months, rate, submission
from tests.compare import assert_same_rows
from tests.usage import usage_of


def steady_portfolio() -> dict[str, list[dict]]:
    codes = [f"CO{number:04d}" for number in range(200)]
    submissions = [
        submission(code, month)
        for code in codes
        for month in months("2024-09", "2026-08")
    ]
    return {"companies": list(map(company, codes)), "kpi_monthly": submissions}


def test_snapshots_reuse_aggregates_for_shared_history(spark, models_of, warehouse):
    tables = steady_portfolio()
    snapshot_dates = [date(2026, month, 10) for month in (7, 8, 9)]
    models = models_of(**tables).staged_once()
    with usage_of(spark) as usage:
        store_snapshots(models, snapshot_dates, warehouse)
    assert usage.shuffled_rows < 4.5 * len(tables["kpi_monthly"])
    assert_same_rows(
        warehouse.current().read(FACT_SNAPSHOTS, snapshot_dates[-1:]),
        models.company_kpi_monthly,
    )
