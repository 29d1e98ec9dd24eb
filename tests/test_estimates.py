"""Tests that approximate profiles match exact results within their stated error bounds."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from monthwise.profiling.queries import approx_column_profile, approx_metric_percentiles
from tests.builders import submission, write_tables
from tests.compare import run_sql


@pytest.fixture(params=["sample", "messy"])
def folder(request, data_root, messy_folder) -> str:
    return messy_folder if request.param == "messy" else str(data_root / "sf0.01")


def test_distinct_counts_are_within_three_percent(spark, folder):
    columns, rows = run_sql("SELECT * FROM kpi_monthly", folder)
    grouped_values = defaultdict(list)
    for row in rows:
        record = dict(zip(columns, row, strict=True))
        for group in (record.pop("period_month"), "All"):
            for name, value in record.items():
                grouped_values[group, name].append(value)

    profile = approx_column_profile(spark, folder).collect()
    assert sorted((row.period_month, row.column_name) for row in profile) == sorted(
        grouped_values
    )
    for row in profile:
        values = grouped_values[row.period_month, row.column_name]
        assert (row.row_count, row.null_count) == (len(values), values.count(None))
        assert row.distinct_estimate == pytest.approx(
            len(set(values) - {None}), rel=0.03
        )


def test_null_columns_and_empty_tables_have_no_distinct_values(spark, tmp_path):
    assert approx_column_profile(spark, write_tables(tmp_path / "empty")).isEmpty()
    folder = write_tables(
        tmp_path / "one", kpi_monthly=[submission("", "2025-01", currency=None)]
    )
    estimates = {
        row.column_name: row.distinct_estimate
        for row in approx_column_profile(spark, folder).collect()
    }
    assert (estimates["currency"], estimates["company_code"]) == (0, 1)
