"""Tests for the command-line interface."""

from __future__ import annotations

import json

import pytest

from monthwise.cli import main
from tests.builders import (
    company,
    csv_bytes,
    submission,
    write_csv_inputs,
    write_tables,
)
from tests.compare import assert_same_rows

VALID_INPUTS = {
    "companies": [company("ABC")],
    "kpi_monthly": [submission("ABC", "2026-07")],
}
PARAMETERS = [
    "--as-of",
    "2026-09-10",
    "--history-start",
    "2026-07-01",
    "--code-length",
    "3",
]


def test_build_from_csv_publishes_with_given_parameters(tmp_path, warehouse):
    path_args = [
        "--input",
        write_csv_inputs(tmp_path, **VALID_INPUTS),
        "--output",
        warehouse.root.uri,
    ]
    assert main(["build", *path_args, *PARAMETERS, "--submission-due-days", "5"]) == 0
    assert_same_rows(
        warehouse.read("company_kpi_monthly").select("reporting_status"),
        [("reported",), ("missing",)],
    )


def test_blocked_build_exits_nonzero_and_reports_failed_check(
    tmp_path, warehouse, capsys
):
    path_args = [
        "--input",
        write_tables(tmp_path / "inputs", **VALID_INPUTS),
        "--output",
        warehouse.root.uri,
    ]
    assert (
        main(["build", *path_args, *PARAMETERS, "--accepted-currencies", "EUR,USD"])
        == 1
    )
    assert "staged_submissions.currency_accepted" in capsys.readouterr().err
    assert "company_kpi_monthly" not in warehouse.current()


def test_ingest_of_manually_landed_files_fails_only_once_for_rejected_file(
    tmp_path, warehouse, capsys
):
    contents = {
        "good.csv": csv_bytes("companies", VALID_INPUTS["companies"]),
        "bad.csv": b"id,name\n",
    }
    dates = {"extract_date": "2026-09-10", "delivered_at": "2026-09-10T06:00:00"}
    metadata = {"feed_id": 1, "table_name": "companies", **dates}
    for folder in ("files", "manifest"):
        (tmp_path / folder).mkdir()
    for name, content in contents.items():
        (tmp_path / "files" / name).write_bytes(content)
        entry = {"file_name": name, "size_bytes": len(content), **metadata}
        (tmp_path / "manifest" / f"{name}.json").write_text(json.dumps(entry))

    command = ["ingest", "--landing", str(tmp_path), "--output", warehouse.root.uri]
    assert main(command) == 1
    assert "unexpected: [id, name]" in capsys.readouterr().out
    assert main(command) == 0
    assert warehouse.read("raw_companies").count() == 1


def test_build_reviewed_uses_working_days_and_output_can_be_compacted(
    tmp_path, warehouse
):
    path_args = [
        "--input",
        write_tables(tmp_path / "inputs", **VALID_INPUTS),
        "--output",
        warehouse.root.uri,
    ]
    assert (
        main(
            [
                "build-reviewed",
                *path_args,
                *PARAMETERS,
                "--working-days",
                "--policy",
                "hide",
            ]
        )
        == 0
    )
    assert main(["compact", "company_kpi_monthly", "--output", warehouse.root.uri]) == 0
    statuses_df = warehouse.read("company_kpi_monthly").selectExpr(
        "day(submission_due_date)", "reporting_status"
    )
    assert_same_rows(statuses_df, [(14, "reported"), (14, "not_yet_reported")])


def test_query_result_is_published_under_query_name(tmp_path, warehouse):
    path_args = [
        "--input",
        write_tables(tmp_path / "inputs", **VALID_INPUTS),
        "--output",
        warehouse.root.uri,
    ]
    assert main(["query", "company_months", *path_args, *PARAMETERS]) == 0
    assert warehouse.read("company_months").count() == 2


def test_build_requires_explicit_as_of_date():
    with pytest.raises(SystemExit):
        main(["build", "--input", "in", "--output", "out"])
