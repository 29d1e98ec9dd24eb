"""Builders for input rows with valid defaults, so tests specify only the relevant fields. All data is synthetic."""

from __future__ import annotations

import csv
import io
from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from monthwise.plans.models import Models
from monthwise.schemas import BUILD_INPUT_SCHEMAS, INPUT_SCHEMAS
from monthwise.sources.warehouse import Release, Warehouse

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def first_day(month: str) -> date:
    return date.fromisoformat(f"{month}-01")


def last_day(month: str) -> date:
    start = first_day(month)
    return start.replace(day=monthrange(start.year, start.month)[1])


def months(first: str, last: str) -> list[str]:
    """Return the month keys from `first` to `last` inclusive."""
    keys = (
        f"{year}-{month:02d}"
        for year in range(int(first[:4]), int(last[:4]) + 1)
        for month in range(1, 13)
    )
    return [key for key in keys if first <= key <= last]


def company(code: str, **changes: object) -> dict:
    """Build a company row whose ID is its lowercased code."""
    return {
        "company_id": code.lower(),
        "company_code": code,
        "company_name": f"{code} Ltd",
        "fund": "Fund I",
        "sector": "Payroll",
        "hq_country": "Wales",
        "reporting_currency": "GBP",
        "investment_date": date(2020, 1, 15),
        "status": "Active",
        **changes,
    }


def submission(code: str | None, month: str, lag: int = 7, **changes: object) -> dict:
    """Build a submission row received `lag` days after month end."""
    return {
        "company_code": code,
        "period_month": month,
        "period_end_date": last_day(month),
        "currency": "GBP",
        "revenue": 100,
        "arr": 1200,
        "gross_churn_pct": 1.0,
        "headcount": 10,
        "source_extract_date": last_day(month) + timedelta(days=lag),
        **changes,
    }


def rate(month: str, currency: str, value: float | None, **changes: object) -> dict:
    return {
        "month": month,
        "from_ccy": currency,
        "to_ccy": "GBP",
        "rate": value,
        **changes,
    }


def alias(
    code: str,
    company_id: str,
    valid_from: str | None = None,
    valid_to: str | None = None,
) -> dict:
    return {
        "raw_code": code,
        "company_id": company_id,
        "valid_from": valid_from,
        "valid_to": valid_to,
    }


def review(company_id: str, month: str, metric: str, value: float | None) -> dict:
    """Build a row for either the corrections or the confirmations table."""
    key = {"company_id": company_id, "period_month": month, "metric": metric}
    return {**key, "corrected_value": value, "confirmed_value": value}


def csv_bytes(table: str, rows: Iterable[dict], **dialect: object) -> bytes:
    """Serialize the rows as CSV with a header. `dialect` is passed to `csv.writer`."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        INPUT_SCHEMAS[table],
        extrasaction="ignore",
        **{"lineterminator": "\n", **dialect},
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode()


def delivery(
    name: str,
    table: str,
    content: bytes | list[dict],
    day: str = "2026-09-10",
    **changes: object,
) -> dict:
    """Build a row for a file from feed 1, delivered at 06:00 on its extract date."""
    return {
        "file_name": name,
        "feed_id": 1,
        "table_name": table,
        "extract_date": date.fromisoformat(day),
        "delivered_at": datetime.combine(date.fromisoformat(day), time(6)),
        "content": content if isinstance(content, bytes) else csv_bytes(table, content),
        **changes,
    }


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in INPUT_SCHEMAS[table].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the folder. Omitted tables are empty."""
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    folder.mkdir(exist_ok=True)
    for table in INPUT_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def write_csv_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the seven build inputs as CSV and return the folder. Omitted tables are header-only."""
    for table in BUILD_INPUT_SCHEMAS:
        (folder / f"{table}.csv").write_bytes(csv_bytes(table, tables.get(table, [])))
    return str(folder)


class SimulatedCrash(Exception):
    """Simulates a failure of the machine running a job."""


class CrashingWarehouse(Warehouse):
    """Shares another warehouse's root and simulates a crash just before, or just `after`, a commit."""

    def __init__(self, warehouse: Warehouse, after: bool = False) -> None:
        super().__init__(warehouse.spark, warehouse.root.uri)
        self._after = after

    def add_release(self, manifest: dict) -> Release:
        if self._after:
            super().add_release(manifest)
        raise SimulatedCrash


def crash_with_task_count(models: Models, _warehouse: Warehouse) -> None:
    """Stub a build by raising `SimulatedCrash` with the planned shuffle partition count for its submissions."""
    shuffled = models.inputs.kpi_monthly.repartition("company_code")
    raise SimulatedCrash(
        shuffled._jdf.queryExecution().sparkPlan().outputPartitioning().numPartitions()
    )
