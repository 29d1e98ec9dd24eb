"""Business parameters for a reporting run."""

from __future__ import annotations

import json
from calendar import monthrange
from dataclasses import asdict, dataclass, replace
from datetime import date, timedelta
from itertools import count, islice

BASE_CURRENCY = "GBP"


@dataclass(frozen=True)
class ReportingConfig:
    """Parameters that, with the input tables, fully determine a run's output. No job reads the system clock.

    Attributes:
        as_of_date: Reporting date. Sets the end of the calendar and whether a submission is pending or missing.
        history_start: First day of the first reporting month.
        submission_due_days: Days after month end until a submission is due.
        churn_pct_min: Minimum plausible non-zero churn, in percentage points.
        churn_pct_max: Maximum plausible churn, in percentage points.
        outlier_multiple: Maximum factor by which a value may be above or below its trailing median.
        accepted_currencies: Currencies allowed in a cleansed submission.
        code_length: Number of uppercase letters in a well-formed company code.
        rate_move_limit: Maximum plausible change in an exchange rate, as a fraction.
        reconcile_tolerance: Maximum difference in GBP allowed when reconciling totals.
        usual_lag_days: First and last day after month end on which submissions normally arrive.
        due_in_working_days: Whether to skip weekends and `holidays` when calculating the due date.
        holidays: Days on which the finance team is closed.
    """

    as_of_date: date
    history_start: date = date(2024, 9, 1)
    submission_due_days: int = 10
    churn_pct_min: float = 0.1
    churn_pct_max: float = 10.0
    outlier_multiple: float = 3.0
    accepted_currencies: tuple[str, ...] = ("GBP", "EUR", "USD", "SEK")
    code_length: int = 6
    rate_move_limit: float = 0.10
    reconcile_tolerance: float = 0.01
    usual_lag_days: tuple[int, int] = (6, 10)
    due_in_working_days: bool = False
    holidays: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        if self.history_start.day != 1:
            raise ValueError(
                f"history_start must be the first day of a month, not {self.history_start}"
            )
        if self.submission_due_days < 0:
            raise ValueError("submission_due_days must not be negative")
        if self.churn_pct_min > self.churn_pct_max:
            raise ValueError("churn_pct_min must not exceed churn_pct_max")
        if self.outlier_multiple < 1:
            raise ValueError("outlier_multiple must be at least 1")

    @property
    def last_month(self) -> date:
        """First day of the last complete month. The as-of month is never complete, even on its last day."""
        return self.reporting_day(-1).replace(day=1)

    @property
    def months(self) -> list[date]:
        """First day of each reporting month."""
        first, last = (
            day.year * 12 + day.month - 1
            for day in (self.history_start, self.last_month)
        )
        return [
            date(month_index // 12, month_index % 12 + 1, 1)
            for month_index in range(first, last + 1)
        ]

    def due_date(self, month: date) -> date:
        """Return the last day on which a submission for `month` is on time."""
        month_end = month.replace(day=monthrange(month.year, month.month)[1])
        days = (month_end + timedelta(offset) for offset in count(1))
        if self.due_in_working_days:
            days = (
                day for day in days if day.weekday() < 5 and day not in self.holidays
            )
        return max(islice(days, self.submission_due_days), default=month_end)

    def reporting_day(self, month_offset: int) -> date:
        """Return the as-of date shifted by `month_offset` months, clamped to the end of the target month."""
        year_offset, month = divmod(self.as_of_date.month - 1 + month_offset, 12)
        year = self.as_of_date.year + year_offset
        return date(
            year, month + 1, min(self.as_of_date.day, monthrange(year, month + 1)[1])
        )

    def as_of(self, day: date) -> ReportingConfig:
        """Return a copy of this config with `day` as the as-of date."""
        return replace(self, as_of_date=day)

    def to_json(self) -> dict:
        """Serialise the config to a JSON-compatible dict, for storage alongside the build output."""
        return json.loads(json.dumps(asdict(self), default=str))

    @classmethod
    def from_json(cls, data: dict) -> ReportingConfig:
        """Deserialise a config from the output of `to_json`."""
        date_fields = {
            name: date.fromisoformat(data[name])
            for name in ("as_of_date", "history_start")
        }
        tuple_fields = {
            name: tuple(data[name])
            for name in ("accepted_currencies", "usual_lag_days")
        }
        holidays = tuple(map(date.fromisoformat, data.get("holidays", ())))
        return cls(**{**data, **date_fields, **tuple_fields, "holidays": holidays})


# Default as-of date for the predefined queries.
DEFAULT_CONFIG = ReportingConfig(as_of_date=date(2026, 9, 10))
WORKING_DAY_CONFIG = replace(
    DEFAULT_CONFIG, submission_due_days=12, due_in_working_days=True
)
