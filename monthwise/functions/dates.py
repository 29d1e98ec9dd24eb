"""Date helpers. A month key is a `YYYY-MM` string; the models represent a month by the date of its first day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from monthwise.functions.reuse import reused
from monthwise.functions.text import is_full_match

# Sentinels for open-ended validity ranges. They sort before and after every valid month key.
MIN_MONTH_SENTINEL = "0000-00"
MAX_MONTH_SENTINEL = "9999-99"

_REFERENCE_MONDAY = date(2024, 1, 1)


@reused
def month_start(key: str) -> Column:
    """Return the first day of the month for the month key in column `key`."""
    return F.col(key).try_cast("date")


def is_month_key(key: str) -> Column:
    """Check whether column `key` is exactly a valid `YYYY-MM` string. Null input returns null."""
    return is_full_match(F.col(key), "(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])")


def month_end(key: str) -> Column:
    """Return the last day of the month for the month key in column `key`."""
    return F.last_day(month_start(key))


def month_key(date_col: Column | str) -> Column:
    """Format a date as a `YYYY-MM` month key."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return a month index in which consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_range(start: Column, end: Column) -> Column:
    """Return the months from `start` to `end` inclusive. An empty range returns null, which explodes to no rows."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))


def working_days_between(
    start: Column, end: Column, holidays: Iterable[date]
) -> Column:
    """Count non-holiday weekdays from `start` (exclusive) to `end` (inclusive), for a range of any length."""

    def weekday_ordinal(day: Column) -> Column:
        full_weeks = F.floor(F.datediff(day, F.lit(_REFERENCE_MONDAY)) / 7)
        return full_weeks * 5 + F.least(F.weekday(day), F.lit(4))

    weekday_holidays = F.array(
        *map(F.lit, sorted({day for day in holidays if day.weekday() < 5}))
    ).cast("array<date>")
    holiday_count = F.size(
        F.filter(weekday_holidays, lambda day: (day > start) & (day <= end))
    )
    return (weekday_ordinal(end) - weekday_ordinal(start) - holiday_count).cast("int")


def validity_bounds() -> tuple[Column, Column]:
    """Return the inclusive `valid_from` and `valid_to` month keys, with nulls replaced by sentinels."""
    return F.coalesce("valid_from", F.lit(MIN_MONTH_SENTINEL)), F.coalesce(
        "valid_to", F.lit(MAX_MONTH_SENTINEL)
    )


@reused
def is_valid_in(key: str) -> Column:
    """Check whether the month key in column `key` is within the row's validity range."""
    return F.col(key).between(*validity_bounds())
