"""Run dates, cutoffs and calendar keys.

Reports never read the wall clock: every trailing window is measured from an
explicit ``as_of`` instant (UTC), so a rerun or a backfill gives the same
answer.  Cutoffs start at midnight of the cutoff date and have no upper bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2024-06-01 00:00:00"


def parse_as_of(as_of: str | dt.datetime | None) -> dt.datetime:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(as_of).replace("Z", "").replace("T", " "))


def as_of_ts(as_of: str | dt.datetime | None) -> Column:
    """The run instant as a timestamp literal (UTC)."""
    return F.to_timestamp(F.lit(parse_as_of(as_of).strftime("%Y-%m-%d %H:%M:%S.%f")))


def as_of_date(as_of: str | dt.datetime | None) -> Column:
    return F.lit(parse_as_of(as_of).date())


def _shift_months(day: dt.date, months: int) -> dt.date:
    """Calendar-month shift clamped to the month's last day (like add_months)."""
    total = day.year * 12 + day.month - 1 - months
    year, month = divmod(total, 12)
    month += 1
    for last in (31, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, last))
        except ValueError:
            continue
    raise ValueError(day)


def cutoff_date(as_of, days: int = 0, months: int = 0) -> dt.date:
    """Midnight of as_of's date minus ``days`` days and ``months`` months."""
    day = parse_as_of(as_of).date()
    if months:
        day = _shift_months(day, months)
    return day - dt.timedelta(days=days)


def cutoff_ts(as_of, days: int = 0, months: int = 0) -> Column:
    """Cutoff as a timestamp literal.  Comparing the raw timestamp column to a
    literal lets the Parquet scan skip row groups by min/max."""
    day = cutoff_date(as_of, days, months)
    return F.to_timestamp(F.lit(day.strftime("%Y-%m-%d 00:00:00")))


def month_start_ts(c: str | Column) -> Column:
    return F.date_trunc("month", F.col(c) if isinstance(c, str) else c)


def month_start(c: str | Column) -> Column:
    """First day of the (UTC) month as a date."""
    return F.trunc(F.to_date(F.col(c) if isinstance(c, str) else c), "month")


def iso_monday(c: str | Column) -> Column:
    """Monday of the ISO week of the (UTC) date."""
    return F.trunc(F.to_date(F.col(c) if isinstance(c, str) else c), "week")


def iso_year(c: str | Column) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), F.to_date(F.col(c) if isinstance(c, str) else c))


def iso_week(c: str | Column) -> Column:
    return F.weekofyear(F.to_date(F.col(c) if isinstance(c, str) else c))


def whole_days(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end`` (60 days 23 hours is 60)."""
    return F.timestamp_diff("DAY", start, end)


def duck_ts(value: str) -> str:
    """SQL literal of a UTC instant as TIMESTAMPTZ."""
    return f"timezone('UTC', TIMESTAMP '{parse_as_of(value).strftime('%Y-%m-%d %H:%M:%S')}')"


def duck_date_of(expr: str) -> str:
    """UTC calendar date of a TIMESTAMPTZ expression."""
    return f"CAST(timezone('UTC', {expr}) AS DATE)"
