"""Calendar arithmetic on TIMESTAMP_NTZ columns.

There are several different "month differences" in the reports, and each has
its own function so that they are never mixed up:

* calendar_months_between counts month boundaries crossed (Jan 31 -> Feb 1 is 1).
* year_month_diff gives the year and month-number differences separately.
* complete_months_between counts complete months elapsed (MySQL TIMESTAMPDIFF).
* whole_days_between counts complete 24-hour periods.

All of them are built-in expressions, so they stay inside whole-stage codegen.
No time zone is ever applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _c(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: ColumnLike, fmt: str | None = None) -> Column:
    """Text to TIMESTAMP_NTZ; malformed text raises under ANSI mode."""
    return F.to_timestamp_ntz(_c(c), F.lit(fmt)) if fmt else F.to_timestamp_ntz(_c(c))


def month_bucket(ts: ColumnLike) -> Column:
    """First day of the calendar month of ts, as a DATE."""
    return F.trunc(_c(ts).cast("date"), "month")


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Month boundaries crossed from start to end: 12 * years + months."""
    s, e = _c(start), _c(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + (F.month(e) - F.month(s))).cast("int")


def year_diff(start: ColumnLike, end: ColumnLike) -> Column:
    return (F.year(_c(end)) - F.year(_c(start))).cast("int")


def month_diff(start: ColumnLike, end: ColumnLike) -> Column:
    """Month-number difference alone, from -11 to 11."""
    return (F.month(_c(end)) - F.month(_c(start))).cast("int")


def _time_into_month(ts: Column) -> Column:
    """The interval from the start of ts's month: day of month and time of day together."""
    return ts.cast("timestamp_ntz") - F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def complete_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Complete months elapsed from start to end (end >= start).

    Month boundaries crossed, minus one when end's day-of-month and time of day
    come before start's: 2023-01-15 10:00 to 2023-05-15 09:59:59 is 3.
    """
    s, e = _c(start), _c(end)
    short = F.when(_time_into_month(e) < _time_into_month(s), 1).otherwise(0)
    return (calendar_months_between(s, e) - short).cast("int")


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Complete 24-hour periods from start to end, not calendar-day boundaries."""
    return F.extract(F.lit("DAY"), _c(end).cast("timestamp_ntz") - _c(start).cast("timestamp_ntz")).cast("bigint")


def epoch_day(ts: ColumnLike) -> Column:
    """Calendar day of ts as days since 1970-01-01."""
    return F.unix_date(_c(ts).cast("date"))


def month_label(month: ColumnLike) -> Column:
    """A month as YYYY-MM text."""
    return F.date_format(_c(month), "yyyy-MM")
