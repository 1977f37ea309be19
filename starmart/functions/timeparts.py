"""Epoch-millisecond event times and the calendar fields of the time dimension.

All expressions are built-in Spark functions, so they stay inside whole-stage code generation.
Calendar fields follow the session time zone; jobs pin it to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


CALENDAR_FIELDS = ["hour", "day", "week", "month", "year", "week_day"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated toward zero to a whole second.

    ``ts % 1000`` keeps the sign of ``ts``, so subtracting it truncates toward zero:
    -1500 ms becomes -1 s, never -2 s.  A null stays null.
    """
    c = _col(ts)
    return F.timestamp_millis(c - c % 1000)


def calendar_columns(start_time: Column | str) -> dict[str, Column]:
    """hour, day of month, ISO week, month, calendar year and weekday (Monday 0 .. Sunday 6).

    ``year`` is the calendar year, not the ISO week-year: 2026-12-31 and 2027-01-01 both lie
    in ISO week 53 but in different years.
    """
    t = _col(start_time)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "week": F.weekofyear(t).cast("int"),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "week_day": F.weekday(t).cast("int"),
    }


def calendar_string_columns(start_time: Column | str) -> dict[str, Column]:
    """The calendar fields as unpadded decimal strings ('7', not '07')."""
    return {k: v.cast("string") for k, v in calendar_columns(start_time).items()}
