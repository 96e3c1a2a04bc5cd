"""Time expressions: durations, calendar parts, ISO weekdays, month keys.

All parts are taken in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` as an int.

    Each instant is first cut to whole epoch seconds, so 00.900 to 01.100 is
    one second.  NULL when either end is NULL or the value leaves the int
    range (rides of several decades).
    """
    return (F.unix_seconds(end) - F.unix_seconds(start)).try_cast("int")


def calendar_parts(ts: Column, prefix: str = "") -> dict[str, Column]:
    """Year, month, day and hour of ``ts`` as int columns named with ``prefix``."""
    return {
        f"{prefix}year": F.year(ts),
        f"{prefix}month": F.month(ts),
        f"{prefix}day": F.dayofmonth(ts),
        f"{prefix}hour": F.hour(ts),
    }


def iso_day_of_week(ts: Column) -> Column:
    """ISO weekday: Monday is 1, Sunday is 7."""
    return F.weekday(ts) + 1


def is_weekend(ts: Column) -> Column:
    """True on Saturdays and Sundays; false otherwise, also for a NULL time."""
    return F.coalesce(iso_day_of_week(ts).isin(6, 7), F.lit(False))


def parse_date(text: str | Column) -> Column:
    """An ISO ``yyyy-MM-dd`` string as a date."""
    return F.to_date(F.lit(text) if isinstance(text, str) else text)


def month_key(ts: Column) -> Column:
    """The ``yyyyMM`` month of a time, as text."""
    return F.date_format(ts, "yyyyMM")


def archive_name(month: Column, template: str = "%s-tripdata.zip") -> Column:
    """File name of a month's archive built from its ``yyyyMM`` key."""
    return F.format_string(template, month)
