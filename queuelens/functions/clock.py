"""Date and time arithmetic on ``timestamp_ntz`` columns.

These helpers avoid ``date_format``, ``date_trunc`` and ``timestamp_diff``, which convert through the
session time zone and would shift timestamps that fall in a daylight-saving gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    """Return a day-time interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def month_of(column: str) -> Column:
    """Return the month as ``yyyy-MM``, which sorts chronologically."""
    return F.substring(F.to_date(column).cast("string"), 1, 7)


def quarter_of(column: str) -> Column:
    """Return the calendar quarter, e.g. ``2025-Q1``."""
    return F.concat(
        F.year(column).cast("string"), F.lit("-Q"), F.quarter(column).cast("string")
    )


def truncate_to_hour(column: str) -> Column:
    """Truncate the timestamp to the hour."""
    return F.to_date(column).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(column)
    )


def window_start(column: str, origin: date, days: int) -> Column:
    """Return the start date of the timestamp's tumbling window, ``days`` long and aligned to ``origin``."""
    day = F.to_date(column)
    return F.date_sub(
        day, F.pmod(F.datediff(day, start_of_day(origin).cast("date")), days)
    )


def minutes_between(start: str, end: str) -> Column:
    """Return the fractional minutes from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _seconds_between(start, end) / 60


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return _seconds_between(start, end) / 3600


def _seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double")
