"""Date and time arithmetic that is independent of the session time zone.

Input timestamps have no time zone. ``date_trunc``, ``timestampdiff`` and ``unix_micros`` would
convert them using the session time zone and shift those that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column


def interval(duration: timedelta) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return F.expr(f"INTERVAL '{duration.total_seconds():.6f}' SECOND")


def timestamp_ntz_literal(value: date | str | None) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would read a datetime in the system time zone."""
    return F.lit(value and str(value)).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the bucket index of ``timestamp``, with ``width`` truncated to whole seconds."""
    elapsed = as_column(timestamp) - timestamp_ntz_literal("0001-01-01")
    return F.floor(elapsed.cast("long") / int(width.total_seconds()))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    timestamp = as_column(timestamp)
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def month_start(column: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return F.trunc(as_column(column).cast("date"), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
