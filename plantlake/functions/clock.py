"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert such columns through the session
time zone, which shifts timestamps around daylight-saving transitions. These functions use offsets from a
fixed origin instead, so they give the same result in every time zone.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    floor,
    rint,
    to_date,
    trunc,
    weekday,
)

from plantlake.functions import ColumnOrName, as_column

SECOND = 1
MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# Midnight on a Monday before any real timestamp, so offsets are non-negative and align with days and weeks.
ORIGIN = datetime(1, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Convert a Python date or naive datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_since_origin(timestamp: ColumnOrName) -> Column:
    """Return the exact interval from ``ORIGIN`` to a timestamp."""
    return as_column(timestamp) - timestamp_literal(ORIGIN)


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since ``ORIGIN``."""
    return interval_since_origin(timestamp).cast("long")


def from_seconds(count: ColumnOrName) -> Column:
    """Convert seconds since ``ORIGIN`` to a timestamp."""
    return timestamp_literal(ORIGIN) + as_column(count).cast("interval second")


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since ``ORIGIN``."""
    return call_function("div", interval_since_origin(timestamp), expr(_MICROSECOND))


def from_micros(count: ColumnOrName) -> Column:
    """Convert microseconds since ``ORIGIN`` to a timestamp."""
    return timestamp_literal(ORIGIN) + expr(_MICROSECOND) * as_column(count)


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains a timestamp."""
    return (
        to_seconds(timestamp)
        if period_seconds == SECOND
        else floor(to_seconds(timestamp) / period_seconds)
    )


def truncate_time(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its fixed-length period."""
    return from_seconds(period_index(timestamp, period_seconds) * period_seconds)


def interval(count: int) -> Column:
    """Return an interval literal of ``count`` seconds."""
    return expr(f"INTERVAL '{count:d}' SECOND")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, truncating both timestamps to whole seconds first."""
    return to_seconds(end) - to_seconds(start)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in hours, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast(
        "double"
    ) / HOUR


def rounded_hours(count: ColumnOrName) -> Column:
    """Convert whole seconds to hours, rounded to six decimal places.

    Whole seconds never produce a rounding tie, so the cheaper ``rint`` is equivalent to half-up rounding.
    """
    return rint(as_column(count) * (1e6 / HOUR)) / 1e6


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the week that contains a timestamp or date."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month that contains a timestamp or date."""
    return trunc(to_date(timestamp), "month")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return weekday(to_date(timestamp)) >= 5


def add_months(start_date: date, months: int) -> date:
    """Add a positive or negative number of months to a date, clamping to the last day of the target month."""
    year, month = divmod(start_date.year * 12 + start_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(start_date.day, calendar.monthrange(year, month + 1)[1])
    )
