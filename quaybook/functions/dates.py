"""Date arithmetic on ``timestamp_ntz`` values. All results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName, as_column

TimestampLike = datetime | date | str
"""A local timestamp: a naive datetime, a date (interpreted as midnight), or an ISO string of either."""

UNKNOWN_MONTH = "unknown"


def timestamp_lit(value: TimestampLike) -> Column:
    """Build a ``timestamp_ntz`` literal that supports predicate pushdown."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"the tables hold local times without a zone, got {value!r}")
    return F.lit(parsed.isoformat()).cast("timestamp_ntz")


def calendar_day(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(calendar_day(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(calendar_day(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``, or return ``unknown`` for null."""
    return F.coalesce(
        F.date_format(calendar_day(timestamp), "yyyy-MM"), F.lit(UNKNOWN_MONTH)
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(calendar_day(end), calendar_day(start))


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count whole minutes from ``start`` to ``end``, truncating toward zero."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr("INTERVAL 1 MINUTE")
    )
