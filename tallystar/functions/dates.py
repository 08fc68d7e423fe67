"""Date arithmetic. Weeks start on Monday, and timestamps are read in UTC regardless of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date range covered by the calendar dimension.
CALENDAR_START = datetime.date(2020, 1, 1)
CALENDAR_END = datetime.date(2030, 12, 31)

_SECONDS_PER_DAY = 86_400
# Days from Monday 0001-01-01 to 1970-01-01.
_EPOCH_DAY = datetime.date(1970, 1, 1).toordinal() - 1


def date_literal(day: datetime.date | None) -> Column:
    """Build a date literal. ``lit`` fails on years before 1000 and shifts dates around the 1582 Gregorian cutover."""
    return F.lit(day.isoformat() if day else None).cast("date")


def iso_date(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM-dd``."""
    return (F.col(day) if isinstance(day, str) else day).cast("date").cast("string")


def is_weekend(day: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def calendar_attributes(day: Column | str) -> dict[str, Column]:
    """Return a date's calendar attribute columns. The week is the ISO week, but the year is the calendar year."""
    return {
        "day_of_week": F.date_format(day, "EEEE"),
        "day_of_week_number": (F.weekday(day) + 1).cast("long"),
        "day_of_month": F.dayofmonth(day).cast("long"),
        "day_of_year": F.dayofyear(day).cast("long"),
        "week_of_year": F.weekofyear(day).cast("long"),
        "month": F.month(day).cast("long"),
        "month_name": F.date_format(day, "MMMM"),
        "quarter": F.quarter(day).cast("long"),
        "year": F.year(day).cast("long"),
        "is_weekend": is_weekend(day),
    }


def in_calendar(date_col: str) -> Column:
    """Return whether a date is within the calendar dimension's range."""
    return F.col(date_col).between(CALENDAR_START, CALENDAR_END)


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week, aliased as ``week_start``."""
    return F.trunc(day, "week").alias("week_start")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.trunc(day, "month").alias("month_start")


def quarter_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its quarter, aliased as ``quarter_start``."""
    return F.trunc(day, "quarter").alias("quarter_start")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: Column | str) -> Column:
    """Return the start-of-day timestamp for a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * _SECONDS_PER_DAY)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds between two timestamps."""
    return F.call_function(
        "div", F.unix_micros(end) - F.unix_micros(start), F.lit(1_000_000)
    )


def workdays_before(day: Column | str) -> Column:
    """Count working days (Monday to Friday) from 0001-01-01 up to, but excluding, the given date.

    This gives working days a contiguous index. Weekend dates get the index of the following Monday.
    """
    elapsed_days = F.unix_date(day) + _EPOCH_DAY
    return F.floor(elapsed_days / 7) * 5 + F.least(elapsed_days % 7, F.lit(5))


def workdays_through(day: Column | str) -> Column:
    """Count working days like ``workdays_before``, but include the given date."""
    return workdays_before(F.date_add(day, 1))


def workday(index: Column) -> Column:
    """Convert a ``workdays_before`` index back to its working day."""
    return F.date_from_unix_date(
        (F.floor(index / 5) * 7 + index % 5 - _EPOCH_DAY).cast("int")
    )


def working_days(start: Column | str, end: Column | str) -> Column:
    """Count working days (Monday to Friday) in an inclusive range. Return 0 if ``end`` is before ``start``."""
    return F.greatest(workdays_through(end) - workdays_before(start), F.lit(0))
