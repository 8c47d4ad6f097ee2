"""Time expressions. Dates are calendar dates of the session time zone (UTC in jobs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
SECONDS_PER_HOUR = 3600


def col_(c) -> Column:
    """A column for a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def whole_seconds_between(start, end) -> Column:
    """End minus start after cutting each bound to whole epoch seconds; NULL if a bound is NULL.

    ``unix_timestamp`` floors each instant to its second, so 00:00:00.9 to 00:00:01.1
    counts one second.
    """
    return F.unix_timestamp(col_(end)) - F.unix_timestamp(col_(start))


def hours_between(start, end) -> Column:
    """Hours between two timestamps from whole epoch seconds (reporting convention)."""
    return whole_seconds_between(start, end) / F.lit(SECONDS_PER_HOUR)


def micros_between(start, end) -> Column:
    """Exact microseconds from start to end."""
    return F.unix_micros(col_(end)) - F.unix_micros(col_(start))


def exact_hours_between(start, end) -> Column:
    """Hours between two timestamps at microsecond precision."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def day_of(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(col_(ts))


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(col_(c)), "month")
