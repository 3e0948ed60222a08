"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 24 * 60 * MICROS_PER_MINUTE


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(instant)
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def in_month(date_col: str, month: Column) -> Column:
    """Check whether a date is in another date's month, using a range for predicate pushdown."""
    return F.col(date_col).between(month_start(month), F.last_day(month))


def month_number(date_col: Column | str) -> Column:
    """Convert a date to a sequential month index."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_of_number(month_index: Column) -> Column:
    """Convert a ``month_number`` index to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12), F.pmod(month_index, F.lit(12)) + 1, F.lit(1)
    )


def in_trailing_year(instant: str, as_of: date) -> Column:
    """Check whether a timestamp is in the twelve full months before the ``as_of`` month."""
    end = datetime(as_of.year, as_of.month, 1, tzinfo=UTC)
    return (F.col(instant) >= end.replace(year=end.year - 1)) & (F.col(instant) < end)
