"""Format values for display and parse them back. Nulls are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginpost.schema import column

# At or above this magnitude, casting a double to a string uses scientific notation.
_PLAIN_NOTATION_LIMIT = 1e7


def money_text(dollars: Column | str) -> Column:
    """Format an amount with thousands separators, rounding half to even: '-1,234'."""
    return F.format_number(column(dollars), 0)


def parse_money_text(text: Column | str) -> Column:
    """Parse a ``money_text`` string into whole dollars."""
    return F.replace(column(text), F.lit(","), F.lit("")).try_cast("long")


def percent_text(fraction: Column | str) -> Column:
    """Format a fraction as a percentage with one decimal place: '12.3%'."""
    percent = F.rint(column(fraction) * 1000) / 10
    # The cast is several times faster than a format string.
    return F.when(
        F.abs(percent) >= _PLAIN_NOTATION_LIMIT, F.format_string("%.1f%%", percent)
    ).otherwise(F.concat(percent.cast("string"), F.lit("%")))


def parse_percent_text(text: Column | str) -> Column:
    """Parse a ``percent_text`` string into a fraction."""
    return (
        F.rint(F.replace(column(text), F.lit("%"), F.lit("")).try_cast("double") * 10)
        / 1000
    )


def date_text(day: Column | str) -> Column:
    """Format a date as month/day/year: '03/09/2025'."""
    return F.date_format(column(day), "MM/dd/yyyy")


def parse_date_text(text: Column | str) -> Column:
    """Parse a ``date_text`` string into a date."""
    month, day, year = (
        F.split_part(column(text), F.lit("/"), F.lit(n)) for n in (1, 2, 3)
    )
    return F.make_date(year.cast("int"), month.cast("int"), day.cast("int"))


def period_label(day: Column | str) -> Column:
    """Format a date's month for email subjects and file names: 'Mar, 2025'."""
    return F.date_format(day, "MMM, yyyy")
