"""Parse numeric values from cell text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginpost.schema import column

# Stricter than Spark's cast, which also accepts '12d', '0x1p3', 'NaN' and 'inf'.
_PLAIN_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Below this magnitude a double represents every integer exactly.
_MAGNITUDE_LIMIT = 1e15


def parse_plain_number(cell: Column | str) -> Column:
    """Parse a plain decimal number as a double; return null for text like '1,234', '$5' or '12%'."""
    return F.when(
        _is_number(cell) & (F.abs(_as_double(cell)) < _MAGNITUDE_LIMIT),
        _as_double(cell),
    )


def plausible_margin(cell: Column | str) -> Column:
    """Parse a plain number in the range [-1, 1]; return null otherwise."""
    return F.when(_is_number(cell) & (F.abs(_as_double(cell)) <= 1), _as_double(cell))


def money(cell: Column | str) -> Column:
    """Parse a plain number as whole dollars, rounding half to even; default to 0 if invalid."""
    return F.rint(F.coalesce(parse_plain_number(cell), F.lit(0.0))).cast("long")


def margin(cell: Column | str) -> Column:
    """Parse a plain number as a fraction with three decimal places; default to 0 if invalid.

    The double is scaled, rounded half to even and scaled back, so 0.5015 gives 0.501. Neither
    ``round`` nor ``bround`` matches this behavior for all halfway values.
    """
    return F.rint(F.coalesce(parse_plain_number(cell), F.lit(0.0)) * 1000) / 1000


def to_thousandths(fraction: Column) -> Column:
    """Convert a fraction to integer thousandths so that margins can be compared exactly."""
    return F.rint(fraction * 1000).cast("long")


def to_decimal(int_col: Column | str) -> Column:
    """Cast an integer to decimal to avoid rounding and overflow in products and their sums."""
    return column(int_col).cast("decimal(19,0)")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    divisor = column(denominator).cast("double")
    return F.when(divisor > 0, column(numerator).cast("double") / divisor)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum over the rows matching an optional condition, returning 0 if there are no values."""
    filtered_value = column(value) if where is None else F.when(where, column(value))
    return F.coalesce(F.sum(filtered_value), F.lit(0))


def _is_number(cell: Column | str) -> Column:
    return column(cell).cast("string").rlike(_PLAIN_NUMBER_PATTERN)


def _as_double(cell: Column | str) -> Column:
    return column(cell).cast("string").try_cast("double")
