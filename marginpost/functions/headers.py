"""Column expressions that apply the ``marginpost.schema`` header rules to headers stored as data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginpost.schema import HEADER_TO_COLUMN


def canonical_name(header: Column) -> Column:
    """Map a header to its canonical sheet column name, or null if it is unrecognized."""
    header_map = F.map_from_arrays(
        F.lit([*HEADER_TO_COLUMN]), F.lit([*HEADER_TO_COLUMN.values()])
    )
    return F.try_element_at(header_map, header)


def is_margin_header(header: Column | str) -> Column:
    """Check whether a header identifies a margin column."""
    return F.lower(header).contains("margin")


def is_money_header(header: Column | str) -> Column:
    """Check whether a header identifies an opportunity or sales column."""
    contains = F.lower(header).contains
    return contains("opp") | (
        contains("sales") & ~contains("rep") & ~is_margin_header(header)
    )
