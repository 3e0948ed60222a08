"""Filters and validation rules for extract lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.schema import OTHERS, REPORTED_CATEGORIES, require_columns

REJECTION_REASONS = ("missing_manager", "excluded_category", "out_of_scope")


def is_category(*categories: str) -> Column:
    """Return whether a line's category exactly matches one of the given categories."""
    return F.col("category").isin(*categories)


def is_reported() -> Column:
    """Return whether a line belongs on a sheet. Other categories can still count in summaries."""
    return is_category(*REPORTED_CATEGORIES)


def clean_lines(lines: DataFrame, rvp: str | None = None) -> DataFrame:
    """Keep lines that have a manager email, are not 'Others' and match ``rvp``, if given.

    Null and unknown categories are kept. The RVP match is case-insensitive but does not trim
    whitespace.
    """
    require_columns(
        lines, "manager_email", "category", *(() if rvp is None else ("rvp_name",))
    )
    for condition in _cleaning_rules(rvp):
        lines = lines.filter(condition)
    return lines


def rejection_reason(rvp: str | None = None) -> Column:
    """Return the first ``clean_lines`` rule that a line fails, or null if it passes them all."""
    rules = zip(REJECTION_REASONS, _cleaning_rules(rvp))
    return F.coalesce(*(F.when(~condition, reason) for reason, condition in rules))


def filter_reported_lines(lines: DataFrame) -> DataFrame:
    """Return the Basement and Attic lines that have a manager email."""
    return lines.filter(F.col("manager_email").isNotNull() & is_reported())


def drop_missing_contacts(lines: DataFrame) -> DataFrame:
    """Drop lines with a null rep or manager email. This stricter rule applies to rep reports."""
    return lines.filter(_has_contacts())


def count_missing_contacts(lines: DataFrame) -> int:
    """Count the lines that ``drop_missing_contacts`` removes."""
    return lines.filter(~_has_contacts()).count()


def _has_contacts() -> Column:
    return F.col("rep_email").isNotNull() & F.col("manager_email").isNotNull()


def _cleaning_rules(rvp: str | None) -> tuple[Column, ...]:
    """Return the null-safe conditions for keeping a line, in REJECTION_REASONS order."""
    return (
        F.col("manager_email").isNotNull(),
        ~F.col("category").eqNullSafe(OTHERS),
        (
            F.lit(True)
            if rvp is None
            else F.lower("rvp_name").eqNullSafe(F.lower(F.lit(rvp)))
        ),
    )
