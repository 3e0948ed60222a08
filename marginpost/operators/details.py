"""Build each recipient's detail lines, sorted and formatted for display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from marginpost.functions.display import date_text, money_text, percent_text
from marginpost.operators.audience import Audience
from marginpost.operators.cleaning import is_reported
from marginpost.operators.directory import Role
from marginpost.operators.summaries import importance_sort_key, mask_attic_opportunities
from marginpost.scale.ranking import nulls_last, number_rows
from marginpost.schema import (
    ATTIC,
    BASEMENT,
    OPPORTUNITY_COLUMNS,
    PEOPLE_COLUMNS,
    column,
    holds_margin,
    holds_money,
)


def get_detail_columns(
    lines: DataFrame, role: Role, category: str = BASEMENT
) -> tuple[str, ...]:
    """Return a detail sheet's columns, including extras but not ``row_id`` or contact columns.

    Manager sheets start with the rep name and omit the category. Attic sheets omit the opportunity
    columns.
    """
    excluded_columns = {
        "row_id",
        *PEOPLE_COLUMNS,
        *(OPPORTUNITY_COLUMNS if category == ATTIC else ()),
    }
    display_columns = [name for name in lines.columns if name not in excluded_columns]
    if role.leads_team:
        return ("rep_name", *(name for name in display_columns if name != "category"))
    return tuple(display_columns)


def build_detail_lines(lines: DataFrame, audience: Audience) -> DataFrame:
    """Return each recipient's Basement and Attic lines, numbered per category in ``row_no``.

    Lines are sorted by importance (by rep first for managers) before formatting, so the sort is
    numeric. Large sheets are numbered across multiple tasks. A recipient's small sheets share one
    partition so that they can be written to a single file.
    """
    display_columns = get_detail_columns(lines, audience.role)
    sheet_keys = [*audience.keys, "category"]
    sort_keys = [importance_sort_key(), "row_id"]
    if audience.role.leads_team:
        sort_keys.insert(0, nulls_last("rep_name"))
    required_columns = dict.fromkeys([*sheet_keys, "row_id", *display_columns])
    routed = audience.route(lines.filter(is_reported())).select(
        *map(column, required_columns)
    )
    numbered = number_rows(
        routed, sheet_keys, sort_keys, placed_by=audience.keys, id_column="row_id"
    )
    return format_for_display(mask_attic_opportunities(numbered), display_columns)


def format_for_display(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format the given typed columns as display strings."""
    return df.withColumns(
        {name: _format_column(name, df.schema[name].dataType) for name in columns}
    )


def is_date(data_type: DataType) -> bool:
    """Return whether values of this type are displayed as dates."""
    return isinstance(data_type, (DateType, TimestampType, TimestampNTZType))


def _format_column(name: str, data_type: DataType) -> Column:
    if holds_margin(name):
        return percent_text(name)
    if holds_money(name):
        return money_text(name)
    if is_date(data_type):
        return date_text(name)
    return column(name).cast("string")
