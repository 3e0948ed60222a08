"""Build report sheets and compute their column widths and formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.operators.audience import Audience
from marginpost.operators.cleaning import is_category
from marginpost.operators.details import (
    get_detail_columns,
    build_detail_lines,
    format_for_display,
    is_date,
)
from marginpost.operators.summaries import build_team_summary
from marginpost.scale.parallel import run_concurrently
from marginpost.schema import ATTIC, BASEMENT, REPORTED_CATEGORIES, column, header_of

# Padding and maximum width of a column, in characters.
_COLUMN_WIDTH = (2, 30)
_DESCRIPTION_WIDTH = (12, 50)

_SUMMARY_COLUMNS = {
    BASEMENT: ("rep_name", "gross_sales", "opp_to_floor"),
    ATTIC: ("rep_name", "gross_sales"),
}


@dataclass(frozen=True)
class Sheet:
    """One report sheet, with the rows for all recipients.

    Attributes:
        category: The category that the sheet covers.
        is_summary: Whether it holds per-rep totals rather than detail lines.
        columns: The display columns, in order.
        rows: The display columns as strings, preceded by ``recipient_email``, ``row_no``, and
            either ``is_total`` (summary sheets) or ``row_id`` (detail sheets).
        dates: The columns that contain formatted dates.
    """

    category: str
    is_summary: bool
    columns: tuple[str, ...]
    rows: DataFrame
    dates: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        """The worksheet tab name."""
        return f"{self.category} Summary" if self.is_summary else self.category


def build_report_sheets(
    lines: DataFrame, recipient_totals: DataFrame, audience: Audience
) -> list[Sheet]:
    """Build a report's sheets in tab order: two summaries (managers only), then two detail sheets.

    ``recipient_totals`` is the output of ``aggregate_by_recipient`` for the same lines and audience.
    """

    def build_summary_sheet(category: str) -> Sheet:
        display_columns = _SUMMARY_COLUMNS[category]
        ranked = build_team_summary(
            recipient_totals.filter(is_category(category)), audience.keys
        )
        rows = ranked.select("recipient_email", "row_no", "is_total", *display_columns)
        return Sheet(
            category, True, display_columns, format_for_display(rows, display_columns)
        )

    def build_detail_sheet(category: str) -> Sheet:
        display_columns = get_detail_columns(lines, audience.role, category)
        details = build_detail_lines(lines.filter(is_category(category)), audience)
        rows = details.select(
            "recipient_email", "row_no", "row_id", *map(column, display_columns)
        )
        date_columns = tuple(
            name for name in display_columns if is_date(lines.schema[name].dataType)
        )
        return Sheet(category, False, display_columns, rows, date_columns)

    builders = (
        (build_summary_sheet, build_detail_sheet)
        if audience.role.leads_team
        else (build_detail_sheet,)
    )
    # These query plans are wide and slow to construct, so build them concurrently.
    tasks = [
        partial(builder, category)
        for builder in builders
        for category in REPORTED_CATEGORIES
    ]
    return run_concurrently(lines.sparkSession, tasks)


def format_class(name: str) -> str:
    """Infer a column's cell format class from its header."""
    header = header_of(name).lower()
    if "margin" in header:
        return "percent"
    if "sales" in header or "opp" in header:
        return "number"
    return "date" if name == "last_trans_date" else "text"


def column_widths(columns: Sequence[str]) -> Column:
    """Aggregate string columns into an array of widths, sized to each longest cell or header."""
    widths = []
    for name in columns:
        padding, max_width = (
            _DESCRIPTION_WIDTH if name == "item_desc" else _COLUMN_WIDTH
        )
        max_length = F.greatest(
            F.max(F.length(column(name))), F.lit(len(header_of(name)))
        )
        widths.append(F.least(max_length + padding, F.lit(max_width)))
    return F.array(*widths)


def profile_columns(
    df: DataFrame, group_keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the header, width and format class of each string column, per group."""
    index = F.col("index")
    return (
        df.groupBy(*group_keys)
        .agg(column_widths(columns).alias("widths"))
        .select(*group_keys, F.posexplode("widths").alias("index", "width"))
        .select(
            *group_keys,
            (index + 1).cast("long").alias("column_no"),
            F.lit([header_of(name) for name in columns])[index].alias("header"),
            F.col("width").cast("long"),
            F.lit([format_class(name) for name in columns])[index].alias(
                "format_class"
            ),
        )
    )
