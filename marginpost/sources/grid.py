"""Header mapping and cell parsing shared by the workbook and CSV readers.

Column order varies by file. Each header row is converted to an array of ``positions`` and joined
to that file's data rows, so a single query plan handles every layout.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.headers import canonical_name
from marginpost.functions.numbers import margin, money, parse_plain_number
from marginpost.operators.directory import Role
from marginpost.scale.staging import with_column_evaluated_once
from marginpost.schema import (
    MAX_SHEET_COLUMNS,
    MEASURE_COLUMNS,
    SHEET_COLUMNS,
    SchemaError,
    passthrough_column_name,
    header_of,
    holds_margin,
    holds_money,
    is_carried,
)
from marginpost.sources.listing import global_row_id

# Strings treated as missing values, as in pandas.
MISSING_MARKERS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class Intake:
    """The parsed and rejected records from a set of files.

    Attributes:
        lines: ``file_id``, the row number within the file, and the typed columns. Measures are
            unrounded, and null where a cell is not a plain number.
        rejected: The rejected files or lines, each with a ``reason``.
        row_number: The name of the row number column.
    """

    lines: DataFrame
    rejected: DataFrame
    row_number: str

    def as_extract(self) -> DataFrame:
        """Return the lines as one extract, with a ``row_id`` ordered by file and then by row."""
        row_id = global_row_id(self.row_number).alias("row_id")
        return self.lines.select(row_id, "*").drop("file_id", self.row_number)


def is_present(cell: Column) -> Column:
    """Check that a cell is neither null nor a missing-value marker. Never returns null."""
    return cell.isNotNull() & ~cell.isin(*MISSING_MARKERS)


def extra_columns(
    header_rows: DataFrame, extra_headers: Sequence[str] | None
) -> list[str]:
    """Return the undeclared columns to keep: those in ``extra_headers``, or all if it is None.

    Explicitly requested columns are named after their headers and remain strings. Otherwise,
    columns are named by ``passthrough_column_name`` in order of first appearance, and a money or
    margin column is null only for files that lack it.

    Raises:
        SchemaError: If the number of distinct headers exceeds the sheet column limit.
    """
    if extra_headers is not None:
        return list(extra_headers)
    header = F.col("header")
    max_extras = MAX_SHEET_COLUMNS - len(SHEET_COLUMNS)
    cells = header_rows.select(
        "file_id", F.posexplode("headers").alias("index", "header")
    )
    grouped = cells.where(is_present(header) & canonical_name(header).isNull()).groupBy(
        header
    )
    distinct_headers = (
        grouped.agg(F.min(F.struct("file_id", "index")).alias("at"))
        .orderBy("at")
        .take(max_extras + 1)
    )
    if len(distinct_headers) > max_extras:
        raise SchemaError(
            "The files have too many different headers; name the extra ones to keep"
        )
    return [
        passthrough_column_name(i, row.header)
        for i, row in enumerate(distinct_headers, 1)
    ]


def with_column_positions(
    header_rows: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Add ``positions``: the first index in ``headers`` of each sheet and extra column, or -1."""

    def find_indexes(names: Sequence[str], array_column: str) -> Column:
        name_array = F.lit(list(names)).cast("array<string>")
        return F.transform(
            name_array,
            lambda name: (F.array_position(array_column, name) - 1).cast("int"),
        )

    normalized = with_column_evaluated_once(
        header_rows, "names", F.transform("headers", canonical_name)
    )
    extra_headers = [header_of(name) for name in extra_columns]
    positions = F.concat(
        find_indexes(SHEET_COLUMNS, "names"), find_indexes(extra_headers, "headers")
    )
    return with_column_evaluated_once(normalized, "positions", positions).drop("names")


def position_of(name: str) -> Column:
    """Look up a sheet column's cell index in ``positions``."""
    return F.col("positions")[SHEET_COLUMNS.index(name)]


def is_missing_role_columns(role: Role) -> Column:
    """Check whether a file's ``positions`` lack the role's name or email column."""
    return F.least(position_of(role.name), position_of(role.email)) < 0


def layout_error(role: Role | None) -> Column:
    """Return a rejection reason if ``positions`` is invalid (for the role, if given), else null."""
    reason = F.when(F.greatest(*map(position_of, MEASURE_COLUMNS)) < 0, "no_measures")
    if role is None:
        return reason
    role_label = "manager" if role.leads_team else "rep"
    return reason.when(is_missing_role_columns(role), f"no_{role_label}_columns")


def extract_typed_lines(
    rows: DataFrame, keep_columns: Sequence[str], extra_columns: Sequence[str]
) -> DataFrame:
    """Extract columns from ``cells`` using ``positions``, parsing measures as doubles."""

    def cell_at(position: Column) -> Column:
        cell = F.get("cells", position)
        return F.when(is_present(cell), cell)

    def parse_value(index: int, name: str) -> Column:
        value = F.col("values")[index]
        if is_carried(name) and (holds_money(name) or holds_margin(name)):
            number = money(value) if holds_money(name) else margin(value)
            return F.when(F.col("positions")[index] >= 0, number)
        return parse_plain_number(value) if name in MEASURE_COLUMNS else value

    aligned = rows.select(
        *keep_columns, "positions", F.transform("positions", cell_at).alias("values")
    )
    names = enumerate([*SHEET_COLUMNS, *extra_columns])
    return aligned.select(
        *keep_columns, *(parse_value(index, name).alias(name) for index, name in names)
    )
