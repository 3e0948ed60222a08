"""Build one XLSX workbook per recipient, generating the sheet XML with column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce
from xml.sax.saxutils import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.display import parse_date_text
from marginpost.functions.numbers import total
from marginpost.functions.text import escape_markup, concat_text
from marginpost.operators.sheets import Sheet, column_widths
from marginpost.scale.joins import LookupTable
from marginpost.scale.parallel import run_concurrently
from marginpost.scale.staging import stage_measured
from marginpost.schema import (
    MAX_SHEET_ROWS,
    column,
    header_of,
    holds_margin,
    holds_money,
)
from marginpost.sinks import xlsx_parts
from marginpost.sinks.archives import with_archives

# Freeze the header row and the first six columns of detail sheets.
_FROZEN_PANES = (
    '<sheetViews><sheetView workbookViewId="0"><pane xSplit="6" ySplit="1" topLeftCell="G2" '
    'activePane="bottomRight" state="frozen"/></sheetView></sheetViews>'
)
_CELL_END = "</t></is></c>"
# XLSX escapes these as _xHHHH_: characters illegal in XML, and text that looks like an escape.
_NEEDS_ESCAPE_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]|_x\p{XDigit}{4}_"


def build_workbooks(
    sheets: Sequence[Sheet], recipients: DataFrame, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Add each recipient's ``workbook`` and its per-sheet row counts, ``sheet_rows``.

    If a sheet exceeds ``max_rows`` rows, the workbook is null and flagged ``too_large``, and the
    report is served from its stored tables. Pass materialized sheets, as they are read twice.
    """
    emails = recipients.select("recipient_email")
    exceeds_limit = F.col("n_rows") > max_rows
    stage_profiles = partial(
        stage_measured, _profile_sheets(sheets, emails), long=F.count_if(exceeds_limit)
    )
    steps = [
        stage_profiles,
        *(partial(_body_fragments, sheet, sheet.rows) for sheet in sheets),
    ]
    (profiles, metrics), *bodies = run_concurrently(recipients.sparkSession, steps)
    if metrics["long"]:
        oversized = LookupTable(
            profiles.filter(exceeds_limit).select("recipient_email"),
            ["recipient_email"],
        )
        rows_within_limit = (
            oversized.join(sheet.rows, "row_no", "left_anti") for sheet in sheets
        )
        bodies = map(_body_fragments, sheets, rows_within_limit)

    fragments = [_static_fragments(sheets, emails)]
    for sheet_no, (sheet, body) in enumerate(zip(sheets, bodies), 1):
        profile = profiles.filter(F.col("sheet") == sheet.name)
        sheet_xml = body.unionByName(_wrapper_fragments(sheet, profile))
        fragments.append(
            sheet_xml.withColumn(
                "member", F.lit(xlsx_parts.sheet_member_name(sheet_no))
            )
        )
    row_counts = F.array(
        *(total("n_rows", F.col("sheet") == sheet.name) for sheet in sheets)
    )
    sizes = profiles.groupBy("recipient_email").agg(
        row_counts.alias("sheet_rows"), F.bool_or(exceeds_limit).alias("too_large")
    )
    recipients_with_sizes = recipients.drop("too_large").join(sizes, "recipient_email")
    all_fragments = reduce(DataFrame.unionByName, fragments)
    return with_archives(
        recipients_with_sizes, all_fragments, "recipient_email", "workbook"
    )


def _profile_sheets(sheets: Sequence[Sheet], emails: DataFrame) -> DataFrame:
    """Compute the row count and column widths for each recipient and sheet."""
    # Add an all-null row per recipient so that empty sheets still get their header widths.
    profiles = (
        sheet.rows.unionByName(emails, allowMissingColumns=True)
        .groupBy("recipient_email", F.lit(sheet.name).alias("sheet"))
        .agg(
            F.count("row_no").alias("n_rows"),
            column_widths(sheet.columns).alias("widths"),
        )
        for sheet in sheets
    )
    return reduce(DataFrame.unionByName, profiles)


def _static_fragments(sheets: Sequence[Sheet], emails: DataFrame) -> DataFrame:
    members = xlsx_parts.build_static_members([sheet.name for sheet in sheets])
    xml_by_member = F.map_from_arrays(
        F.lit(list(members)), F.lit(list(members.values()))
    )
    return emails.select(
        "*",
        F.explode(xml_by_member).alias("member", "text"),
        F.lit(0).alias("position"),
    )


def _body_fragments(sheet: Sheet, rows: DataFrame) -> DataFrame:
    """Render each row as a ``<row>``, omitting null cells. All but date columns become text."""
    sheet_row = F.col("sheet_row")
    cell_end = F.lit(_CELL_END)
    cells, free_text = [], []
    for column_no, name in enumerate(sheet.columns, 1):
        if name in sheet.dates:
            cells.append(_date_cell(column_no, sheet_row, parse_date_text(name)))
            continue
        if holds_money(name) or holds_margin(name):
            style = xlsx_parts.FIGURE_STYLE
            text = column(name)
        else:
            style = xlsx_parts.PLAIN_STYLE
            text = escape_markup(name)
            free_text.append(column(name))
        before_row, after_row = _cell_start(column_no, style)
        cells.append(concat_text(before_row, sheet_row, after_row, text, cell_end))
    return (
        rows.withColumn("sheet_row", (F.col("row_no") + 1).cast("string"))
        .select(
            "recipient_email",
            F.col("row_no").alias("position"),
            concat_text(
                '<row r="', sheet_row, '">', F.concat_ws("", *cells), "</row>"
            ).alias("xml"),
            _is_xml_safe(F.concat_ws(" ", *free_text)).alias("is_ordinary"),
        )
        .withColumn(
            "text",
            F.when(F.col("is_ordinary"), F.col("xml")).otherwise(
                _escape_special_chars("xml")
            ),
        )
        .drop("xml", "is_ordinary")
    )


def _wrapper_fragments(sheet: Sheet, profile: DataFrame) -> DataFrame:
    """Build the XML before and after a sheet's data rows. An empty summary sheet is left blank."""
    last_row = F.col("n_rows") + 1
    width_xml = '<col min="%1$d" max="%1$d" width="%2$d" customWidth="1"/>'
    widths = F.transform(
        "widths", lambda width, i: F.format_string(width_xml, i + 1, width)
    )
    opening = (
        f'{xlsx_parts.XML_DECLARATION}<worksheet xmlns="{xlsx_parts.SHEET_NAMESPACE}">'
    )
    prefix = concat_text(
        f"{opening}{'' if sheet.is_summary else _FROZEN_PANES}<cols>",
        F.array_join(widths, ""),
        "</cols><sheetData>",
        _escape_special_chars(F.lit(_header_row(sheet))),
    )
    suffix = concat_text(
        f'</sheetData><autoFilter ref="A1:{xlsx_parts.column_letters(len(sheet.columns))}',
        last_row.cast("string"),
        '"/></worksheet>',
    )
    # Data rows occupy positions 1 to n, so the prefix sorts first and the suffix last.
    wrapper = F.create_map(F.lit(0), prefix, last_row, suffix)
    if sheet.is_summary:
        blank = F.create_map(F.lit(0), F.lit(f"{opening}<sheetData/></worksheet>"))
        wrapper = F.when(F.col("n_rows") == 0, blank).otherwise(wrapper)
    return profile.select(
        "recipient_email", F.explode(wrapper).alias("position", "text")
    )


def _header_row(sheet: Sheet) -> str:
    cells = []
    for column_no, name in enumerate(sheet.columns, 1):
        before_row, after_row = _cell_start(column_no, xlsx_parts.HEADER_STYLE)
        cells.append(f"{before_row}1{after_row}{escape(header_of(name))}{_CELL_END}")
    return f'<row r="1">{"".join(cells)}</row>'


def _cell_start(column_no: int, style: int) -> tuple[str, str]:
    """Return a cell's opening markup as the parts before and after its row number."""
    letters = xlsx_parts.column_letters(column_no)
    return (
        f'<c r="{letters}',
        f'" s="{style}" t="inlineStr"><is><t xml:space="preserve">',
    )


def _date_cell(column_no: int, sheet_row: Column, date: Column) -> Column:
    serial = F.datediff(date, F.lit(xlsx_parts.EXCEL_EPOCH)).cast("string")
    start = f'<c r="{xlsx_parts.column_letters(column_no)}'
    return concat_text(
        start, sheet_row, f'" s="{xlsx_parts.DATE_STYLE}"><v>', serial, "</v></c>"
    )


def _is_xml_safe(text: Column) -> Column:
    """Cheaply check whether text can skip ``_escape_special_chars``, as nearly all text can."""
    return text.rlike(r"\A[ -\x{D7FF}]*+\z") & ~text.contains("_x")


def _escape_special_chars(xml: Column | str) -> Column:
    """Escape characters in the markup that would be rejected or altered when it is parsed."""

    def escape_first_char(part: Column) -> Column:
        escaped = F.concat(
            F.format_string("_x%04X_", F.ascii(part)), F.substr(part, F.lit(2))
        )
        return F.when(part.rlike(rf"\A(?:{_NEEDS_ESCAPE_PATTERN})"), escaped).otherwise(
            part
        )

    parts = F.transform(F.split(xml, f"(?={_NEEDS_ESCAPE_PATTERN})"), escape_first_char)
    return F.replace(F.array_join(parts, ""), F.lit("\r"), F.lit("&#13;"))
