"""Column expressions for rendering HTML tables."""

from __future__ import annotations

import html
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marginpost.functions.text import concat_text

_STYLE = (
    "<style>"
    ".figures{border-collapse:collapse;text-align:right}"
    ".figures td,.figures th{border:1px solid #bbb;padding:2px 8px}"
    ".figures tr :first-child{text-align:left}"
    "</style>"
)


def table_row(cells: Sequence[Column], bold: bool = False) -> Column:
    """Render a ``<tr>`` from already escaped cells, skipping nulls."""
    start, end = ("<td><b>", "</b></td>") if bold else ("<td>", "</td>")
    return concat_text(f"<tr>{start}", F.concat_ws(end + start, *cells), f"{end}</tr>")


def concat_sorted_rows(
    row: Column, order_by: Sequence[Column | str], where: Column
) -> Column:
    """Aggregate the rows matching ``where`` into one string, sorted in ascending order."""
    entries = F.collect_list(F.when(where, F.struct(*order_by, row.alias("markup"))))
    return F.array_join(F.sort_array(entries)["markup"], "")


def table(title: str, headers: Sequence[str], rows: Column | str) -> Column:
    """Wrap rendered rows in a titled table, keeping the header if ``rows`` is null or empty."""
    header_cells = "".join(f"<th>{html.escape(header)}</th>" for header in headers)
    return concat_text(
        f'<h3>{html.escape(title)}</h3><table class="figures">',
        f"<thead><tr>{header_cells}</tr></thead><tbody>",
        F.coalesce(rows, F.lit("")),
        "</tbody></table>",
    )


def html_document(*parts: Column) -> Column:
    """Render a complete HTML document, including the table styles."""
    return concat_text(f"<html><head>{_STYLE}</head><body>", *parts, "</body></html>")
