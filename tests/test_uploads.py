"""Round-trip test from sample uploads to rep workbooks, checked against a Python reference."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, timedelta
from zipfile import BadZipFile

import pyarrow.parquet as pq

from marginpost.queries.reports import upload_columns_round_trip
from marginpost.schema import (
    HEADER_TO_COLUMN,
    MEASURE_COLUMNS,
    holds_margin,
    holds_money,
)
from marginpost.sources.grid import MISSING_MARKERS
from tests import xlsx
from tests.builders import values

SORT_COLUMN_BY_CATEGORY = {"Basement": "opp_to_floor", "Attic": "gross_sales"}


def number(text: str | None) -> float:
    is_numeric = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text or "", re.ASCII
    )
    return float(text) if is_numeric and abs(float(text)) < 1e15 else 0


def parse_typed_cell(header: str, text: str | None, is_numeric: bool) -> tuple:
    if header in HEADER_TO_COLUMN:
        is_date = header == "Last Trans. Date" and is_numeric and text
        return (
            date(1899, 12, 30) + timedelta(float(text)) if is_date else None,
            None,
            None,
        )
    if holds_money(header):
        return None, round(number(text)), None
    if holds_margin(header):
        return None, round(number(text) * 1000) / 1000, None
    return None, None, text


def expected_cells(data_dir: str) -> list[tuple]:
    lines_by_sheet = defaultdict(list)
    for file in pq.read_table(f"{data_dir}/workbook_files.parquet").to_pylist():
        try:
            sheet, *_ = xlsx.read_sheet_elements(file["file_bytes"]).values()
        except BadZipFile:
            continue
        numeric_refs = {
            cell.get("r")
            for cell in sheet.iterfind(".//{*}c")
            if cell.get("t", "n") == "n"
        }
        rows = {
            row_no: {
                letter: text
                for letter, text in cells.items()
                if text not in MISSING_MARKERS
            }
            for row_no, cells in xlsx.read_cell_texts(sheet).items()
        }
        headers = list(reversed(rows.pop(1).items()))
        letter_by_header = {header: letter for letter, header in headers}
        letter_by_column = {
            HEADER_TO_COLUMN.get(header): letter for letter, header in headers
        }
        for row_no, cells in (
            rows.items() if letter_by_column.keys() & MEASURE_COLUMNS else ()
        ):
            line = defaultdict(
                lambda: None,
                {name: cells.get(letter) for name, letter in letter_by_column.items()},
            )
            if (
                line["manager_email"]
                and line["rep_email"]
                and line["category"] in SORT_COLUMN_BY_CATEGORY
            ):
                sort_key = (
                    -round(number(line[SORT_COLUMN_BY_CATEGORY[line["category"]]])),
                    file["file_id"],
                    row_no,
                )
                typed_cells = {
                    header: parse_typed_cell(
                        header, cells.get(letter), f"{letter}{row_no}" in numeric_refs
                    )
                    for header, letter in letter_by_header.items()
                }
                lines_by_sheet[line["rep_email"], line["category"]].append(
                    (sort_key, typed_cells)
                )
    return sorted(
        (*sheet_key, row_no, header, *cell)
        for sheet_key, lines in lines_by_sheet.items()
        for row_no, (_, typed_cells) in enumerate(sorted(lines), 1)
        for header, cell in typed_cells.items()
        if cell != (None, None, None)
    )


def test_sample_upload_dates_and_extra_columns_round_trip(spark, sample_dir):
    assert values(upload_columns_round_trip(spark, sample_dir), "*") == expected_cells(
        sample_dir
    )
