"""Standalone XLSX helpers, so the library's reader and writer can be tested independently."""

from __future__ import annotations

import io
import re
from datetime import date, timedelta
from xml.etree.ElementTree import Element, fromstring
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZIP_LZMA, ZipFile

from marginpost.schema import SOURCE_HEADERS

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def workbook(sheet_data: str, shared: str = "", method: int = ZIP_DEFLATED) -> bytes:
    """Build a workbook with `sheet_data` in its first tab. A decoy sheet comes first in the ZIP."""

    def render_relationships(*targets: tuple[str, str]) -> str:
        entries = "".join(
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{entries}</Relationships>"

    def render_sheet(rows_xml: str) -> str:
        return f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'

    members = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/_rels/workbook.xml.rels": render_relationships(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/data.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet name="Data" sheetId="2" r:id="r1"/><sheet name="Notes" sheetId="1" r:id="r0"/>'
            "</sheets></workbook>"
        ),
        "xl/worksheets/sheet1.xml": render_sheet(
            make_inline_string_rows([["Category"], ["Decoy"]])
        ),
        "xl/worksheets/data.xml": render_sheet(sheet_data),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{shared}</sst>',
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", method) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_corrupt_lzma_workbook() -> bytes:
    """Build a workbook with corruption that only the LZMA decompressor detects."""
    content = workbook(make_inline_string_rows([["Category"]]), method=ZIP_LZMA)
    return content[:50] + b"\xff" * 20 + content[70:]


def make_inline_string_rows(rows: list[list[str | None]]) -> str:
    """Render rows as inline-string XML without explicit row or cell references."""

    def render_cell(text: str | None) -> str:
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(render_cell, row))}</row>" for row in rows)


def make_extract_workbook(lines: list[dict], without: tuple[str, ...] = ()) -> bytes:
    """Build a workbook of `lines` with source headers, omitting the columns in `without`."""
    columns = [name for name in SOURCE_HEADERS if name not in without]
    rows = [[line.get(name) for name in columns] for line in [SOURCE_HEADERS, *lines]]
    return workbook(make_inline_string_rows(rows))


def read_sheet_elements(content: bytes) -> dict[str, Element]:
    """Return sheet XML by name, in tab order. Every ZIP member must be intact and well-formed."""
    archive = ZipFile(io.BytesIO(content))
    parts = {name: fromstring(archive.read(name)) for name in archive.namelist()}
    targets = {
        rel.get("Id"): rel.get("Target") for rel in parts["xl/_rels/workbook.xml.rels"]
    }
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    sheets = {
        tab.get("name"): parts["xl/" + targets[tab.get(f"{{{_RELATIONSHIPS_NS}}}id")]]
        for tab in parts["xl/workbook.xml"].iterfind(".//{*}sheet")
    }
    for sheet in sheets.values():
        for value in sheet.iterfind(".//{*}c[@t='s']/{*}v"):
            value.text = shared_strings[int(value.text)]
    return sheets


def read_cell_texts(sheet: Element) -> dict[int, dict[str, str]]:
    """Return the text of each non-error cell, keyed by row number and column letters."""

    def decode_cell(cell: Element) -> str:
        raw_text = cell.findtext("{*}v") or "".join(
            t.text or "" for t in cell.iterfind(".//{*}t")
        )
        return re.sub(
            "_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), raw_text
        )

    return {
        int(row.get("r")): {
            cell.get("r").removesuffix(row.get("r")): decode_cell(cell)
            for cell in row
            if cell.get("t") != "e"
        }
        for row in sheet.iterfind(".//{*}row")
    }


def read_tables(content: bytes) -> dict[str, list[list[str | None]]]:
    """Return each sheet as text rows with formatted dates. Row numbers must be consecutive."""
    styles = fromstring(ZipFile(io.BytesIO(content)).read("xl/styles.xml"))
    date_format_id = styles.find(".//{*}numFmt[@formatCode='mm/dd/yyyy']").get(
        "numFmtId"
    )
    date_style_index = [
        style.get("numFmtId") for style in styles.find("{*}cellXfs")
    ].index(date_format_id)
    tables = {}
    for name, sheet in read_sheet_elements(content).items():
        for value in sheet.iterfind(f".//{{*}}c[@s='{date_style_index}']/{{*}}v"):
            value.text = f"{date(1899, 12, 30) + timedelta(int(value.text)):%m/%d/%Y}"
        rows = read_cell_texts(sheet)
        assert list(rows) == list(range(1, len(rows) + 1))
        tables[name] = [
            [row.get(letters) for letters in rows[1]] for row in rows.values()
        ]
    return tables
