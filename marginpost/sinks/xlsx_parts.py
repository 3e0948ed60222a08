"""Static XLSX package parts shared by every recipient's workbook."""

from __future__ import annotations

from collections.abc import Sequence
from xml.sax.saxutils import quoteattr

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'

# ECMA-376 namespaces and content types.
SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
XLSX_CONTENT_TYPE = f"{_CONTENT_TYPE_PREFIX}.sheet"

# Indexes into the cell formats (cellXfs) below.
PLAIN_STYLE, HEADER_STYLE, FIGURE_STYLE, DATE_STYLE = range(4)
# Date cells store the number of days since this date.
EXCEL_EPOCH = "1899-12-30"

# Headers are bold white on dark green, numbers are right-aligned, and dates use mm/dd/yyyy.
_STYLES_XML = (
    f'<styleSheet xmlns="{SHEET_NAMESPACE}">'
    '<numFmts count="1"><numFmt numFmtId="164" formatCode="mm/dd/yyyy"/></numFmts>'
    '<fonts count="2"><font><sz val="11"/><name val="Calibri"/></font>'
    '<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font></fonts>'
    '<fills count="3"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill>'
    '<fill><patternFill patternType="solid"><fgColor rgb="FF006400"/></patternFill></fill></fills>'
    '<borders count="1"><border/></borders>'
    '<cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="4"><xf xfId="0"/>'
    '<xf xfId="0" fontId="1" fillId="2" applyFont="1" applyFill="1" applyAlignment="1">'
    '<alignment horizontal="left"/></xf>'
    '<xf xfId="0" applyAlignment="1"><alignment horizontal="right"/></xf>'
    '<xf xfId="0" numFmtId="164" applyNumberFormat="1"/></cellXfs>'
    '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles>'
    "</styleSheet>"
)


def sheet_member_name(sheet_no: int) -> str:
    """Return the archive member name for a 1-based sheet number."""
    return f"xl/worksheets/sheet{sheet_no}.xml"


def column_letters(column_no: int) -> str:
    """Convert a 1-based column number to Excel letters, e.g. 1 to 'A' and 27 to 'AA'."""
    quotient, remainder = divmod(column_no - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


def build_static_members(sheet_names: Sequence[str]) -> dict[str, str]:
    """Return the XML of every archive member except the worksheets, keyed by member name."""
    sheet_numbers = range(1, len(sheet_names) + 1)
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="rId{i}"/>'
        for i, name in zip(sheet_numbers, sheet_names)
    )
    parts = {sheet_member_name(i): "worksheet" for i in sheet_numbers} | {
        "xl/styles.xml": "styles"
    }
    overrides = "".join(
        f'<Override PartName="/{member}" ContentType="{_CONTENT_TYPE_PREFIX}.{part_type}+xml"/>'
        for member, part_type in ({"xl/workbook.xml": "sheet.main"} | parts).items()
    )
    members = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types"><Default Extension="rels" '
            'ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            f'<Default Extension="xml" ContentType="application/xml"/>{overrides}</Types>'
        ),
        "_rels/.rels": _relationships_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            {
                member.removeprefix("xl/"): part_type
                for member, part_type in parts.items()
            }
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/workbook.xml": (
            f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets></workbook>"
        ),
    }
    return {name: XML_DECLARATION + text for name, text in members.items()}


def _relationships_xml(types_by_target: dict[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{i}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for i, (target, rel_type) in enumerate(types_by_target.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">{entries}</Relationships>'
