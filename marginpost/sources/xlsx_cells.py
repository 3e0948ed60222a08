"""Parse XLSX files into rows of cell text, the only ingestion step Spark cannot do natively."""

from __future__ import annotations

import io
import posixpath
import re
from collections import deque
from collections.abc import Iterator
from itertools import islice
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from marginpost.scale.parallel import register_module_by_value, repartition_if_few_files

register_module_by_value(__name__)

_ROW_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "sheet_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
        "file_path": pa.string(),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 5_000
_BYTES_PER_READ = 1 << 20
_MAX_ROWS, _MAX_COLUMNS = 1_048_576, 16_384
# Matches _xHHHH_ escapes. Lone surrogates are not valid characters, so they stay escaped.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def sheet_rows(files: DataFrame) -> DataFrame:
    """Return the rows of each file's first sheet as string arrays indexed by column.

    Every file yields exactly one row 1, which also holds its ``file_path`` and any ``error``.
    Sheets are streamed, so a corrupt file may yield other rows before the error is detected.
    Evaluate the result under ``small_batches``, or each worker loads thousands of files at once.
    """
    files = repartition_if_few_files(
        files.select("file_id", "file_path", "file_bytes"), "file_id"
    )
    return files.mapInArrow(_unpack_batches, from_arrow_schema(_ROW_SCHEMA))


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in zip(*batch.columns))
    rows = (
        row
        for file in files
        for row in _parse_workbook(*(value.as_py() for value in file))
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk)), schema=_ROW_SCHEMA)


def _parse_workbook(file_id: int, file_path: str, file_bytes: bytes) -> Iterator[tuple]:
    headers, error = [], None
    try:
        with ZipFile(io.BytesIO(file_bytes)) as archive:
            sheets, string_parts = locate_workbook_parts(archive)
            first_sheet = list(sheets.values())[0]
            for sheet_row, cells, is_number in iter_sheet_rows(
                archive, first_sheet, string_parts
            ):
                if sheet_row == 1:
                    headers = cells
                else:
                    yield file_id, sheet_row, cells, is_number, None, None
            for member in set(archive.namelist()) - {first_sheet, *string_parts}:
                deque(iter_member_chunks(archive, member), maxlen=0)
    except MemoryError:
        raise
    except Exception as exc:
        # Decompressors and parsers raise many exception types; one bad file must not fail the rest.
        error = f"Cannot read {file_path}: {exc!r}"
    yield file_id, 1, headers, None, file_path, error


def iter_member_chunks(archive: ZipFile, member: str) -> Iterator[bytes]:
    """Yield a ZIP member's content in chunks. Reading to the end verifies its checksum."""
    with archive.open(member) as stream:
        while chunk := stream.read(_BYTES_PER_READ):
            yield chunk


def iter_sheet_rows(
    archive: ZipFile, sheet: str, string_parts: list[str]
) -> Iterator[tuple[int, list, list]]:
    """Yield each row's number, cell texts and flags marking the cells stored as numbers."""
    shared_strings = [
        _parse_rich_text(item, namespace)
        for member in string_parts
        for item, namespace in _iter_elements(archive, member, "si")
    ]
    sheet_row = 0
    for row, namespace in _iter_elements(archive, sheet, "row"):
        sheet_row = int(row.get("r", sheet_row + 1))
        if not 0 < sheet_row <= _MAX_ROWS:
            raise ValueError(f"A sheet has no row {sheet_row}")
        texts, numeric_columns, column = {}, set(), 0
        for cell in row.findall(namespace + "c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            texts[column] = _parse_cell_text(cell, namespace, shared_strings)
            if cell.get("t", "n") == "n":
                numeric_columns.add(column)
        columns = range(1, max(texts, default=0) + 1)
        yield sheet_row, [texts.get(i) for i in columns], [
            i in numeric_columns for i in columns
        ]


def locate_workbook_parts(archive: ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return the ZIP paths of the sheets (by name, in tab order) and shared string tables."""
    (workbook,) = _read_relationships(archive, "", "officeDocument").values()
    worksheets = _read_relationships(archive, workbook, "worksheet")
    sheets = {
        sheet.get("name", value): worksheets[value]
        for sheet in fromstring(archive.read(workbook)).iterfind("{*}sheets/{*}sheet")
        for name, value in sheet.items()
        if name.endswith("}id") and value in worksheets
    }
    return sheets, list(
        _read_relationships(archive, workbook, "sharedStrings").values()
    )


def _read_relationships(archive: ZipFile, member: str, kind: str) -> dict[str, str]:
    """Return the target paths of a member's relationships of the given type, keyed by id."""
    folder, name = posixpath.split(member)
    relationships = fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    targets = {
        rel.attrib["Id"]: posixpath.join(folder, rel.attrib["Target"])
        for rel in relationships
        if rel.attrib["Type"].endswith(f"/{kind}")
    }
    return {
        key: posixpath.normpath(target).lstrip("/") for key, target in targets.items()
    }


def _iter_elements(
    archive: ZipFile, member: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Yield each XML element matching ``tag`` with its namespace, clearing it after use."""
    tag_suffix = "}" + tag
    with archive.open(member) as stream:
        for _, element in iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element, element.tag.removesuffix(tag)
                element.clear()


def _parse_cell_text(
    cell: Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext(namespace + "v")
    if cell_type == "inlineStr":
        return "".join(
            _parse_rich_text(text, namespace) for text in cell.findall(namespace + "is")
        )
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return _unescape_text(value) if cell_type == "str" else value


def _parse_rich_text(text: Element, namespace: str) -> str:
    """Concatenate a string element's text and rich text runs, excluding phonetic hints."""
    parts = (text, *text.findall(namespace + "r"))
    return _unescape_text("".join(part.findtext(namespace + "t", "") for part in parts))


def _unescape_text(text: str) -> str:
    return (
        _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_column_number(address: str) -> int:
    """Return a cell address's 1-based column number (28 for 'AB7'), or 0 for an empty address."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _MAX_COLUMNS:
        raise ValueError(f"A sheet has no cell {address}")
    return number
