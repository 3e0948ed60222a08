"""Read and validate stored report workbooks on the executors."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from xml.parsers.expat import ParserCreate
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marginpost.scale.joins import LookupTable
from marginpost.scale.parallel import register_module_by_value
from marginpost.scale.staging import stage
from marginpost.scale.tuning import get_shuffle_partitions
from marginpost.schema import REPORTED_CATEGORIES
from marginpost.sinks.files import resolve_file_system
from marginpost.sources.xlsx_cells import iter_member_chunks, locate_workbook_parts

register_module_by_value(__name__)

_INSPECTION_SCHEMA = pa.schema(
    {
        "attachment_path": pa.string(),
        "status": pa.string(),
        "attached_lines": pa.int64(),
        "error": pa.string(),
    }
)
_BLOCK_SCHEMA = pa.schema(
    {
        "recipient_email": pa.string(),
        "sheet_name": pa.string(),
        "block_no": pa.int64(),
        "xml": pa.string(),
    }
)
# Matches a cell written by ``sinks.workbooks``. Groups: column letters, "v" if numeric, content.
_CELL_PATTERN = r'<c r="([A-Z]+)\d+" s="\d+"(?:><(v)>| t="inlineStr"><is><t xml:space="preserve">)([^<]*)</'
_CHARACTER_ESCAPE_PATTERN = r"_x(?![Dd][89A-Fa-f])(\p{XDigit}{4})_"
# The ampersand must come last to avoid double unescaping.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&#13;": "\r", "&amp;": "&"}
_ROW_TAG = re.compile(rb"<(?:\w+:)?row[\s/>]")


def inspect_attachments(messages: DataFrame) -> DataFrame:
    """Validate the file at each distinct ``attachment_path``, reading it in chunks.

    ``status`` is 'intact' if every member's checksum matches, all XML is well-formed, and the
    Basement and Attic sheets exist; ``attached_lines`` is then their total data row count.
    Otherwise ``status`` is 'file_absent' or 'file_damaged', with details in ``error``.
    """

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                row | _inspect_attachment(row["attachment_path"])
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(results, _INSPECTION_SCHEMA)

    paths = messages.select("attachment_path").dropna()
    distinct_paths = paths.repartition(
        get_shuffle_partitions(paths.sparkSession), "attachment_path"
    ).distinct()
    return distinct_paths.mapInArrow(
        inspect_batches, from_arrow_schema(_INSPECTION_SCHEMA)
    )


def read_detail_cells(files: DataFrame) -> DataFrame:
    """Read the populated cells of the Basement and Attic sheets in each recipient's ``file_path``.

    One task unzips each file, then its rows are repartitioned in blocks and parsed in parallel.
    Files must be unmodified ``build_workbooks`` output; other markup raises an error. Recipients
    without a file produce no cells; ``too_large`` or ``error`` in ``files`` gives the reason.

    Returns:
        ``recipient_email``, ``sheet_name``, ``row_no`` (1-based, excluding the header row),
        ``header``, the stored ``text``, and an ``is_number`` flag.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                for block in _iter_row_blocks(**file):
                    yield pa.record_batch(
                        [[value] for value in block], schema=_BLOCK_SCHEMA
                    )

    sheet_keys = ["recipient_email", "sheet_name"]
    num_partitions = get_shuffle_partitions(files.sparkSession)
    paths = files.select("recipient_email", "file_path").dropna()
    blocks = paths.repartition(num_partitions, "file_path").mapInArrow(
        read_batches, from_arrow_schema(_BLOCK_SCHEMA)
    )
    rows = stage(
        _parse_rows(blocks.repartition(num_partitions, *sheet_keys, "block_no"))
    )
    is_header = F.col("row_no") == 0
    header_map = F.map_from_arrays("letters", "text")
    headers = LookupTable(
        rows.where(is_header).select(*sheet_keys, header_map.alias("headers")),
        sheet_keys,
    )
    lines = headers.join(rows.where(~is_header), "row_no").withColumn(
        "header", F.transform("letters", lambda letters: F.col("headers")[letters])
    )
    return lines.select(
        *sheet_keys, "row_no", F.inline(F.arrays_zip("header", "text", "is_number"))
    )


@contextmanager
def _open_archive(path: str) -> Iterator[ZipFile]:
    fs, fs_path = resolve_file_system(quote(path, safe=":/@"))
    with fs.open_input_file(fs_path) as file, ZipFile(file) as archive:
        yield archive


def _iter_row_blocks(recipient_email: str, file_path: str) -> Iterator[tuple]:
    """Yield the detail sheets' XML in numbered blocks that end on row boundaries."""
    with _open_archive(file_path) as archive:
        sheets, _ = locate_workbook_parts(archive)
        for name in REPORTED_CATEGORIES:
            block_no, remainder = 0, b""
            for chunk in iter_member_chunks(archive, sheets[name]):
                rows, end_tag, remainder = (remainder + chunk).rpartition(b"</row>")
                if end_tag:
                    block_no += 1
                    yield recipient_email, name, block_no, (rows + end_tag).decode()
            if not block_no:
                raise ValueError(f"The {name} sheet of {file_path} has no header row")


def _parse_rows(blocks: DataFrame) -> DataFrame:
    """Parse XML blocks into ``row_no`` and arrays of cell ``letters``, ``text``, ``is_number``."""
    rows = blocks.withColumn("xml", F.explode(F.split("xml", "</row>"))).where(
        "xml != ''"
    )
    letters, cell_types, texts = (
        F.regexp_extract_all("xml", F.lit(_CELL_PATTERN), i) for i in (1, 2, 3)
    )
    sheet_row = F.regexp_extract("xml", r'<row r="(\d+)"', 1)
    is_valid = (sheet_row != "") & (
        F.size(letters) == F.regexp_count("xml", F.lit(r"<c[\s/>]"))
    )
    markup_error = F.raise_error(
        F.concat(F.lit("Unknown markup in the report of "), "recipient_email")
    )
    return rows.select(
        "recipient_email",
        "sheet_name",
        F.when(is_valid, sheet_row.cast("long") - 1)
        .otherwise(markup_error)
        .alias("row_no"),
        letters.alias("letters"),
        F.transform(texts, _unescape_text).alias("text"),
        F.transform(cell_types, lambda cell_type: cell_type == "v").alias("is_number"),
    )


def _unescape_text(text: Column) -> Column:
    """Decode XML entities and _xHHHH_ escapes in a cell's text."""

    def append_decoded_char(part: Column, code: Column) -> Column:
        return F.concat_ws("", part, F.decode(F.unhex(code), "UTF-16BE"))

    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    codes = F.regexp_extract_all(text, F.lit(_CHARACTER_ESCAPE_PATTERN), 1)
    parts = F.zip_with(
        F.split(text, _CHARACTER_ESCAPE_PATTERN), codes, append_decoded_char
    )
    return F.when(text.contains("_x"), F.array_join(parts, "")).otherwise(text)


def _inspect_attachment(path: str) -> dict:
    try:
        with _open_archive(path) as archive:
            sheets, _ = locate_workbook_parts(archive)
            row_counts = {
                member: _validate_and_count_rows(archive, member)
                for member in archive.namelist()
            }
        line_count = sum(
            max(0, row_counts[sheets[name]] - 1) for name in REPORTED_CATEGORIES
        )
        return {"status": "intact", "attached_lines": line_count}
    except FileNotFoundError as error:
        return {"status": "file_absent", "error": str(error)}
    except Exception as exc:
        # Exception types vary by decompressor and parser, and one bad file must not fail the rest.
        return {"status": "file_damaged", "error": repr(exc)}


def _validate_and_count_rows(archive: ZipFile, member: str) -> int:
    """Validate an archive member and count its sheet rows without building an element tree."""
    parser = ParserCreate() if member.endswith((".xml", ".rels")) else None
    count, partial_tag = 0, b""
    for chunk in iter_member_chunks(archive, member):
        if parser:
            parser.Parse(chunk)
            complete_tags, bracket, remainder = (partial_tag + chunk).rpartition(b"<")
            count = count + len(_ROW_TAG.findall(complete_tags))
            partial_tag = bracket + remainder
    if parser:
        parser.Parse(b"", True)
    return count
