"""Tests for reading workbooks, CSV exports and tables. The corrupt files are synthetic."""

from __future__ import annotations

import re
from datetime import date, timedelta
from zipfile import ZIP_STORED, BadZipFile

import pyarrow.parquet as pq
import pytest

from marginpost.operators.directory import MANAGER
from marginpost.queries.intake import scan_workbooks
from marginpost.schema import (
    HEADER_TO_COLUMN,
    MEASURE_COLUMNS,
    SHEET_COLUMNS,
    SchemaError,
)
from marginpost.sources import xlsx_cells
from marginpost.sources.csv_exports import read_csv_lines, read_csv_exports
from marginpost.sources.extracts import read_extract
from marginpost.sources.grid import MISSING_MARKERS
from marginpost.sources.tables import read_table
from marginpost.sources.workbooks import (
    read_workbooks,
    validate_workbooks,
    read_workbook_files,
)
from tests import xlsx
from tests.builders import (
    assert_same_rows,
    make_line,
    collect_records,
    make_uploads_df,
    values,
)


def test_arrow_batch_size_is_limited_when_reading_uploads(spark, monkeypatch):
    original_unpack = xlsx_cells._unpack_batches

    def unpack_with_size_limit(batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise MemoryError(f"A batch holds {batch.num_rows} files")
            yield from original_unpack([batch])

    monkeypatch.setattr(xlsx_cells, "_unpack_batches", unpack_with_size_limit)
    rows = xlsx.make_inline_string_rows(
        [["Opp to Floor", "Item Desc"], ["1", "x" * 30_000]]
    )
    files_df = make_uploads_df(
        spark, *[xlsx.workbook(rows, method=ZIP_STORED)] * 200
    ).coalesce(1)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    assert read_workbooks(files_df).lines.count() == 200
    assert validate_workbooks(files_df).filter("data_rows = 1").count() == 200
    assert spark.conf.get(config_key) == original_value


def test_reads_all_cell_types_from_first_sheet(spark):
    headers = [
        "Opp to Floor",
        None,
        "Item Desc",
        "Last Trans. Date",
        "$ Opp to Floor",
        "Remark",
    ]
    shared_strings = (
        '<si><r><t xml:space="preserve"> Box </t></r><r><t>&amp; 薄型</t></r>'
        "<rPh><t>hint</t></rPh></si><si><t>N/A</t></si><si><t>45000</t></si>"
    )
    rows = xlsx.make_inline_string_rows([headers]) + (
        '<row r="2"><c r="A2"><f>1+1</f><v>2.5</v></c><c r="C2" t="s"><v>0</v></c>'
        '<c r="D2"><v>45725.9</v></c><c r="E2"><v>999</v></c></row>'
        '<row r="5"><c r="A5" t="s"><v>2</v></c><c r="C5"><v>1.50</v></c>'
        '<c r="D5" t="s"><v>2</v></c></row>'
        '<row r="6"><c r="A6" t="e"><v>#REF!</v></c><c r="C6" t="s"><v>1</v></c><c r="D6"/></row>'
        '<row><c t="str"><v>12%</v></c><c/><c t="str"><v>a_x000D_b</v></c><c><v>1e12</v></c></row>'
        '<row r="9"><c r="F9" t="b"><v>1</v></c></row>'
    )
    result = read_workbooks(
        make_uploads_df(spark, xlsx.workbook(rows, shared_strings)),
        extra_headers=["Remark"],
    )
    columns = (
        "sheet_row",
        "opp_to_floor",
        "item_desc",
        "last_trans_date",
        "category",
        "Remark",
    )
    assert values(result.lines, *columns) == [
        (2, 2.5, " Box & 薄型", date(2025, 3, 9), None, None),
        (5, 45000.0, "1.50", None, None, None),
        (7, None, "a\rb", None, None, None),
        (9, None, None, None, None, "TRUE"),
    ]


def test_validates_files_independently_and_rejects_corrupt_ones(spark):
    valid_workbook = xlsx.make_extract_workbook([make_line(1), {}, make_line(2)])
    files_df = make_uploads_df(
        spark,
        valid_workbook,
        b"",
        valid_workbook[: len(valid_workbook) // 2],
        xlsx.workbook(
            xlsx.make_inline_string_rows([["Manager Name"], ["read before the damage"]])
            + "<row>"
        ),
        xlsx.make_extract_workbook([make_line(1)], without=MEASURE_COLUMNS),
        xlsx.make_extract_workbook([make_line(1)], without=("manager_name", "cat1")),
        xlsx.make_extract_workbook([make_line(1)], without=("rep_email",)),
        xlsx.make_extract_workbook([]),
        xlsx.workbook(
            xlsx.make_inline_string_rows([["Shopper", "N/A", "Category", "Category"]])
        ),
    )
    validation_df = validate_workbooks(files_df)
    assert values(validation_df, "file_id", "status", "data_rows", "extra_columns") == [
        (1, "ok", 2, 0),
        (2, "unreadable", None, None),
        (3, "unreadable", None, None),
        (4, "unreadable", None, None),
        (5, "no_measures", 1, 0),
        (6, "no_manager_columns", 1, 0),
        (7, "no_rep_columns", 1, 0),
        (8, "empty", 0, 0),
        (9, "no_manager_columns", 0, 1),
    ]
    missing_columns = dict(values(validation_df, "file_id", "absent_columns"))
    assert (missing_columns[1], missing_columns[2], missing_columns[6]) == (
        "",
        None,
        "cat1,manager_name",
    )

    result = read_workbooks(files_df, for_role=MANAGER)
    assert values(result.lines, "file_id", "sheet_row") == [(1, 2), (1, 4), (7, 2)]
    errors = dict(values(result.rejected, "file_id", "error"))
    assert list(errors) == [2, 3, 4, 5, 6, 9]
    assert "inbox/3.xlsx" in errors[3]


def test_lzma_error_rejects_only_the_corrupt_file(spark):
    files_df = make_uploads_df(
        spark,
        xlsx.make_corrupt_lzma_workbook(),
        xlsx.make_extract_workbook([make_line(1)]),
    )
    result = read_workbooks(files_df)
    (rejected,) = collect_records(result.rejected)
    assert "LZMAError" in rejected["error"] and values(result.lines, "file_id") == [
        (2,)
    ]


def test_scan_workbooks_matches_reference_reader(spark, sample_dir):
    def parse_value(column: str, text: str | None):
        if text is None or column not in (*MEASURE_COLUMNS, "last_trans_date"):
            return text
        if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
            return None
        return (
            float(text)
            if column in MEASURE_COLUMNS
            else date(1899, 12, 30) + timedelta(float(text))
        )

    expected = []
    for file in pq.read_table(f"{sample_dir}/workbook_files.parquet").to_pylist():
        try:
            first_sheet, *_ = xlsx.read_sheet_elements(file["file_bytes"]).values()
        except BadZipFile:
            continue
        rows = xlsx.read_cell_texts(first_sheet)
        letter_by_column = {
            HEADER_TO_COLUMN.get(text): letter
            for letter, text in reversed(rows.pop(1).items())
        }
        for sheet_row, cells in rows.items():
            if non_null_cells := {
                letter: text
                for letter, text in cells.items()
                if text not in MISSING_MARKERS
            }:
                row = {
                    name: parse_value(
                        name, non_null_cells.get(letter_by_column.get(name))
                    )
                    for name in SHEET_COLUMNS
                }
                expected.append(
                    {"file_id": file["file_id"], "sheet_row": sheet_row} | row
                )
    assert_same_rows(collect_records(scan_workbooks(spark, sample_dir)), expected)


def test_reads_workbooks_in_path_order_and_reports_empty_files(spark, tmp_path):
    (tmp_path / "desk 2").mkdir()
    (tmp_path / "desk 2" / "a+b 100%.XLSX").write_bytes(
        xlsx.make_extract_workbook([make_line(3)])
    )
    (tmp_path / "desk 1.xlsx").write_bytes(
        xlsx.make_extract_workbook([make_line(1), make_line(2)])
    )
    (tmp_path / "empty one.xlsx").touch()
    (tmp_path / "notes.txt").write_text("not a workbook")

    result = read_workbooks(read_workbook_files(spark, str(tmp_path)))
    assert [item for _, item in values(result.as_extract(), "row_id", "item_no")] == [
        "1",
        "2",
        "3",
    ]
    assert values(result.rejected, "file_path") == [
        (f"file:{tmp_path}/empty one.xlsx",)
    ]


def test_empty_input_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=str(tmp_path)):
        read_workbook_files(spark, str(tmp_path))


def test_csv_line_numbers_are_preserved_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    csv_lines = [
        "Manager Email,Manager Name,Opp to Floor",
        *(f'p,"O, P",{n}' for n in range(2, 600)),
    ]
    (tmp_path / "big.csv").write_bytes("\r\n".join(csv_lines).encode("utf-8-sig"))
    (tmp_path / "failed.csv").write_text("Export failed")
    (tmp_path / "nothing.csv").touch()

    result = read_csv_exports(read_csv_lines(session, str(tmp_path)))
    assert values(result.lines, "line_no", "opp_to_floor") == [
        (n, n) for n in range(2, 600)
    ]
    assert values(result.rejected, "file_path", "reason") == [
        (f"file:{tmp_path}/failed.csv", "no_measures"),
        (f"file:{tmp_path}/nothing.csv", "no_measures"),
    ]


def test_invalid_csv_files_and_lines_are_rejected_with_reason(spark, awkward_dir):
    result = read_csv_exports(read_table(spark, awkward_dir, "csv_lines"))
    assert values(
        result.lines, "line_no", "manager_name", "opp_to_floor", "last_trans_date"
    ) == [
        (2, 'Oak, "Pat"', 1.5, None),
        (3, None, 2.0, date(2025, 2, 28)),
        (4, None, None, None),
        (11, None, None, None),
    ]
    assert values(result.rejected, "file_id", "line_no", "reason") == [
        *((0, line_no, "malformed_line") for line_no in (5, 6, 7)),
        *((0, line_no, "wrong_field_count") for line_no in (9, 10)),
        (1, 1, "no_measures"),
        (2, 1, "malformed_header"),
        (3, 1, "no_measures"),
        (4, 1, "no_measures"),
        (99, 2, "no_header"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    text = 'a "b", ' * 50_000
    escaped = text.replace('"', '""')
    rows = [
        (1, 1, "Manager Email,Manager Name,Floor Margin"),
        (1, 2, f'p,"{escaped}",1'),
    ]
    csv_lines_df = spark.createDataFrame(
        rows, "file_id long, line_no long, line_text string"
    )
    assert values(read_csv_exports(csv_lines_df).lines, "manager_name") == [(text,)]


def test_read_extract_uses_order_column_or_file_order(spark, tmp_path):
    path = str(tmp_path / "extract")
    df = spark.range(0, 6, numPartitions=3).selectExpr(
        "id AS `Item #`", "-id AS `Seq. No`"
    )
    df.write.parquet(path)

    def collect_ordered_items(extract_df):
        return [item for _, item in values(extract_df, "row_id", "Item #")]

    assert collect_ordered_items(read_extract(spark, path)) == [0, 1, 2, 3, 4, 5]
    assert collect_ordered_items(read_extract(spark, path, order_column="Seq. No")) == [
        5,
        4,
        3,
        2,
        1,
        0,
    ]
    df.createOrReplaceTempView("unordered")
    with pytest.raises(SchemaError, match="row_id"):
        read_extract(spark, "unordered", "table")
