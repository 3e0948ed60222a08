"""Tests for exported workbooks and MIME messages, parsed with the standard library."""

from __future__ import annotations

import email
import email.policy
import io
import re
from collections import defaultdict
from pathlib import Path
from zipfile import ZipFile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marginpost.operators.audience import Audience
from marginpost.operators.directory import MANAGER, SALES_REP
from marginpost.operators.normalize import normalize_lines
from marginpost.plans.exports import (
    export_mail,
    export_sheets,
    export_workbooks,
    mail_table,
)
from marginpost.queries.messages import manager_mail_export, mime_message_export
from marginpost.queries.reports import (
    manager_workbook_export,
    rep_workbook_export,
    upload_columns_round_trip,
)
from marginpost.scale.staging import stage
from marginpost.scale.tuning import BATCH_BYTES
from marginpost.schema import OPPORTUNITY_COLUMNS, SHEET_COLUMNS, SOURCE_HEADERS
from marginpost.sinks import archives
from marginpost.sinks.files import write_workbooks
from marginpost.sinks.tables import Table
from marginpost.sinks.workbooks import build_workbooks
from tests import xlsx
from tests.builders import (
    SETTINGS,
    make_df,
    make_line,
    manager_fields,
    read_file,
    collect_records,
    rep_fields,
    run_duckdb_query,
    make_upload,
    values,
    write_tables,
)

LINE_COLUMNS = SHEET_COLUMNS[1 : SHEET_COLUMNS.index("rep_name")]


def query_rows_by_sheet(query_name: str, data_dir: str, category_column: str) -> dict:
    rows_by_sheet = defaultdict(list)
    for row in run_duckdb_query(query_name, data_dir).sort_by("row_no").to_pylist():
        rows_by_sheet[row["recipient_email"], row[category_column]].append(row)
    return rows_by_sheet


def format_sheet_rows(
    rows: list[dict], category: str, columns: tuple[str, ...]
) -> list[list]:
    output_columns = [
        name
        for name in columns
        if category == "Basement" or name not in OPPORTUNITY_COLUMNS
    ]
    cells = [[row[name] for name in output_columns] for row in [SOURCE_HEADERS, *rows]]
    return [
        [f"{cell:,}" if isinstance(cell, int) else cell for cell in row]
        for row in cells
    ]


def parse_mail(text: str):
    assert text.isascii() and max(map(len, text.split("\r\n"))) <= 998
    message = email.message_from_string(text, policy=email.policy.default)
    assert not any(part.defects for part in message.walk())
    return message


def test_manager_workbooks_contain_four_expected_sheets(strained_spark, awkward_dir):
    summaries = query_rows_by_sheet("rep_summary_totals", awkward_dir, "category")
    details = query_rows_by_sheet("manager_detail", awkward_dir, "sheet_name")
    exported = collect_records(manager_workbook_export(strained_spark, awkward_dir))
    assert (
        len(exported) == len(run_duckdb_query("manager_report_sink", awkward_dir)) / 4
    )
    for row in exported:
        expected = {}
        for category in ("Basement", "Attic"):
            rows = summaries[row["recipient_email"], category]
            table = format_sheet_rows(
                rows, category, ("rep_name", "gross_sales", "opp_to_floor")
            )
            expected[f"{category} Summary"] = table if rows else []
            assert row[f"{category.lower()}_summary_rows"] == len(rows)
        for category in ("Basement", "Attic"):
            rows = details[row["recipient_email"], category]
            expected[category] = format_sheet_rows(
                rows, category, ("rep_name", *LINE_COLUMNS)
            )
            assert row[f"{category.lower()}_rows"] == len(rows)
        assert list(xlsx.read_tables(row["workbook"]).items()) == list(expected.items())


def test_rep_workbooks_contain_two_expected_sheets(spark, sample_dir):
    details = query_rows_by_sheet("rep_detail", sample_dir, "category")
    exported = collect_records(rep_workbook_export(spark, sample_dir))
    expected_recipients = run_duckdb_query("rep_report_run", sample_dir).to_pylist()
    assert {row["recipient_email"]: row["file_name"] for row in exported} == {
        row["recipient_email"]: row["attachment_name"] for row in expected_recipients
    }
    for row in exported:
        assert xlsx.read_tables(row["workbook"]) == {
            name: format_sheet_rows(
                details[row["recipient_email"], name], name, ("category", *LINE_COLUMNS)
            )
            for name in ("Basement", "Attic")
        }


def test_uploaded_dates_and_extra_columns_round_trip_through_rep_workbooks(
    spark, tmp_path
):
    base_headers = ["Manager Email", "Sales Rep Email", "Category"]
    headers = [
        *base_headers,
        "Opp to Floor",
        "Net Sales",
        "Shopper",
        "Net Sales",
        "N/A",
    ]
    basement_xml = xlsx.make_inline_string_rows(
        [
            [*headers, "Last Trans. Date"],
            ["m", "kim", "Basement", "1", "1234.5", "2.5", "9", "x", "DAY"],
            ["m", "kim", "Basement", "7", "$5", None, "9", "x", "45000"],
            [None, "kim", "Basement", "9"],
        ]
    ).replace('<c t="inlineStr"><is><t>DAY</t></is></c>', "<c><v>45725</v></c>")
    headers = [*base_headers, "Floor Margin", "Sales Margin", "Note"]
    attic_xml = xlsx.make_inline_string_rows(
        [headers, ["m", "kim", "Attic", "", "0.5015", " <é"]]
    )
    no_measures_xml = xlsx.make_inline_string_rows(
        [[*base_headers, "Note"], ["m", "kim", "Attic", "unread"]]
    )
    files = [
        *map(xlsx.workbook, (basement_xml, attic_xml, no_measures_xml)),
        b"not a workbook",
    ]
    data_dir = write_tables(
        tmp_path, workbook_files=[make_upload(*file) for file in enumerate(files)]
    )
    assert values(
        upload_columns_round_trip(spark, data_dir).drop("recipient_email"), "*"
    ) == [
        ("Attic", 1, "Note", None, None, " <é"),
        ("Attic", 1, "Sales Margin", None, 0.501, None),
        ("Basement", 1, "Net Sales", None, 0, None),
        ("Basement", 1, "Shopper", None, 0, None),
        ("Basement", 2, "Last Trans. Date", SETTINGS.run_date, None, None),
        ("Basement", 2, "Net Sales", None, 1234, None),
        ("Basement", 2, "Shopper", None, 2, None),
    ]


def test_sheets_have_column_widths_filters_frozen_panes_and_extra_columns(
    spark, output
):
    raw_df = make_df(
        spark,
        [make_line(1, customer_name="x" * 40, item_desc="y" * 20, bill_to="z" * 12)],
    )
    lines_df = normalize_lines(raw_df.withColumn("Net <Sales> p.a.", F.lit("1234.5")))
    managers = Audience.of(lines_df, MANAGER)
    (row,) = collect_records(
        export_workbooks(lines_df, managers, output, SETTINGS.run_date)
    )

    (file_record,) = collect_records(Table(output / "workbook_files").read())
    assert row["file_name"] == "Oak, Pat_Manager_Report_Mar, 2025.xlsx"
    assert Path(file_record["file_path"]).parent.name.startswith("pat@example.com")
    assert read_file(file_record["file_path"]) == row["workbook"]
    tables = xlsx.read_tables(row["workbook"])
    sheets = xlsx.read_sheet_elements(row["workbook"])
    assert [len(table) for table in tables.values()] == [3, 0, 2, 1]
    assert [cells[-1] for cells in tables["Basement"]] == ["Net <Sales> p.a.", "1,234"]
    widths = [
        int(column.get("width")) for column in sheets["Basement"].iterfind(".//{*}col")
    ]
    assert widths[:5] == [16, 30, 14, 8, 32]
    assert sheets["Basement"].find("{*}autoFilter").get("ref") == "A1:T2"
    assert sheets["Basement"].find(".//{*}pane").get("topLeftCell") == "G2"
    assert sheets["Basement Summary"].find(".//{*}pane") is None


def test_report_over_row_limit_exports_tables_but_no_workbook(spark, output):
    rows = [make_line(n) for n in range(4)] + [
        make_line(n, **manager_fields("Elm, Sam", "sam")) for n in (4, 5, 6)
    ]
    lines_df = normalize_lines(make_df(spark, rows))
    managers = Audience.of(lines_df, MANAGER)
    workbooks_df = build_workbooks(
        export_sheets(lines_df, managers, output), managers.members, max_rows=3
    )
    assert values(
        workbooks_df, "recipient_email", "sheet_rows", F.isnull("workbook")
    ) == [
        ("pat@example.com", [2, 0, 4, 0], True),
        ("sam@example.com", [2, 0, 3, 0], False),
    ]


def test_fragments_across_partitions_are_zipped_in_order(spark):
    fragments_df = spark.range(3000).selectExpr(
        "string(id % 2) AS archive",
        "IF(id < 2000, 'long.txt', 'short.txt') AS member",
        "id div 2 AS position",
        "concat('é', id) AS text",
    )
    archive_keys_df = spark.createDataFrame(
        [("0", True), ("1", False)], ["archive", "too_large"]
    )
    zipped_df = archives.with_archives(
        archive_keys_df, fragments_df.repartition(5), "archive", "content"
    )
    contents = dict(values(zipped_df, "archive", "content"))
    assert contents["0"] is None
    odd_ids_zip = ZipFile(io.BytesIO(contents["1"]))
    assert odd_ids_zip.namelist() == ["long.txt", "short.txt"]
    assert odd_ids_zip.read("long.txt").decode() == "".join(
        f"é{n}" for n in range(1, 2000, 2)
    )


def test_builds_and_writes_complete_workbooks_with_one_python_worker_per_task(
    spark, output, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr("marginpost.sinks.files.stage", explain_and_stage)
    session = spark.newSession()
    session.conf.set(BATCH_BYTES.setting, "500")
    fragments_df = session.range(3000).selectExpr(
        "'pat' AS recipient_email",
        "'sheet' AS member",
        "id AS position",
        "string(id) AS text",
    )
    recipients_df = session.createDataFrame(
        [("pat", False)], ["recipient_email", "too_large"]
    )
    workbooks_df = archives.with_archives(
        recipients_df, fragments_df, "recipient_email", "workbook"
    )
    (file_record,) = collect_records(write_workbooks(workbooks_df, output))
    plan_nodes = re.findall("Exchange|InArrow", capsys.readouterr().out)
    assert "InArrow" in plan_nodes and "InArrow InArrow" not in " ".join(plan_nodes)
    archive = ZipFile(io.BytesIO(read_file(file_record["file_path"])))
    assert archive.read("sheet").decode() == "".join(map(str, range(3000)))


def test_member_over_4_gib_is_written_as_zip64():
    chunk = dict(
        zip(("data", "size", "checksum", "shift"), archives._deflate(b"<row/>" * 2**22))
    )
    chunks = [
        chunk | {"member": "long.xml", "position": position} for position in range(171)
    ]
    chunks.append(chunk | {"member": "short.xml", "position": 0})
    archive = ZipFile(io.BytesIO(archives._assemble_zip(pa.Table.from_pylist(chunks))))
    assert archive.getinfo("long.xml").file_size == 171 * chunk["size"] > 2**32
    assert archive.testzip() is None


@pytest.mark.parametrize(
    ("export", "recipients_query", "n_sheets"),
    [
        (mime_message_export, "rep_report_run", 2),
        (manager_mail_export, "resume_stopped_run", 4),
    ],
)
def test_mime_messages_have_expected_headers_body_and_attachment(
    spark, sample_dir, export, recipients_query, n_sheets
):
    exported = collect_records(export(spark, sample_dir))
    assert len(exported) == len(run_duckdb_query(recipients_query, sample_dir))
    for row in exported:
        message = parse_mail(row["mime_text"])
        body, attachment = message.iter_parts()
        assert (message["From"], message["To"]) == (
            "pricing@example.com",
            "review@example.com",
        )
        assert message["Subject"] == row["subject"]
        assert body.get_content_type() == "text/html" and "<table" in body.get_content()
        assert (
            attachment["Content-Disposition"].params["filename"]
            == row["attachment_name"]
        )
        tables = xlsx.read_tables(attachment.get_content())
        assert len(tables) == n_sheets and list(tables)[-2:] == ["Basement", "Attic"]
        assert len(tables["Basement"][1:] + tables["Attic"][1:]) == row["report_lines"]


def test_export_mail_prevents_header_injection_and_is_idempotent(spark, output):
    # Synthetic header injection attempt.
    name = "Zoë \U0001f4e6\r\nBcc: spy@example.com " + "薄" * 300
    lines_df = normalize_lines(
        make_df(spark, [make_line(1, **rep_fields(name, "zoe"))])
    )
    reps = Audience.of(lines_df, SALES_REP)
    for _ in range(2):
        export_mail(lines_df, reps, output, SETTINGS)

    (row,) = collect_records(mail_table(output).lookup("zoe@example.com"))
    message = parse_mail(row["mime_text"])
    assert message["Bcc"] is None and message["To"] == "zoe@example.com"
    assert (
        message["Subject"] == name.replace("\r\n", "  ") + ": Pricing Report Mar, 2025"
    )
    assert next(message.iter_attachments()).get_filename() == row["attachment_name"]
