"""End-to-end tests for job outputs, reruns and recovery from interruptions."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.text import folder_name
from marginpost.operators.directory import MANAGER, SALES_REP
from marginpost.plans.alerts import alert_outbox_table, queue_failure_alerts
from marginpost.plans.monthly_run import resume_run, run_from_workbooks, run_reports
from marginpost.plans.regions import queue_regions
from marginpost.plans.release import held_table, release_outbox, released_table
from marginpost.queries.catalog import QUERIES
from marginpost.scale.staging import create_scratch_folder
from marginpost.schema import MEASURE_COLUMNS, SchemaError
from marginpost.sinks.outbox import RunKey, cleaning_table, manifest_table, outbox_table
from marginpost.sinks.reports import sheet_table
from marginpost.sinks.tables import Table
from tests import xlsx
from tests.builders import (
    SETTINGS,
    make_event,
    make_df,
    make_line,
    manager_fields,
    read_file,
    collect_records,
    rep_fields,
    make_uploads_df,
    values,
    write_tables,
)

PAT, SAM, OLA = (f"{mailbox}@example.com" for mailbox in ("pat", "sam", "ola"))
LINES = [
    make_line(1),
    make_line(2, category="Attic", rep_name=None, rep_email=None),
    make_line(
        3, **manager_fields("Elm/Sam", "sam"), **rep_fields("Ash, Kim A", "kim2")
    ),
    make_line(
        4,
        **manager_fields("Yew, Ola", "ola"),
        **rep_fields("Fir, Max", "max"),
        rvp_name="Süd, Ari",
    ),
]


def reports_folder(output, settings=SETTINGS, role=MANAGER):
    return RunKey.of(output.spark, settings, role).reports_folder(output)


def workbook_files(output) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(output.path).rglob("*.xlsx")}


def test_uploads_produce_workbooks_and_messages_and_rerun_overwrites_them(
    spark, output
):
    uploads = make_uploads_df(
        spark,
        xlsx.make_extract_workbook(
            [*LINES, make_line(5, **manager_fields(None, "nameless"))]
        ),
        b"not a workbook",
        xlsx.make_extract_workbook([make_line(6)], without=("manager_name",)),
    )
    exclusion = {"list_name": "name", "entry_text": "ELM/SAM"}
    exclusions = make_df(spark, [exclusion], "recipient_exclusions")
    settings = replace(SETTINGS, rvp="NORTH, LEE", test_address="review@example.com")
    run_from_workbooks(uploads, output, settings)
    run_from_workbooks(uploads, output, settings, MANAGER, exclusions)

    (message,) = collect_records(outbox_table(output).read())
    assert (message["recipient_email"], message["to_email"]) == (
        PAT,
        "review@example.com",
    )
    assert (message["attic_sales"], message["summary_attic_sales"]) == (100, 0)
    tables = xlsx.read_tables(read_file(message["attachment_path"]))
    assert tables["Attic Summary"][1:] == [["Total", "0"]]
    assert dict(values(manifest_table(output).read(), "recipient_email", "status")) == {
        "nameless@example.com": "no_name",
        PAT: "ready",
        SAM: "excluded",
    }
    folder = reports_folder(output, settings)
    assert values(
        sheet_table(folder / "sheets", "Basement").read(), "recipient_email"
    ) == [(PAT,)]
    assert values(Table(folder / "rejected").read(), "file_path", "reason") == [
        ("inbox/2.xlsx", "unreadable"),
        ("inbox/3.xlsx", "no_manager_columns"),
    ]


def test_one_failing_recipient_does_not_stop_the_others(spark, output):
    workbooks_dir = Path(reports_folder(output, role=SALES_REP).path, "workbooks")
    workbooks_dir.mkdir(parents=True)
    blocked_folder = (
        spark.range(1).select(folder_name(F.lit("max@example.com"))).first()[0]
    )
    (workbooks_dir / blocked_folder).write_text(
        "a file where the rep's folder should be"
    )

    extract = make_df(spark, LINES).drop("cat1", "start_margin")
    outbox = run_reports(extract, output, SETTINGS, SALES_REP)
    assert values(outbox, "to_email") == [("kim2@example.com",), ("kim@example.com",)]
    assert values(outbox, "attachment_name") == [("Ash, Kim A_Report.xlsx",)] * 2
    assert len(workbook_files(output)) == 2
    (failed_entry,) = collect_records(
        manifest_table(output).read().filter("status = 'failed'")
    )
    assert (
        failed_entry["recipient_email"] == "max@example.com" and failed_entry["error"]
    )


def test_rerun_keeps_only_workbooks_referenced_by_outbox(spark, output):
    run_reports(make_df(spark, LINES), output, SETTINGS)
    scratch_dir = Path(
        create_scratch_folder(spark, "probe").parent.path.removeprefix("file:")
    )
    initial_scratch_paths = set(scratch_dir.iterdir())
    updated_lines = [
        make_line(1, manager_name="Oak, Pat " + "薄" * 200),
        LINES[2],
        make_line(9, category="Others"),
    ]
    outbox = run_reports(make_df(spark, updated_lines), output, SETTINGS)

    paths = {
        f"file:{path}" for path in workbook_files(reports_folder(output) / "workbooks")
    }
    assert len(paths) == 2 and paths == {
        path for (path,) in values(outbox, "attachment_path")
    }
    assert len(workbook_files(reports_folder(output) / "retired")) == 1
    assert set(scratch_dir.iterdir()) == initial_scratch_paths
    counts = dict(values(cleaning_table(output).read(), "reason", "n_lines"))
    assert counts == {
        "kept": 2,
        "excluded_category": 1,
        "missing_manager": 0,
        "out_of_scope": 0,
    }

    run_reports(make_df(spark, []), output, SETTINGS)
    assert spark.read.parquet(outbox_table(output).folder.path).count() == 0


def test_run_scans_extract_at_most_twice(strained_spark, output):
    rows_read = strained_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    extract = make_df(strained_spark, [make_line(n) for n in range(100)])
    run_reports(
        extract.mapInArrow(count_rows, extract.schema), output, SETTINGS, SALES_REP
    )
    assert 100 <= rows_read.value <= 200


def test_extra_upload_columns_are_written_to_sheets_regardless_of_header(spark, output):
    base_headers = ["Category", "Gross Sales (TTM)", "Manager Name", "Manager Email"]
    base_cells = ["Attic", "5", "Oak, Pat", PAT]
    first_sheet = [
        [*base_headers, "Net Sales", "row_id", "a\x7f`.b"],
        [*base_cells, "n/a", "mine", "too"],
    ]
    second_sheet = [
        [*base_headers, "net sales", "Rebate Margin"],
        [*base_cells, "1234.5", "0.1234"],
    ]
    uploads = make_uploads_df(
        spark,
        *(
            xlsx.workbook(xlsx.make_inline_string_rows(rows))
            for rows in (first_sheet, second_sheet)
        ),
    )
    (message,) = collect_records(run_from_workbooks(uploads, output, SETTINGS))
    attic_rows = xlsx.read_tables(read_file(message["attachment_path"]))["Attic"]
    assert [row[-5:] for row in attic_rows] == [
        ["Net Sales", "row_id", "a\x7f`.b", "net sales", "Rebate Margin"],
        ["0", "mine", "too", None, None],
        [None, None, None, "1,234", "12.3%"],
    ]


def test_release_holds_invalid_attachments_and_releases_repaired_ones_exactly_once(
    spark, tmp_path
):
    output = Folder(spark, f"{tmp_path}/a b%20é")
    oversized_report_lines = [
        make_line(n, **manager_fields("Ivy, Bo", "bo")) for n in (7, 8, 9)
    ]
    settings = replace(SETTINGS, max_sheet_rows=2)
    outbox = run_reports(
        make_df(spark, LINES + oversized_report_lines), output, settings
    )
    paths = dict(
        values(outbox, "recipient_email", F.substring("attachment_path", 6, 9999))
    )
    original_bytes = {email: Path(paths[email]).read_bytes() for email in (SAM, OLA)}
    Path(paths[OLA]).unlink()
    # Simulate file corruption by zeroing eight bytes.
    Path(paths[SAM]).write_bytes(
        original_bytes[SAM][:-900] + b"\0" * 8 + original_bytes[SAM][-892:]
    )

    validation_results = release_outbox(outbox, output)
    assert values(
        validation_results, "recipient_email", "status", "attached_lines"
    ) == [
        ("bo@example.com", "no_attachment", None),
        (OLA, "file_absent", None),
        (PAT, "intact", 2),
        (SAM, "file_damaged", None),
    ]
    assert values(held_table(output).read(), "recipient_email") == [(OLA,), (SAM,)]
    (no_attachment_message,) = collect_records(
        released_table(output).read().filter("attachment_name IS NULL")
    )
    assert "Nothing is attached" in no_attachment_message["body_html"]
    assert (reports_folder(output) / "sheets").full_path() in no_attachment_message[
        "body_html"
    ]
    assert values(
        manifest_table(output).read().filter("too_large"), "attachment_path"
    ) == [(None,)]

    Path(paths[SAM]).write_bytes(original_bytes[SAM])
    for _ in range(2):
        release_outbox(outbox, output)
    released_df = spark.read.parquet(released_table(output).folder.path)
    assert values(released_df, "release_no", "to_email") == [
        (1, "bo@example.com"),
        (1, PAT),
        (2, SAM),
    ]
    assert values(held_table(output).read(), "recipient_email") == [(OLA,)]


@pytest.mark.parametrize(
    ("role", "absent"),
    [
        (MANAGER, ["manager_name"]),
        (MANAGER, MEASURE_COLUMNS),
        (SALES_REP, ["rep_email"]),
    ],
)
def test_run_fails_before_writing_if_columns_are_missing(spark, output, role, absent):
    with pytest.raises(SchemaError):
        run_reports(make_df(spark, LINES).drop(*absent), output, SETTINGS, role)
    assert not Path(output.path).exists()


def test_resume_is_idempotent_and_processes_only_undelivered_recipients(spark, output):
    run_reports(make_df(spark, LINES[:3]), output, SETTINGS)
    (sent_workbook,) = (
        entry for entry in workbook_files(output).items() if PAT in entry[0].parent.name
    )
    failure = make_event(2, 1, "failed", "sam")
    send_log = make_df(
        spark, [make_event(1, 0, "sent", "PAT"), failure, failure], "send_log"
    )
    extract = make_df(
        spark, [*LINES, make_line(5), make_line(6, **manager_fields("Elm/Sam", "sam"))]
    )

    for _ in range(2):
        actions = resume_run(extract, send_log, output, SETTINGS)
    assert values(actions, "recipient_email", "action", "failures") == [
        (OLA, "first_try", 0),
        (PAT, "skip", 0),
        (SAM, "retry", 1),
    ]
    expected_line_counts = [(OLA, 1), (PAT, 1), (SAM, 2)]
    assert (
        values(outbox_table(output).read(), "recipient_email", "basement_lines")
        == expected_line_counts
    )
    sheets = sheet_table(reports_folder(output) / "sheets", "Basement").read()
    assert (
        values(sheets.groupBy("recipient_email").count(), "*") == expected_line_counts
    )
    assert (
        sent_workbook in workbook_files(output).items()
        and len(workbook_files(output)) == 3
    )


def test_region_rerun_overwrites_only_its_own_messages(spark, output):
    queue_regions(make_df(spark, LINES), output, SETTINGS)
    south_files = set(
        Path(output.path).glob("outbox/*/scope_key=s-d-ari-*/*/*.parquet")
    )
    assert len(south_files) == 2

    corrected_extract = make_df(
        spark, [make_line(1, rep_email=None), make_line(9, rvp_name="Süd, Ari")]
    )
    outbox = queue_regions(
        corrected_extract, output, replace(SETTINGS, rvp="North, Lee")
    )
    assert values(outbox, "scope", "recipient_type", "recipient_email") == [
        ("north, lee", "manager", PAT),
        ("süd, ari", "manager", OLA),
        ("süd, ari", "sales_rep", "max@example.com"),
    ]
    assert all(path.exists() for path in south_files)


def test_queue_regions_preserves_existing_attachments_and_rejects_waves(spark, output):
    south_settings = replace(SETTINGS, rvp="Süd, Ari")
    columns = ("to_email", "attachment_path")
    existing_attachments = values(
        run_reports(make_df(spark, LINES), output, south_settings), *columns
    )
    outbox = queue_regions(make_df(spark, LINES), output, SETTINGS)
    assert (
        values(outbox.dropna(subset="attachment_path"), *columns)
        == existing_attachments
    )
    with pytest.raises(ValueError, match="waves"):
        queue_regions(
            make_df(spark, LINES), output, replace(SETTINGS, wave=slice(0, 1))
        )


@pytest.mark.parametrize(
    "name",
    ["manager_messages", "rep_messages", "mime_message_export", "manager_mail_export"],
)
def test_pilot_wave_limits_recipients_to_directory_slice(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, pricing_lines=LINES)
    assert (
        QUERIES[name](
            spark, data_dir, settings=replace(SETTINGS, wave=slice(0, 1))
        ).count()
        == 1
    )


def test_alerts_are_queued_only_for_months_with_undelivered_messages(spark, output):
    february = {"report_month": SETTINGS.run_date.replace(month=2)}
    events = [
        make_event(1, 0, "failed", error_text="Mailbox <full>: 9 MB"),
        make_event(2, 0, "failed", **february),
        make_event(3, 5, "sent", **february),
    ]
    send_log = make_df(spark, events, "send_log")
    queue_failure_alerts(send_log, output, SETTINGS.sender, "ops@example.com")
    (alert,) = collect_records(alert_outbox_table(output).read())
    assert alert["to_email"] == "ops@example.com" and alert["subject"].endswith(
        "Mar, 2025"
    )
    assert (
        "<td>mailbox &lt;full&gt;</td><td>1</td><td>1</td><td>1</td>"
        in alert["body_html"]
    )
