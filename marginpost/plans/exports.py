"""Export reports as tables, workbooks or MIME messages without using the outbox."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.display import period_label
from marginpost.functions.text import single_line
from marginpost.operators.audience import Audience
from marginpost.operators.briefings import build_briefings
from marginpost.operators.cleaning import drop_missing_contacts, is_reported
from marginpost.operators.directory import SALES_REP
from marginpost.operators.messages import attachment_name, compose_messages
from marginpost.operators.normalize import normalize_lines
from marginpost.operators.sheets import Sheet, build_report_sheets
from marginpost.operators.summaries import aggregate_by_recipient
from marginpost.plans.intake import record_rejected
from marginpost.scale.staging import scratch_scope, stage
from marginpost.settings import RunSettings
from marginpost.sinks.files import retire_workbooks, write_workbooks
from marginpost.sinks.mime import build_mime_document
from marginpost.sinks.reports import store_sheets
from marginpost.sinks.tables import Table
from marginpost.sinks.workbooks import build_workbooks
from marginpost.sources.workbooks import read_workbooks


def export_sheets(lines: DataFrame, audience: Audience, output: Folder) -> list[Sheet]:
    """Write every recipient's sheets as tables and return the stored sheets."""
    with scratch_scope(output.spark):
        reported = stage(lines.filter(is_reported()))
        sheets = build_report_sheets(
            reported, aggregate_by_recipient(reported, audience), audience
        )
        return store_sheets(sheets, output / "sheets")


def export_workbooks(
    lines: DataFrame, audience: Audience, output: Folder, run_date: date
) -> DataFrame:
    """Write each recipient's workbook to a table and to a file, and return the table.

    Files go in one directory per recipient address; ``workbook_files`` lists paths and errors.
    """
    members = audience.members.withColumn("period_label", period_label(F.lit(run_date)))
    recipients = members.select(
        "recipient_email", attachment_name(audience.role).alias("file_name")
    )
    with scratch_scope(output.spark):
        workbooks = build_workbooks(export_sheets(lines, audience, output), recipients)
        stored = Table(output / "workbook_table", documents="workbook").write(workbooks)
        _store_workbook_files(stored, output)
    return stored


def export_uploads_to_reps(files: DataFrame, output: Folder) -> DataFrame:
    """Build one workbook per rep address from uploaded workbooks, preserving all extra columns.

    Invalid uploads are recorded in ``rejected``. Returns the ``workbook_files`` table. A rep whose
    lines exceed the sheet row limit is flagged ``too_large`` there and gets only the sheet tables.
    """
    with scratch_scope(output.spark):
        ingest_result = read_workbooks(files, extra_headers=None, needs_measure=True)
        record_rejected(ingest_result.rejected, output)
        lines_with_contacts = drop_missing_contacts(
            ingest_result.as_extract().filter(is_reported())
        )
        lines = stage(normalize_lines(lines_with_contacts))
        reps = Audience.everyone(lines, SALES_REP)
        workbooks = build_workbooks(export_sheets(lines, reps, output), reps.members)
        return _store_workbook_files(workbooks, output, keep=["too_large"])


def export_mail(
    lines: DataFrame, audience: Audience, output: Folder, settings: RunSettings
) -> DataFrame:
    """Write each recipient's message and workbook as one ``mime_text`` for a mail relay to send."""
    briefings = build_briefings(aggregate_by_recipient(lines, audience), audience)
    sanitized = briefings.withColumn("recipient_name", single_line("recipient_name"))
    messages = compose_messages(
        sanitized, audience.role, settings, (output / "sheets").full_path()
    )
    with scratch_scope(output.spark):
        sheets = export_sheets(lines, audience, output)
        documents = build_workbooks(
            sheets, stage(messages), settings.max_sheet_rows
        ).select(
            "recipient_email",
            "to_email",
            "subject",
            "attachment_name",
            (F.col("basement_lines") + F.col("attic_lines")).alias("report_lines"),
            build_mime_document(settings.run_date).alias("mime_text"),
        )
        return mail_table(output).write(documents)


def mail_table(output: Folder) -> Table:
    """Return the MIME message table. Use its ``lookup`` to fetch a message by recipient address."""
    return Table(output / "mail", bucket_by="recipient_email", documents="mime_text")


def _store_workbook_files(
    workbooks: DataFrame, output: Folder, keep: Sequence[str] = ()
) -> DataFrame:
    folder = output / "workbooks"
    is_rerun = folder.exists()
    write_results = write_workbooks(workbooks, folder, keep)
    if is_rerun:
        retire_workbooks(folder, write_results)
    return Table(output / "workbook_files").write(write_results)
