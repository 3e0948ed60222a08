"""Monthly job that builds a workbook and queues a message for every recipient in an extract.

A run writes the following under its output folder::

    reports/<period>/<scope>/<recipient type>/sheets/<sheet>/       one table per sheet
    reports/<period>/<scope>/<recipient type>/workbooks/<address>/  one XLSX file per recipient
    reports/<period>/<scope>/<recipient type>/retired/              workbooks superseded by a rerun
    cleaning/                                                       dropped line counts per rule
    manifest/                                                       status per recipient
    outbox/                                                         queued messages, written last

No email is sent. A rerun overwrites only its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.analytics.audits import cleaning_audit
from marginpost.folders import Folder
from marginpost.functions.dates import in_month
from marginpost.operators.audience import Audience, build_roster
from marginpost.operators.briefings import build_briefings
from marginpost.operators.cleaning import clean_lines
from marginpost.operators.delivery import get_delivery_status
from marginpost.operators.directory import MANAGER, Role
from marginpost.operators.manifest import build_manifest
from marginpost.operators.messages import compose_messages
from marginpost.operators.normalize import (
    normalize_headers,
    normalize_lines,
    with_all_sheet_columns,
)
from marginpost.operators.sheets import build_report_sheets
from marginpost.operators.summaries import aggregate_by_recipient
from marginpost.plans.intake import record_rejected
from marginpost.scale.parallel import run_concurrently, repartition_if_few_files
from marginpost.scale.staging import create_scratch_folder, scratch_scope, stage
from marginpost.schema import require_columns
from marginpost.settings import RunSettings
from marginpost.sinks.files import retire_workbooks, write_workbooks
from marginpost.sinks.outbox import (
    RunKey,
    to_outbox_rows,
    cleaning_table,
    dry_run_table,
    manifest_table,
    outbox_table,
    run_scope,
)
from marginpost.sinks.reports import store_sheets
from marginpost.sinks.workbooks import build_workbooks
from marginpost.sources.grid import Intake
from marginpost.sources.workbooks import read_workbooks


def run_reports(
    extract: DataFrame,
    output: Folder,
    settings: RunSettings,
    role: Role = MANAGER,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Generate reports for all recipients in a role and return the run's outbox rows.

    A recipient whose workbook cannot be written is marked 'failed' in the manifest and gets no
    message; other recipients are unaffected. A report too large for a workbook is marked
    ``too_large``, and its message says that nothing is attached.

    Raises:
        SchemaError: If the extract is missing required columns. Raised before anything is written.
    """
    with scratch_scope(output.spark):
        lines = _stage_lines(extract, role, output, settings)
        roster = stage(build_roster(lines, role, exclusions, wave=settings.wave))
        return _generate_reports(lines, roster, role, output, settings)


def run_from_workbooks(
    files: DataFrame,
    output: Folder,
    settings: RunSettings,
    role: Role = MANAGER,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Call ``run_reports`` on uploaded workbooks, passing all extra columns through to the sheets.

    Invalid files are recorded and skipped.
    """
    with scratch_scope(output.spark):
        ingest_result = read_workbooks(files, role, extra_headers=None)
        extract = accept_uploads(ingest_result, output, settings, role)
        return run_reports(extract, output, settings, role, exclusions)


def accept_uploads(
    ingest_result: Intake, output: Folder, settings: RunSettings, role: Role
) -> DataFrame:
    """Write rejected records to the run's reports folder and return valid lines as an extract."""
    record_rejected(
        ingest_result.rejected,
        RunKey.of(output.spark, settings, role).reports_folder(output),
    )
    return stage(ingest_result.as_extract())


def resume_run(
    extract: DataFrame,
    send_log: DataFrame,
    output: Folder,
    settings: RunSettings,
    role: Role = MANAGER,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Generate reports only for recipients with no successful send logged for the run's month.

    Other recipients' output is unchanged. Returns the manifest rows of all eligible recipients,
    with their ``failures`` so far and an ``action``: 'skip', 'retry' or 'first_try'.
    """
    run_log = send_log.filter(
        in_month("report_month", F.lit(settings.run_date))
        & (F.col("recipient_type") == role.recipient_type)
    )
    mailbox = F.col("recipient_email").alias("mailbox")
    delivery_history = get_delivery_status(run_log).select(mailbox, "sends", "failures")
    action = F.when(F.col("sends") > 0, "skip").when(F.col("failures") > 0, "retry")
    actions_folder = create_scratch_folder(output.spark, "actions")
    with scratch_scope(output.spark):
        lines = _stage_lines(extract, role, output, settings)
        eligible = build_roster(lines, role, exclusions, wave=settings.wave).filter(
            F.isnull("skip_reason")
        )
        manifest = (
            build_manifest(lines, eligible, role, settings.max_sheet_rows)
            .join(
                delivery_history, F.lower("recipient_email") == F.col("mailbox"), "left"
            )
            .withColumn("action", action.otherwise("first_try"))
        )
        actions = stage(
            manifest.fillna(0, ["failures"]).drop("mailbox", "sends"), actions_folder
        )
        pending = actions.filter(F.col("action") != "skip").select(
            "recipient_email",
            "recipient_name",
            F.lit(None).cast("string").alias("skip_reason"),
        )
        _generate_reports(
            lines,
            pending,
            role,
            output,
            settings,
            only=pending.select("recipient_email"),
        )
    return actions


def record_manifest(
    extract: DataFrame,
    output: Folder,
    settings: RunSettings,
    role: Role = MANAGER,
    exclusions: DataFrame | None = None,
) -> DataFrame:
    """Write the manifest to a separate dry-run table and return it, without building reports."""
    lines = prepare_lines(extract, role, settings.rvp)
    with scratch_scope(output.spark):
        roster = build_roster(lines, role, exclusions, wave=settings.wave)
        manifest = build_manifest(lines, roster, role, settings.max_sheet_rows)
        return RunKey.of(output.spark, settings, role).store(
            dry_run_table(output), manifest
        )


def prepare_lines(extract: DataFrame, role: Role, rvp: str | None = None) -> DataFrame:
    """Validate, cast and clean an extract, adding any missing optional columns."""
    lines = normalize_lines(extract)
    require_columns(lines, "row_id", role.email, role.name)
    return with_all_sheet_columns(clean_lines(lines, rvp))


def _stage_lines(
    extract: DataFrame, role: Role, output: Folder, settings: RunSettings
) -> DataFrame:
    """Stage the prepared lines and write the cleaning audit. No other step reads the extract."""
    lines = prepare_lines(repartition_if_few_files(extract), role, settings.rvp)
    audit_counts = cleaning_audit(
        with_all_sheet_columns(normalize_headers(extract)), settings.rvp
    )
    run_key = RunKey.of(output.spark, settings, role)
    steps = [
        lambda: stage(lines),
        lambda: run_key.store(cleaning_table(output), audit_counts),
    ]
    return run_concurrently(output.spark, steps)[0]


def _generate_reports(
    lines: DataFrame,
    roster: DataFrame,
    role: Role,
    output: Folder,
    settings: RunSettings,
    only: DataFrame | None = None,
) -> DataFrame:
    run_key = RunKey.of(output.spark, settings, role)
    reports_folder = run_key.reports_folder(output)
    sheets_folder = reports_folder / "sheets"
    workbooks_folder = reports_folder / "workbooks"
    is_rerun = only is None and workbooks_folder.exists()
    max_rows = settings.max_sheet_rows
    audience = Audience(roster.filter(F.isnull("skip_reason")), role)
    totals = stage(aggregate_by_recipient(lines, audience))
    briefings = build_briefings(totals, audience)
    sheets, messages, manifest = run_concurrently(
        output.spark,
        [
            lambda: store_sheets(
                build_report_sheets(lines, totals, audience), sheets_folder, only
            ),
            lambda: stage(
                compose_messages(briefings, role, settings, sheets_folder.full_path())
            ),
            lambda: stage(build_manifest(lines, roster, role, max_rows)),
        ],
    )
    workbooks = build_workbooks(sheets, messages.select("recipient_email"), max_rows)
    write_results = write_workbooks(workbooks, workbooks_folder)
    attachments = write_results.withColumnRenamed("file_path", "attachment_path")

    status = F.when(F.isnull("error"), F.col("status")).otherwise("failed")
    manifest = manifest.join(attachments, "recipient_email", "left")
    run_key.store(manifest_table(output), manifest.withColumn("status", status), only)

    outbox_rows = messages.join(
        attachments.filter(F.isnull("error")), "recipient_email"
    )
    outbox_rows = to_outbox_rows(outbox_rows.withColumn("scope", run_scope(settings)))
    queued = run_key.store(outbox_table(output), outbox_rows, only)
    if is_rerun:
        retire_workbooks(workbooks_folder, write_results)
    return queued
