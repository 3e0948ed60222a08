"""End-to-end batch jobs. Each writes its output and returns results from the written data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.functions.dates import month_start
from marginpost.operators.directory import MANAGER, SALES_REP, Role
from marginpost.operators.messages import attachment_name
from marginpost.plans import archive, corrections, monthly_run
from marginpost.plans.ownership import merge_ownership
from marginpost.plans.regions import queue_regions
from marginpost.queries.common import (
    SAMPLE_RUN,
    SAMPLE_RVP,
    SAMPLE_TEST_ADDRESS,
    exclusions,
    resolve_output_folder,
    read_raw_lines,
)
from marginpost.settings import RunSettings
from marginpost.sinks.outbox import RUN_COLUMNS
from marginpost.sources.tables import read_table

_SINGLE_REGION_RUN = replace(SAMPLE_RUN, rvp=SAMPLE_RVP)
_SINGLE_REGION_TEST_RUN = replace(_SINGLE_REGION_RUN, test_address=SAMPLE_TEST_ADDRESS)
_LINE_COUNT_COLUMNS = ("basement_lines", "attic_lines")


def workbooks_to_outbox_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = _SINGLE_REGION_RUN,
) -> DataFrame:
    """Build a workbook and a message for each manager under one RVP from uploaded workbooks."""
    files = read_table(spark, data_dir, "workbook_files")
    output = resolve_output_folder(spark, output_dir)
    excluded = exclusions(spark, data_dir)
    return monthly_run.run_from_workbooks(
        files, output, settings, MANAGER, excluded
    ).select(
        "recipient_email",
        F.col("recipient_name").alias("manager_name"),
        "subject",
        *_LINE_COUNT_COLUMNS,
        "basement_opp",
        "attic_sales",
    )


def manager_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = _SINGLE_REGION_TEST_RUN,
) -> DataFrame:
    """Run the monthly manager reports for one RVP, addressing every message to a test mailbox."""
    lines = read_raw_lines(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    excluded = exclusions(spark, data_dir)
    return monthly_run.run_reports(lines, output, settings, MANAGER, excluded).select(
        "recipient_email",
        F.col("recipient_name").alias("manager_name"),
        *_envelope_columns(MANAGER),
        *_LINE_COUNT_COLUMNS,
        F.col("summary_basement_opp").alias("basement_opp"),
        F.col("summary_attic_sales").alias("attic_sales"),
    )


def rep_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = SAMPLE_RUN,
) -> DataFrame:
    """Run the monthly reports for all sales reps."""
    lines = read_raw_lines(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    return monthly_run.run_reports(lines, output, settings, SALES_REP).select(
        "recipient_email",
        F.col("recipient_name").alias("rep_name"),
        *_envelope_columns(SALES_REP),
        *_LINE_COUNT_COLUMNS,
        "basement_opp",
        "attic_sales",
    )


def all_regions_outbox(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = _SINGLE_REGION_RUN,
) -> DataFrame:
    """Queue messages for all regions, rerun one region, and return the outbox."""
    lines = read_raw_lines(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    excluded = exclusions(spark, data_dir)
    queue_regions(lines, output, replace(settings, rvp=None), excluded)
    return queue_regions(lines, output, settings, excluded).select(
        "scope",
        "recipient_type",
        "recipient_email",
        "recipient_name",
        "period_label",
        "from_email",
        "subject",
        (F.col("basement_lines") + F.col("attic_lines")).alias("report_lines"),
    )


def run_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = SAMPLE_RUN,
) -> DataFrame:
    """Record each manager's outcome, with counts of misrouted lines and unusual item IDs."""
    lines = read_raw_lines(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    excluded = exclusions(spark, data_dir)
    manifest = monthly_run.record_manifest(lines, output, settings, MANAGER, excluded)
    return manifest.withColumnRenamed("recipient_name", "manager_name").drop(
        *RUN_COLUMNS
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = SAMPLE_RUN,
) -> DataFrame:
    """Resume an interrupted manager run without missing recipients or sending duplicates."""
    actions = monthly_run.resume_run(
        read_raw_lines(spark, data_dir),
        read_table(spark, data_dir, "send_log"),
        resolve_output_folder(spark, output_dir),
        settings,
        exclusions=exclusions(spark, data_dir),
    )
    manager_name = F.col("recipient_name").alias("manager_name")
    return actions.select(
        "recipient_email", manager_name, "action", "failures", "report_lines"
    )


def merge_line_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the extract, merge the corrections feed into it, and return the result."""
    output = resolve_output_folder(spark, output_dir)
    corrections.load_extract(read_raw_lines(spark, data_dir), output)
    return corrections.merge_changes(
        read_table(spark, data_dir, "line_updates"), output
    )


def refresh_changed_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all manager sheets, refresh those affected by corrections, and return the changes."""
    lines = read_raw_lines(spark, data_dir)
    output = resolve_output_folder(spark, output_dir)
    corrections.store_manager_sheets(lines, output)
    changes = read_table(spark, data_dir, "line_updates")
    return corrections.refresh_manager_sheets(lines, changes, output)


def monthly_archive_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SAMPLE_RUN.run_date,
) -> DataFrame:
    """Archive the historical extracts, then the current one, and return the archive table."""
    output = resolve_output_folder(spark, output_dir)
    archive.archive_past_extracts(
        read_table(spark, data_dir, "monthly_extracts"), output
    )
    archive.archive_extract(read_raw_lines(spark, data_dir), run_date, output)
    return archive.archive_table(output).read()


def backfill_monthly_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill each manager's summaries for all past months and return their key metrics."""
    extracts = read_table(spark, data_dir, "monthly_extracts")
    return archive.backfill_summaries(
        extracts, resolve_output_folder(spark, output_dir)
    )


def account_ownership_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the account ownership history from earlier months, then merge in the latest month."""
    extracts = read_table(spark, data_dir, "monthly_extracts")
    output = resolve_output_folder(spark, output_dir)
    latest_month = F.lit(extracts.agg(month_start(F.max("report_month"))).first()[0])
    merge_ownership(extracts.filter(F.col("report_month") < latest_month), output)
    return merge_ownership(
        extracts.filter(F.col("report_month") >= latest_month), output
    )


def _envelope_columns(role: Role) -> tuple[Column | str, ...]:
    """Return a message's address, subject and report file name (set even if not attached)."""
    file_name = F.coalesce("attachment_name", attachment_name(role)).alias(
        "attachment_name"
    )
    return "to_email", "subject", file_name
