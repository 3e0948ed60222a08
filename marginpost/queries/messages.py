"""Queries for email messages, their HTML summaries and their delivery status."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.operators import delivery
from marginpost.operators.audience import Audience
from marginpost.operators.briefings import build_briefings, build_item_briefings
from marginpost.operators.directory import MANAGER, SALES_REP
from marginpost.operators.messages import compose_messages
from marginpost.operators.normalize import normalize_lines, cast_money_columns
from marginpost.operators.summaries import aggregate_by_recipient
from marginpost.plans.alerts import queue_failure_alerts
from marginpost.plans.exports import export_mail
from marginpost.queries.common import (
    SAMPLE_RUN,
    SAMPLE_TEST_ADDRESS,
    exclusions,
    read_cleaned_lines,
    resolve_output_folder,
)
from marginpost.settings import RunSettings
from marginpost.sources.tables import read_table

_TEST_RUN = replace(SAMPLE_RUN, test_address=SAMPLE_TEST_ADDRESS)


def manager_summary_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each manager's two per-rep summaries as HTML tables."""
    lines = cast_money_columns(read_cleaned_lines(spark, data_dir))
    briefings = _build_briefings_from_lines(lines, Audience.everyone(lines, MANAGER))
    return briefings.select("recipient_email", "basement_rows", "attic_rows", "html")


def item_summary_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each rep's two per-item summaries as HTML tables with a bold total."""
    return build_item_briefings(cast_money_columns(read_cleaned_lines(spark, data_dir)))


def manager_messages(
    spark: SparkSession, data_dir: str, settings: RunSettings = SAMPLE_RUN
) -> DataFrame:
    """Compose a personalized message for each manager, with both team summaries."""
    lines = cast_money_columns(read_cleaned_lines(spark, data_dir, settings.rvp))
    managers = Audience.of(
        lines, MANAGER, exclusions(spark, data_dir), wave=settings.wave
    )
    return compose_messages(
        _build_briefings_from_lines(lines, managers), MANAGER, settings
    ).select(
        "recipient_email",
        F.col("recipient_name").alias("manager_name"),
        "first_name",
        "subject",
        "basement_reps",
        "attic_reps",
        "body_html",
    )


def rep_messages(
    spark: SparkSession, data_dir: str, settings: RunSettings = SAMPLE_RUN
) -> DataFrame:
    """Compose a personalized message for each rep, with their summary by category."""
    lines = cast_money_columns(read_cleaned_lines(spark, data_dir, settings.rvp))
    reps = Audience.of(lines, SALES_REP, wave=settings.wave)
    return compose_messages(
        _build_briefings_from_lines(lines, reps), SALES_REP, settings
    ).select(
        "recipient_email",
        F.col("recipient_name").alias("rep_name"),
        "first_name",
        "subject",
        "summary_rows",
        "body_html",
    )


def mime_message_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = _TEST_RUN,
) -> DataFrame:
    """Export each rep's message and workbook as one MIME message."""
    lines = normalize_lines(read_cleaned_lines(spark, data_dir, settings.rvp))
    reps = Audience.of(lines, SALES_REP, wave=settings.wave)
    return export_mail(
        lines, reps, resolve_output_folder(spark, output_dir), settings
    ).drop("to_email")


def manager_mail_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = _TEST_RUN,
) -> DataFrame:
    """Export each manager's message and four-sheet workbook as one MIME message."""
    lines = normalize_lines(read_cleaned_lines(spark, data_dir, settings.rvp))
    managers = Audience.of(
        lines, MANAGER, exclusions(spark, data_dir), wave=settings.wave
    )
    return export_mail(
        lines, managers, resolve_output_folder(spark, output_dir), settings
    )


def delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each message in the send log, with its retries and duplicate sends."""
    return delivery.get_delivery_status(read_table(spark, data_dir, "send_log"))


def error_alert_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sender: str = SAMPLE_RUN.sender,
    operator_address: str = "operations@example.com",
) -> DataFrame:
    """Summarize each run's delivery failures by cause.

    Queues an alert for each month with undelivered messages.
    """
    send_log = read_table(spark, data_dir, "send_log")
    output = resolve_output_folder(spark, output_dir)
    return queue_failure_alerts(send_log, output, sender, operator_address)


def _build_briefings_from_lines(lines: DataFrame, audience: Audience) -> DataFrame:
    return build_briefings(aggregate_by_recipient(lines, audience), audience)
