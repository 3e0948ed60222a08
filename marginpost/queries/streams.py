"""Streaming jobs that process all available input files and then stop.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.queries.common import resolve_output_folder, read_raw_lines
from marginpost.sources.tables import stream_table
from marginpost.streaming.corrections import maintain_corrected_totals
from marginpost.streaming.delivery import track_failure_bursts, track_unconfirmed
from marginpost.streaming.extracts import (
    maintain_team_summaries,
    route_lines,
    ingest_workbooks,
)
from marginpost.streaming.invoices import alert_below_floor, maintain_daily_margins


def stream_clean_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each incoming line with typed columns and its route: clean or a rejection reason."""
    lines = stream_table(spark, data_dir, "pricing_lines")
    routed_lines = route_lines(lines, resolve_output_folder(spark, output_dir)).finish()
    return routed_lines.select(
        "row_id",
        F.coalesce("reason", F.lit("clean")).alias("route"),
        "category",
        "manager_email",
        F.col("item_no").alias("item_id"),
        "gross_sales",
        "opp_to_floor",
        "comm_margin",
    )


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each manager's totals over the distinct workbooks uploaded so far."""
    files = stream_table(spark, data_dir, "workbook_files")
    return ingest_workbooks(files, resolve_output_folder(spark, output_dir)).finish()


def stream_rep_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly per-rep team summaries over the extract rows ingested so far."""
    extracts = stream_table(spark, data_dir, "monthly_extracts")
    return maintain_team_summaries(
        extracts, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each manager's totals after applying the corrections received so far."""
    lines = read_raw_lines(spark, data_dir)
    changes = stream_table(spark, data_dir, "line_updates")
    return maintain_corrected_totals(
        lines, changes, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_daily_margin(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each customer's daily sales and margin from deduplicated invoice lines."""
    sales = stream_table(spark, data_dir, "invoice_lines")
    return maintain_daily_margins(
        sales, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_below_floor_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each sale of a Basement item below its current floor."""
    lines = read_raw_lines(spark, data_dir)
    sales = stream_table(spark, data_dir, "invoice_lines")
    return alert_below_floor(
        lines, sales, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each mailbox's delivery failures into bursts."""
    send_log = stream_table(spark, data_dir, "send_log")
    return track_failure_bursts(
        send_log, resolve_output_folder(spark, output_dir)
    ).finish()


def stream_unconfirmed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return messages that were queued but not confirmed as sent within an hour."""
    send_log = stream_table(spark, data_dir, "send_log")
    return track_unconfirmed(
        send_log, resolve_output_folder(spark, output_dir)
    ).finish()
