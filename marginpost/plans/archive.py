"""Archive monthly extracts and backfill reports for past months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.dates import month_start
from marginpost.functions.display import period_label
from marginpost.operators.audience import Audience
from marginpost.operators.briefings import build_briefings
from marginpost.operators.cleaning import clean_lines
from marginpost.operators.directory import MANAGER
from marginpost.operators.messages import subject
from marginpost.operators.normalize import (
    filter_customer_item_rows,
    has_customer_and_item,
    cast_measures,
    cast_money_columns,
)
from marginpost.operators.summaries import aggregate_by_recipient, build_team_summary
from marginpost.scale.latest import get_latest_rows
from marginpost.scale.parallel import run_concurrently
from marginpost.scale.staging import stage
from marginpost.settings import Wording
from marginpost.sinks.tables import Table

_PARTITION_COLUMNS = ("report_month",)
_ARCHIVE_COLUMNS = (
    "category",
    "rep_email",
    "manager_email",
    "gross_sales",
    "opp_to_floor",
    "comm_margin",
)


def archive_table(output: Folder) -> Table:
    """Return the archive table, with one typed row per month, customer and item."""
    return Table(
        output / "archive",
        _PARTITION_COLUMNS,
        sort_by=("bill_to", "item_id"),
        rebalance=False,
    )


def archive_quarantine_table(output: Folder) -> Table:
    """Return the quarantine table for raw extract rows missing a customer or an item."""
    return Table(output / "archive_quarantine", _PARTITION_COLUMNS)


def monthly_summaries_table(output: Folder) -> Table:
    """Return the table of Basement and Attic per-rep summaries for each manager and month."""
    sort_keys = ("recipient_email", "category", "row_no")
    return Table(output / "monthly_summaries", _PARTITION_COLUMNS, sort_by=sort_keys)


def archive_past_extracts(extracts: DataFrame, output: Folder) -> None:
    """Archive extracts by their ``report_month`` column, overwriting only those partitions."""
    lines = _prepare_monthly_lines(extracts)
    _write_archive_partitions(lines, lines.select("report_month").distinct(), output)


def archive_extract(lines: DataFrame, run_date: date, output: Folder) -> None:
    """Archive one extract, overwriting the entire partition for the month of ``run_date``."""
    month = F.lit(run_date.replace(day=1)).alias("report_month")
    _write_archive_partitions(
        lines.select(month, "*"), output.spark.range(1).select(month), output
    )


def backfill_summaries(
    extracts: DataFrame, output: Folder, template: Wording = Wording()
) -> DataFrame:
    """Backfill manager summaries for all months at once, with a recipient directory per month.

    Returns the stored overview, one row per month and manager. It is written last and acts as a
    completion marker, so a restart skips the months it contains.
    """
    overview = Table(output / "monthly_overview", _PARTITION_COLUMNS)
    lines = cast_money_columns(clean_lines(_prepare_monthly_lines(extracts)))
    if overview.exists():
        completed_months = overview.read().agg(F.collect_set("report_month")).first()[0]
        lines = lines.filter(~F.col("report_month").isin(completed_months))

    audience = Audience.of(lines, MANAGER, within=_PARTITION_COLUMNS)
    recipient_totals = stage(aggregate_by_recipient(lines, audience))
    monthly_summaries_table(output).replace_partitions(
        build_team_summary(recipient_totals, audience.keys)
    )
    overview.replace_partitions(
        build_briefings(recipient_totals, audience)
        .withColumn("period_label", period_label("report_month"))
        .select(
            *audience.keys,
            F.col("recipient_name").alias("manager_name"),
            "period_label",
            subject(template.title).alias("subject"),
            "basement_reps",
            F.col("summary_basement_opp").alias("basement_opp"),
            F.col("summary_attic_sales").alias("attic_sales"),
        )
    )
    return overview.read()


def _prepare_monthly_lines(extracts: DataFrame) -> DataFrame:
    lines = extracts.withColumnRenamed("extract_row_id", "row_id")
    return lines.withColumn("report_month", month_start("report_month"))


def _write_archive_partitions(
    lines: DataFrame, months: DataFrame, output: Folder
) -> None:
    dedup_keys = ["report_month", "bill_to", "item_id"]
    versions = filter_customer_item_rows(lines).select(
        *dedup_keys, "row_id", *_ARCHIVE_COLUMNS
    )
    latest = get_latest_rows(
        versions, dedup_keys, ["row_id"], F.count("*").alias("versions")
    )
    archived = cast_measures(latest.select(*dedup_keys, "versions", *_ARCHIVE_COLUMNS))
    quarantined = lines.filter(~has_customer_and_item())
    run_concurrently(
        output.spark,
        [
            lambda: archive_table(output).replace_partitions(archived, covering=months),
            lambda: archive_quarantine_table(output).replace_partitions(
                quarantined, covering=months
            ),
        ],
    )
