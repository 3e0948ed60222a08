"""Incrementally apply corrections to the stored extract and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.operators.audience import Audience
from marginpost.operators.cleaning import filter_reported_lines
from marginpost.operators.corrections import (
    as_baseline_upserts,
    summarize_sheet_changes,
    apply_line_changes,
    get_latest_changes,
    is_upsert,
    is_valid_change,
    filter_newer_changes,
)
from marginpost.operators.details import build_detail_lines
from marginpost.operators.directory import MANAGER_BY_ADDRESS
from marginpost.operators.normalize import normalize_lines
from marginpost.scale.staging import stage
from marginpost.schema import SHEET_COLUMNS
from marginpost.sinks.tables import Table
from marginpost.sinks.versions import VersionedTable


def extract_table(output: Folder) -> VersionedTable:
    """Return the table holding the latest version of each line.

    Deletes are kept as tombstones so that an older change cannot restore a deleted line.
    """
    return VersionedTable(output / "extract", ("row_id",))


def rejected_changes_table(output: Folder) -> VersionedTable:
    """Return the deduplicated table of changes that are neither an upsert nor a delete."""
    return VersionedTable(output / "rejected_changes", ("change_id",))


def manager_sheets_table(output: Folder) -> Table:
    """Return the detail sheets table, partitioned by email hash for per-manager overwrites."""
    sort_keys = ("category", "row_no")
    return Table(
        output / "manager_sheets", ("address_md5",), sort_by=sort_keys, rebalance=False
    )


def load_extract(lines: DataFrame, output: Folder) -> None:
    """Store the baseline extract unless it already exists, since reloading would undo merges."""
    table = extract_table(output)
    if not table.exists():
        table.upsert(as_baseline_upserts(lines.select("row_id", *SHEET_COLUMNS)))


def merge_changes(changes: DataFrame, output: Folder) -> DataFrame:
    """Merge a batch of corrections into the stored extract and return its non-deleted lines.

    Batches may overlap, be replayed or arrive out of order. Only changed lines are written.
    """
    invalid_changes = changes.filter(~is_valid_change()).distinct()
    rejected_changes_table(output).upsert(invalid_changes)

    table = extract_table(output)
    stored_versions = table.read_for(changes.select("row_id"))
    table.upsert(filter_newer_changes(get_latest_changes(changes), stored_versions))
    active_lines = table.read().filter(is_upsert())
    return active_lines.select(
        "row_id", *SHEET_COLUMNS, F.col("change_id").alias("last_change_id")
    )


def store_manager_sheets(lines: DataFrame, output: Folder) -> None:
    """Store the detail sheets for every manager email in a raw extract."""
    audience = Audience.everyone(filter_reported_lines(lines), MANAGER_BY_ADDRESS)
    manager_sheets_table(output).replace(_build_detail_sheets(lines, audience))


def refresh_manager_sheets(
    lines: DataFrame, changes: DataFrame, output: Folder
) -> DataFrame:
    """Overwrite the stored sheets of affected managers and return a summary of the changes.

    ``lines`` is the extract from which the stored sheets were built.
    """
    latest_changes = stage(get_latest_changes(changes))
    sheet_changes = stage(summarize_sheet_changes(lines, latest_changes))
    affected_managers = sheet_changes.select(
        F.col("manager_email").alias("recipient_email"),
        F.lit(None).cast("string").alias("recipient_name"),
    ).distinct()
    manager_sheets_table(output).replace_partitions(
        _build_detail_sheets(
            apply_line_changes(lines, latest_changes),
            Audience(affected_managers, MANAGER_BY_ADDRESS),
        ),
        covering=_find_possibly_empty_managers(sheet_changes).select(
            F.md5("manager_email").alias("address_md5")
        ),
    )
    return sheet_changes


def _find_possibly_empty_managers(sheet_changes: DataFrame) -> DataFrame:
    """Return managers with only removals. Those with added or edited lines still have a sheet."""
    upsert_count = F.sum(F.col("added") + F.col("edited")).alias("renewed")
    return (
        sheet_changes.groupBy("manager_email")
        .agg(upsert_count)
        .filter(F.col("renewed") == 0)
    )


def _build_detail_sheets(lines: DataFrame, audience: Audience) -> DataFrame:
    details = build_detail_lines(normalize_lines(lines), audience)
    return details.withColumn("address_md5", F.md5("recipient_email"))
