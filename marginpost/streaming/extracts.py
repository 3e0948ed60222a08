"""Streaming ingestion of extract lines and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.dates import month_start
from marginpost.operators.cleaning import (
    clean_lines,
    rejection_reason,
    filter_reported_lines,
)
from marginpost.operators.normalize import normalize_lines, cast_money_columns
from marginpost.operators.summaries import money_sums
from marginpost.scale.joins import LookupTable
from marginpost.scale.parallel import run_concurrently
from marginpost.scale.staging import stage
from marginpost.sinks.tables import Table
from marginpost.sinks.versions import VersionedTable
from marginpost.sources.workbooks import find_empty_uploads, read_workbooks
from marginpost.streaming.jobs import (
    RunningJob,
    add_to_totals,
    append_to,
    for_each_batch,
    write_batch,
    upsert_into,
)


def route_lines(
    lines: DataFrame, output: Folder, interval: str | None = None
) -> RunningJob:
    """Normalize lines and append each to ``clean_lines`` or, if rejected, to ``quarantine``.

    The job's result is the union of both tables. The rejection ``reason`` is null for clean lines.
    """
    normalized = normalize_lines(lines)
    rejected = normalized.withColumn("reason", rejection_reason()).filter(
        F.col("reason").isNotNull()
    )
    clean_job = append_to(clean_lines(normalized), output, "clean_lines", interval)
    quarantine_job = append_to(rejected, output, "quarantine", interval)
    return RunningJob(
        [*clean_job.queries, *quarantine_job.queries],
        lambda: clean_job.result().unionByName(
            quarantine_job.result(), allowMissingColumns=True
        ),
    )


def maintain_team_summaries(
    extracts: DataFrame, output: Folder, interval: str | None = None
) -> RunningJob:
    """Maintain monthly totals per manager, category and rep from a stream of extract rows."""
    key = ("report_month", "manager_email", "category", "rep_name")
    summaries = (
        cast_money_columns(filter_reported_lines(extracts))
        .filter(F.col("rep_name").isNotNull())
        .withColumn("report_month", month_start("report_month"))
        .groupBy(*key)
        .agg(F.count("*").alias("n_lines"), *money_sums())
    )
    return upsert_into(
        VersionedTable(output / "team_summaries", key), summaries, output, interval
    )


def ingest_workbooks(
    files: DataFrame, output: Folder, interval: str | None = None
) -> RunningJob:
    """Ingest each distinct upload once and maintain totals per manager and category.

    Lines are written to ``workbook_lines`` and unreadable files to ``unreadable_files``, both
    partitioned by micro-batch. Uploads are deduplicated by digest against ``known_files``, so the
    bytes of duplicate files are never shuffled to a single task. The job's result is the totals.
    """
    key = ("manager_email", "category")
    known_files = VersionedTable(output / "known_files", ("digest",))
    lines_table = Table(output / "workbook_lines", ("batch_id",), rebalance=False)
    unreadable_table = Table(output / "unreadable_files", ("batch_id",))
    totals_table = VersionedTable(output / "workbook_totals", key)

    def ingest_batch(uploads: DataFrame, batch_id: int) -> None:
        new_files = LookupTable(
            _find_new_files(uploads, known_files, batch_id), ["file_id"]
        )
        new_uploads = new_files.join(uploads, "file_id", "left_semi")
        if (empty_files := find_empty_uploads(files)) is not None:
            new_uploads = new_uploads.unionByName(
                _exclude_recorded_files(empty_files, unreadable_table, batch_id)
            )
        parsed = read_workbooks(new_uploads)
        grouped_lines = cast_money_columns(filter_reported_lines(parsed.lines)).groupBy(
            *key
        )
        deltas = grouped_lines.agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count("*").alias("n_lines"),
            F.sum("gross_sales").alias("gross_sales"),
            F.sum("opp_to_floor").alias("opp_to_floor"),
        )
        run_concurrently(
            output.spark,
            [
                lambda: known_files.upsert(
                    new_files.rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
                ),
                lambda: write_batch(lines_table, parsed.lines, batch_id),
                lambda: write_batch(unreadable_table, parsed.rejected, batch_id),
                lambda: add_to_totals(totals_table, deltas, batch_id),
            ],
        )

    query = for_each_batch(files, ingest_batch, output, "workbook_intake", interval)
    return RunningJob([query], lambda: totals_table.read().drop("batch_id"))


def _find_new_files(
    uploads: DataFrame, known_files: VersionedTable, batch_id: int
) -> DataFrame:
    """Return each content ``digest`` not seen in an earlier batch, with its lowest ``file_id``."""
    digest = F.sha2("file_bytes", 256).alias("digest")
    distinct_files = uploads.groupBy(digest).agg(F.min("file_id").alias("file_id"))
    if not known_files.exists():
        return distinct_files
    distinct_files = stage(distinct_files)
    seen = known_files.read_for(distinct_files.select("digest")).filter(
        F.col("batch_id") < batch_id
    )
    return distinct_files.join(seen, "digest", "left_anti")


def _exclude_recorded_files(files: DataFrame, table: Table, batch_id: int) -> DataFrame:
    if not table.exists():
        return files
    return files.join(
        table.read().filter(F.col("batch_id") < batch_id), "file_path", "left_anti"
    )
