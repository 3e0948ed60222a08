"""Tests for table maintenance jobs: corrections, archiving, backfill and ownership history."""

from __future__ import annotations

from datetime import date
from hashlib import md5
from pathlib import Path

from pyspark.sql import functions as F

from marginpost.plans import archive, corrections
from marginpost.plans.ownership import merge_ownership
from marginpost.sources.tables import read_table
from tests.builders import (
    assert_same_rows,
    make_change,
    make_df,
    make_line,
    manager_fields,
    collect_records,
    run_duckdb_query,
    values,
)

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


def make_monthly_extracts_df(spark, *rows: tuple[date, dict]):
    extract_rows = [
        {"extract_row_id": row["row_id"], "report_month": month} | row
        for month, row in rows
    ]
    return make_df(spark, extract_rows, "monthly_extracts")


def list_parquet_files(output, pattern: str) -> set[Path]:
    files = set(Path(output.path).glob(f"{pattern}/*.parquet"))
    assert files
    return files


def test_change_feed_merge_is_independent_of_batching(spark, awkward_dir, output):
    lines_df, changes_df = (
        read_table(spark, awkward_dir, name)
        for name in ("pricing_lines", "line_updates")
    )
    for batch_filter in ("change_id >= 60", "change_id < 80", "change_id % 2 = 0"):
        corrections.load_extract(lines_df, output)
        merged_df = corrections.merge_changes(changes_df.filter(batch_filter), output)

    assert_same_rows(
        collect_records(merged_df),
        run_duckdb_query("merge_line_updates", awkward_dir).to_pylist(),
    )
    invalid_df = changes_df.filter("op IS NULL OR op = 'review'").distinct()
    rejected_df = corrections.rejected_changes_table(output).read()
    assert values(rejected_df, "change_id") == values(invalid_df, "change_id")


def test_merging_fifty_changes_writes_under_five_percent_of_table_size(
    spark, sample_dir, output
):
    lines_df, changes_df = (
        read_table(spark, sample_dir, name)
        for name in ("pricing_lines", "line_updates")
    )
    corrections.load_extract(lines_df, output)
    initial_files = list_parquet_files(output, "extract/*")
    corrections.merge_changes(changes_df.orderBy("change_id").limit(50), output)
    new_files = list_parquet_files(output, "extract/*") - initial_files
    sizes = [
        sum(path.stat().st_size for path in files)
        for files in (new_files, initial_files)
    ]
    assert 0 < sizes[0] < 0.05 * sizes[1]


def test_refresh_rewrites_only_affected_managers_and_clears_empty_sheets(spark, output):
    sam = manager_fields("Elm, Sam", "sam")
    ola = manager_fields("Yew, Ola", "ola")
    new_manager = manager_fields("Ivy", "new")
    lines_df = make_df(
        spark,
        [
            make_line(1),
            make_line(2, category="Attic"),
            make_line(3, **sam),
            make_line(4, **ola),
        ],
    )
    corrections.store_manager_sheets(lines_df, output)
    ola_partition = f"manager_sheets/*={md5(b'ola@example.com').hexdigest()}"
    ola_files_before = list_parquet_files(output, ola_partition)

    changes = [
        make_change(1, 0, "upsert", 1, opp_to_floor="1234"),
        make_change(2, 0, "delete", 2),
        make_change(3, 0, "upsert", 3, **new_manager),
        make_change(4, 0, "upsert", 4, **ola),
    ]
    change_counts_df = corrections.refresh_manager_sheets(
        lines_df, make_df(spark, changes, "line_updates"), output
    )
    assert values(
        change_counts_df, "manager_email", "category", "added", "removed", "edited"
    ) == [
        ("new@example.com", "Basement", 1, 0, 0),
        ("pat@example.com", "Attic", 0, 1, 0),
        ("pat@example.com", "Basement", 0, 0, 1),
        ("sam@example.com", "Basement", 0, 1, 0),
    ]
    stored_df = corrections.manager_sheets_table(output).read()
    assert values(stored_df, "row_id", "recipient_email", "opp_to_floor") == [
        (1, "pat@example.com", "1,234"),
        (3, "new@example.com", "10"),
        (4, "ola@example.com", "10"),
    ]
    assert list_parquet_files(output, ola_partition) == ola_files_before


def test_small_sheets_are_stored_and_refreshed_as_one_file_per_manager(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    managers = [
        manager_fields(f"Elm, No {number}", f"m{number}") for number in range(12)
    ]
    rows = [make_line(n, **manager) for n, manager in enumerate(managers)]
    rows += [
        make_line(100 + n, category="Attic", **manager)
        for n, manager in enumerate(managers)
    ]
    lines_df = make_df(session, rows)
    corrections.store_manager_sheets(lines_df, output)
    initial_files = list_parquet_files(output, "manager_sheets/*")

    changes = [
        make_change(n, 0, "upsert", n, gross_sales="7", **manager)
        for n, manager in enumerate(managers)
    ]
    corrections.refresh_manager_sheets(
        lines_df, make_df(session, changes, "line_updates"), output
    )
    refreshed_files = list_parquet_files(output, "manager_sheets/*")
    assert len(initial_files) == len(refreshed_files) == len(managers)
    assert not initial_files & refreshed_files


def test_archiving_overwrites_only_target_month_partition(spark, output):
    history_df = make_monthly_extracts_df(
        spark,
        (FEBRUARY, make_line(1)),
        (MARCH, make_line(2)),
        (MARCH, make_line(3, bill_to=None)),
    )
    archive.archive_past_extracts(history_df, output)
    february_files = list_parquet_files(output, "archive/report_month=2025-02-01")
    assert values(archive.archive_quarantine_table(output).read(), "row_id") == [(3,)]

    current_df = make_df(
        spark,
        [make_line(7, item_no="07"), make_line(8, item_no="7.0", gross_sales="5")],
    )
    for _ in range(2):
        archive.archive_extract(current_df, date(2025, 3, 9), output)
    stored_df = archive.archive_table(output).read()
    assert values(stored_df, "report_month", "item_id", "versions", "gross_sales") == [
        (FEBRUARY, "1", 1, 100),
        (MARCH, "7", 2, 5),
    ]
    assert archive.archive_quarantine_table(output).read().isEmpty()
    assert (
        list_parquet_files(output, "archive/report_month=2025-02-01") == february_files
    )


def test_resumed_backfill_adds_missing_months_and_skips_completed_months(spark, output):
    archive.backfill_summaries(
        make_monthly_extracts_df(spark, (JANUARY, make_line(1))), output
    )
    january_files = list_parquet_files(output, "*/report_month=2025-01-01")

    extracts_df = make_monthly_extracts_df(
        spark,
        (JANUARY, make_line(1)),
        (FEBRUARY, make_line(2, **manager_fields("Oak, Pat B", "pat"))),
    )
    assert values(archive.backfill_summaries(extracts_df, output), "subject") == [
        ("Oak, Pat B: Pricing Report Feb, 2025",),
        ("Oak, Pat: Pricing Report Jan, 2025",),
    ]
    totals_df = archive.monthly_summaries_table(output).read().filter("is_total")
    assert values(totals_df, "report_month", "opp_to_floor") == [
        (JANUARY, 10),
        (FEBRUARY, 10),
    ]
    assert list_parquet_files(output, "*/report_month=2025-01-01") == january_files


def test_ownership_merge_handles_out_of_order_and_restated_months(
    spark, awkward_dir, output
):
    extracts_df = read_table(spark, awkward_dir, "monthly_extracts")
    is_even_month = F.month("report_month") % 2 == 0
    incorrect_df = extracts_df.withColumn("rep_email", F.lit("restated later"))
    merge_ownership(incorrect_df.filter(is_even_month), output)
    merge_ownership(extracts_df.filter(~is_even_month), output)
    history_df = merge_ownership(extracts_df.filter(is_even_month), output)
    expected = run_duckdb_query("account_ownership_history", awkward_dir)
    assert_same_rows(collect_records(history_df), expected.to_pylist())
