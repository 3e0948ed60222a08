"""Streaming tests with out-of-order and duplicate input, and restarts between micro-batches."""

from __future__ import annotations

import os
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marginpost.queries import streams
from marginpost.queries.catalog import QUERIES
from marginpost.sinks.tables import Table
from marginpost.sources.tables import stream_table
from marginpost.sources.workbooks import stream_workbook_files
from marginpost.streaming.delivery import track_failure_bursts
from marginpost.streaming.extracts import ingest_workbooks
from tests import xlsx
from tests.builders import (
    assert_same_rows,
    timestamp_at,
    make_change,
    make_event,
    make_line,
    manager_fields,
    collect_records,
    run_duckdb_query,
    make_upload,
    values,
    write_rows,
)

SOURCE_TABLES = {
    "stream_clean_lines": "pricing_lines",
    "stream_rep_summary": "monthly_extracts",
    "stream_corrected_totals": "line_updates",
    "stream_daily_margin": "invoice_lines",
    "stream_below_floor_alerts": "invoice_lines",
    "stream_failure_bursts": "send_log",
    "stream_unconfirmed_messages": "send_log",
}


def write_input_file(data_dir: Path, table: str, rows: list[dict]) -> None:
    """Add an input file with a modification time 60 days earlier than the previous file's."""
    table_dir = data_dir / f"{table}.parquet"
    file_index = len(list(table_dir.glob("*")))
    write_rows(data_dir / "draft", table, rows)
    backdate_file(data_dir / "draft", days=60 * file_index)
    table_dir.mkdir(exist_ok=True)
    (data_dir / "draft").rename(table_dir / f"{file_index}.parquet")


def backdate_file(path: Path, days: int) -> None:
    timestamp = time.time() - days * 86_400
    os.utime(path, (timestamp, timestamp))


def delete_last_commit(output) -> None:
    """Simulate a crash between writing the last batch and committing it to the checkpoint."""
    commit_dirs = list(Path(output.path).glob("_checkpoints/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(("name", "table"), SOURCE_TABLES.items())
def test_batching_and_replay_do_not_change_result(
    strained_spark, awkward_dir, tmp_path, output, name, table
):
    def read_source_rows(source: str) -> list[dict]:
        return pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()

    def run_query():
        return QUERIES[name](strained_spark, str(tmp_path), output.path)

    if table != "pricing_lines":
        write_input_file(tmp_path, "pricing_lines", read_source_rows("pricing_lines"))
    for batch_index in range(2):
        write_input_file(tmp_path, table, read_source_rows(table)[batch_index::2])
        run_query()
    delete_last_commit(output)
    assert_same_rows(
        collect_records(run_query()), run_duckdb_query(name, awkward_dir).to_pylist()
    )


def test_late_failure_merges_two_bursts_in_running_query(spark, tmp_path, output):
    write_input_file(
        tmp_path, "send_log", [make_event(1, 0, "failed"), make_event(2, 60, "failed")]
    )
    job = track_failure_bursts(
        stream_table(spark, str(tmp_path), "send_log"), output, "1 second"
    )
    try:
        job.queries[0].processAllAvailable()
        assert job.result().count() == 2
        write_input_file(tmp_path, "send_log", [make_event(3, 30, "failed", "PAT")])
        job.queries[0].processAllAvailable()
    finally:
        job.stop()
    assert values(job.result(), "first_at", "last_at", "failures") == [
        (timestamp_at(0), timestamp_at(60), 3)
    ]


def test_late_confirmation_retracts_unconfirmed_message(spark, tmp_path, output):
    write_input_file(
        tmp_path, "send_log", [make_event(1, 0, "queued"), make_event(2, 0, "failed")]
    )
    unconfirmed_df = streams.stream_unconfirmed_messages(
        spark, str(tmp_path), output.path
    )
    assert values(unconfirmed_df, "log_id", "failures") == [(1, 1)]
    write_input_file(tmp_path, "send_log", [make_event(3, 60, "sent")])
    assert streams.stream_unconfirmed_messages(
        spark, str(tmp_path), output.path
    ).isEmpty()


def test_empty_group_is_deleted_and_not_restored_by_stale_upsert(
    spark, tmp_path, output
):
    write_input_file(
        tmp_path,
        "pricing_lines",
        [make_line(1), make_line(2, **manager_fields("Elm, Sam", "sam"))],
    )
    write_input_file(tmp_path, "line_updates", [make_change(1, 10, "delete", 1)])
    streams.stream_corrected_totals(spark, str(tmp_path), output.path)
    delete_last_commit(output)
    write_input_file(tmp_path, "line_updates", [make_change(2, 5, "upsert", 1)])
    totals_df = streams.stream_corrected_totals(spark, str(tmp_path), output.path)
    assert values(totals_df, "manager_email", "n_lines") == [("sam@example.com", 1)]


def test_ingests_workbooks_from_upload_directory(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for row_id, name in enumerate(["north.xlsx", "south.XLSX", "draft.tmp"]):
        (inbox / name).write_bytes(xlsx.make_extract_workbook([make_line(row_id)]))
    totals_df = ingest_workbooks(
        stream_workbook_files(spark, str(inbox)), output
    ).finish()
    assert values(totals_df, "n_files", "gross_sales") == [(2, 200)]

    late_files = {
        "empty.xlsx": b"",
        "old.xlsx": xlsx.make_extract_workbook([make_line(9)]),
    }
    for name, content in (
        late_files | {"lzma.xlsx": xlsx.make_corrupt_lzma_workbook()}
    ).items():
        (inbox / name).write_bytes(content)
        backdate_file(inbox / name, days=60)
        if name != "old.xlsx":
            totals_df = ingest_workbooks(
                stream_workbook_files(spark, str(inbox)), output
            ).finish()
    assert values(totals_df, "n_files", "gross_sales") == [(3, 300)]
    unreadable_files = values(Table(output / "unreadable_files").read(), "file_path")
    assert [Path(path).name for (path,) in unreadable_files] == [
        "empty.xlsx",
        "lzma.xlsx",
    ]


def test_deduplicates_uploads_and_rejects_unreadable_files(spark, tmp_path, output):
    first = xlsx.make_extract_workbook(
        [make_line(1), make_line(1), make_line(2, category="Others")]
    )
    second = xlsx.make_extract_workbook([make_line(3, gross_sales="2.5")])
    write_input_file(
        tmp_path,
        "workbook_files",
        [make_upload(1, first), make_upload(2, first), make_upload(3, b"junk")],
    )
    streams.stream_workbook_intake(spark, str(tmp_path), output.path)
    write_input_file(
        tmp_path, "workbook_files", [make_upload(4, first), make_upload(5, second)]
    )
    streams.stream_workbook_intake(spark, str(tmp_path), output.path)
    delete_last_commit(output)

    totals_df = streams.stream_workbook_intake(spark, str(tmp_path), output.path)
    assert values(totals_df, "*") == [("pat@example.com", "Basement", 2, 3, 202, 30)]
    assert Table(output / "workbook_lines").read().count() == 4
    assert values(Table(output / "unreadable_files").read(), "file_path") == [
        ("inbox/3.xlsx",)
    ]
