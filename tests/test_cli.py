"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from marginpost.cli import main
from marginpost.operators.directory import MANAGER
from marginpost.plans.release import released_table
from marginpost.sinks.outbox import RunKey, dry_run_table, manifest_table, outbox_table
from marginpost.sinks.tables import Table
from tests import xlsx
from tests.builders import SETTINGS, make_line, manager_fields, values, write_tables

LINES = [
    make_line(1),
    make_line(2, **manager_fields("Elm, Sam", "sam"), rvp_name="South, Ari"),
]


@pytest.fixture
def upload(tmp_path):
    path = tmp_path / "March.xlsx"
    path.write_bytes(xlsx.make_extract_workbook(LINES))
    return path


@pytest.fixture
def run(output) -> list[str]:
    args = ["run", "--format=xlsx", f"--output={output.path}", "--run-date=2025-03-09"]
    return args + [
        f"--sender={SETTINGS.sender}",
        f"--dashboard-url={SETTINGS.dashboard_url}",
    ]


def test_waves_accumulate_in_manifest_and_dry_run_queues_nothing(
    run, upload, output, capsys
):
    assert main([*run, f"--input={upload}", "--wave=:1"]) == 0
    assert main([*run, f"--input={upload}", "--wave=1:", "--dry-run"]) == 0
    assert "ready" in capsys.readouterr().out
    assert values(outbox_table(output).read(), "recipient_name") == [("Oak, Pat",)]
    assert values(manifest_table(output).read(), "recipient_name") == [("Oak, Pat",)]
    assert values(dry_run_table(output).read(), "recipient_name") == [("Elm, Sam",)]

    assert main([*run, f"--input={upload}", "--wave=1:"]) == 0
    assert values(manifest_table(output).read(), "recipient_name") == [
        ("Elm, Sam",),
        ("Oak, Pat",),
    ]
    assert main(["release", f"--output={output.path}"]) == 0
    assert released_table(output).read().count() == 2


def test_write_failures_are_reported_and_dry_run_preserves_failed_status(
    run, upload, output, caplog
):
    reports_folder = RunKey.of(output.spark, SETTINGS, MANAGER).reports_folder(output)
    reports_folder.write_note("workbooks", "a file where the folder should be")
    assert main([*run, f"--input={upload}"]) == 1
    assert "2 workbooks could not be written" in caplog.text
    assert main([*run, f"--input={upload}", "--dry-run"]) == 0
    assert values(manifest_table(output).read(), "status") == [("failed",)] * 2


def test_invalid_arguments_log_error_and_exit_nonzero(run, upload, caplog):
    assert main([*run, f"--input={upload.with_name('absent.xlsx')}"]) == 1
    assert main([*run, f"--input={upload}", "--rvp=Nobody", "--dry-run"]) == 1
    assert main(["query", "rep_metrics", "--data=anywhere", "--rvp=Nobody"]) == 1
    for message in ("absent.xlsx", "found no recipients", "rep_metrics takes no rvp"):
        assert message in caplog.text


def test_uploads_are_loaded_into_a_table(upload, output):
    assert main(["load", f"--input={upload}", f"--output={output.path}"]) == 0
    stored_df = Table(output / "lines").read()
    assert values(stored_df, "sheet_row", "gross_sales") == [(2, 100), (3, 100)]


def test_queries_are_listed_and_accept_settings(tmp_path, output, capsys):
    assert main(["list"]) == 0
    assert "manager_messages: Every manager" in capsys.readouterr().out

    query_args = [
        "query",
        "manager_messages",
        "--data",
        write_tables(tmp_path, pricing_lines=LINES),
    ]
    assert (
        main(
            [
                *query_args,
                "--output",
                output.path,
                "--run-date=2026-01-31",
                "--rvp=south, ari",
            ]
        )
        == 0
    )
    stored_df = Table(output / "results" / "manager_messages").read()
    assert values(stored_df, "subject") == [("Elm, Sam: Pricing Report Jan, 2026",)]
