"""Tests for reading exported report files. All names and edge-case strings are synthetic."""

from __future__ import annotations

from functools import partial

from pyspark.sql import functions as F

from marginpost.plans import exports
from marginpost.scale.staging import stage
from marginpost.sinks.workbooks import build_workbooks
from marginpost.sources import attachments
from tests import xlsx
from tests.builders import make_uploads_df, values


def test_large_sheet_is_parsed_in_parallel_and_oversized_sheet_is_flagged(
    spark, output, monkeypatch
):
    def make_note(n: int, special_chars: str) -> str:
        return f" {n} </row> &lt; \"'{special_chars}" + "é\U0001f4e6" * 3000

    def stage_spy(df):
        staged_dfs.append(stage(df.withColumn("task", F.spark_partition_id())))
        return staged_dfs[-1].drop("task")

    escaped_chars = "_x0001__x005F_x0041__x000D_\n"
    rows = [["Manager Email", "Sales Rep Email", "Category", "Opp to Floor", "Note"]]
    rows += [
        ["m", "kim", "Basement", "1", make_note(n, escaped_chars)] for n in range(300)
    ]
    rows += [["m", "lee", "Basement", "1", "x"]] * 301
    staged_dfs = []
    monkeypatch.setattr(attachments, "stage", stage_spy)
    monkeypatch.setattr(
        exports, "build_workbooks", partial(build_workbooks, max_rows=300)
    )
    uploads_df = make_uploads_df(
        spark, xlsx.workbook(xlsx.make_inline_string_rows(rows))
    )
    files_df = exports.export_uploads_to_reps(uploads_df, output)

    notes_df = attachments.read_detail_cells(files_df).filter("header = 'Note'")
    assert values(notes_df, "text") == sorted(
        (make_note(n, "\x01_x0041_\r\n"),) for n in range(300)
    )
    assert values(notes_df, "row_no") == [(n + 1,) for n in range(300)]
    assert len(set(values(staged_dfs[0].filter("sheet_name = 'Basement'"), "task"))) > 1
    assert values(files_df, "recipient_email", "too_large", F.isnull("file_path")) == [
        ("kim", False, False),
        ("lee", True, True),
    ]
