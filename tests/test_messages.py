"""Tests for HTML summaries and message bodies against reference output rendered in Python."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import replace
from xml.etree.ElementTree import fromstring

from marginpost.queries import messages
from marginpost.schema import MONEY_COLUMNS
from marginpost.settings import Wording
from tests.builders import (
    SETTINGS,
    make_line,
    manager_fields,
    collect_records,
    run_duckdb_query,
    write_tables,
)


def render_expected_html(
    query_name: str, data_dir: str, label_column: str, *key_columns: str
) -> dict:
    """Render a query's DuckDB results as HTML table rows, concatenated per key."""
    html_by_key = defaultdict(str)
    for row in run_duckdb_query(query_name, data_dir).sort_by("row_no").to_pylist():
        amounts = [f"{row[name]:,}" for name in MONEY_COLUMNS if row[name] is not None]
        cell_template = "<td><b>{}</b></td>" if row.get("is_total") else "<td>{}</td>"
        cells = "".join(
            map(
                cell_template.format,
                [html.escape(row[label_column], quote=False), *amounts],
            )
        )
        html_by_key[tuple(row[key] for key in key_columns)] += f"<tr>{cells}</tr>"
    return html_by_key


def assert_in_order(text: str, *parts: str) -> None:
    assert re.search(".*?".join(map(re.escape, parts)), text, re.DOTALL), (parts, text)


def test_manager_summaries_list_reps_in_order(strained_spark, awkward_dir):
    expected = render_expected_html(
        "manager_digests", awkward_dir, "rep_name", "recipient_email", "category"
    )
    rows = collect_records(messages.manager_summary_html(strained_spark, awkward_dir))
    assert len(rows) == len(run_duckdb_query("manager_directory", awkward_dir))
    for row in rows:
        basement, attic = (
            expected[row["recipient_email"], category]
            for category in ("Basement", "Attic")
        )
        assert (row["basement_rows"], row["attic_rows"]) == (basement, attic)
        assert_in_order(
            row["html"], "Basement Summary", "<th>", basement, "Attic Summary", attic
        )


def test_item_summaries_end_with_bold_total_row(strained_spark, awkward_dir):
    expected = render_expected_html(
        "rep_item_totals", awkward_dir, "item_desc", "rep_name", "category"
    )
    rows = collect_records(messages.item_summary_html(strained_spark, awkward_dir))
    assert 2 * len(rows) == len(expected)
    for row in rows:
        basement, attic = (
            expected[row["rep_name"], category] for category in ("Basement", "Attic")
        )
        assert (row["basement_rows"], row["attic_rows"]) == (basement, attic)
        assert_in_order(
            row["html"], "Basement Summary", basement, "Attic Summary", attic
        )


def test_manager_messages_target_pending_recipients_and_include_both_tables(
    strained_spark, awkward_dir
):
    expected = render_expected_html(
        "manager_digests", awkward_dir, "rep_name", "recipient_email", "category"
    )
    pending_emails = run_duckdb_query("resume_stopped_run", awkward_dir)[
        "recipient_email"
    ].to_pylist()
    rows = collect_records(messages.manager_messages(strained_spark, awkward_dir))
    assert sorted(row["recipient_email"] for row in rows) == sorted(pending_emails)
    for row in rows:
        tables = [
            expected[row["recipient_email"], category]
            for category in ("Basement", "Attic")
        ]
        assert [row["basement_reps"], row["attic_reps"]] == [
            t.count("<tr>") for t in tables
        ]
        assert row["subject"] == f"{row['manager_name']}: Pricing Report Mar, 2025"
        greeting = f"Hello {html.escape(row['first_name'])},"
        assert_in_order(
            row["body_html"], greeting, "Mar, 2025", *tables, SETTINGS.dashboard_url
        )


def test_rep_messages_summarise_every_category(strained_spark, awkward_dir):
    expected = render_expected_html(
        "rep_category_summary", awkward_dir, "category", "rep_email"
    )
    rows = collect_records(messages.rep_messages(strained_spark, awkward_dir))
    assert len(rows) == len(run_duckdb_query("rep_report_run", awkward_dir))
    for row in rows:
        assert row["summary_rows"] == expected[(row["recipient_email"],)]
        assert_in_order(
            row["body_html"], "Mar, 2025", row["summary_rows"], SETTINGS.dashboard_url
        )


def test_template_and_dashboard_url_are_configurable_and_values_are_escaped(
    spark, tmp_path
):
    line = make_line(1, category=None, **manager_fields("Oak, <i>{period}", "pat"))
    data_dir = write_tables(tmp_path, pricing_lines=[line])
    template = Wording(
        "Margins", "{first_name} & team", ("For {period} {x}",), "More", ("Bye",)
    )
    settings = replace(
        SETTINGS, wording=template, dashboard_url='https://example.com/?a=1&b="2"'
    )

    (row,) = collect_records(messages.manager_messages(spark, data_dir, settings))
    body = fromstring(row["body_html"])
    assert row["subject"] == "Oak, <i>{period}: Margins Mar, 2025"
    paragraphs = ["".join(paragraph.itertext()) for paragraph in body.iter("p")]
    assert paragraphs == ["<i>{period} & team", "For Mar, 2025 {x}", "More", "Bye"]
    assert body.find(".//a").get("href") == settings.dashboard_url
    assert [len(table.findall(".//tr")) for table in body.iter("table")] == [1, 1]
