"""Tests for the analytical queries, using small inputs with hand-computed expected results."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from marginpost.queries.catalog import QUERIES
from tests.builders import make_line, manager_fields, values, write_tables

PAT = "pat@example.com"
KIM = "kim@example.com"
LEE = "lee@example.com"
OCTOBER, NOVEMBER, DECEMBER = (date(2024, month, 1) for month in (10, 11, 12))
JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        return values(QUERIES[query_name](spark, write_tables(tmp_path, **tables)), "*")

    return run_query


def make_extracts(*rows: tuple[date, str, str | None, int]) -> list[dict]:
    """Build one customer's extract rows from (month, item, category, opportunity) in load order."""
    return [
        make_line(
            row_id, item_no=item, category=category, opp_to_floor=str(opportunity)
        )
        | {"extract_row_id": row_id, "report_month": month}
        for row_id, (month, item, category, opportunity) in enumerate(rows)
    ]


def make_invoice_line(
    line_id: int,
    invoice_date: str,
    item_no: str,
    quantity: int,
    amount_cents: int,
    cost_cents: int,
    posted="",
) -> dict:
    return {
        "invoice_line_id": line_id,
        "invoiced_at": datetime.fromisoformat(invoice_date).replace(tzinfo=UTC),
        "posted_at": datetime.fromisoformat(posted or invoice_date).replace(tzinfo=UTC),
        "bill_to": "c1",
        "item_no": item_no,
        "quantity": quantity,
        "amount_cents": amount_cents,
        "cost_cents": cost_cents,
    }


def test_category_migration_counts_a_restated_line_once(answer):
    extracts = make_extracts(
        (JANUARY, "1", "Basement", 10),
        (JANUARY, "2", "Attic", 3),
        (FEBRUARY, "1", "Basement", 99),
        (FEBRUARY, "01", "Others", 4),
        (FEBRUARY, "3", "Watch", 5),
    )
    assert answer("category_migration", monthly_extracts=extracts) == [
        (FEBRUARY, "Attic", "absent", 1, -3),
        (FEBRUARY, "Basement", "Others", 1, -6),
        (FEBRUARY, "absent", "unlabelled", 1, 5),
    ]


def test_basement_streak_requires_three_consecutive_months(answer):
    months_by_item = {
        "over": (OCTOBER, NOVEMBER, DECEMBER),
        "gap": (OCTOBER, NOVEMBER, JANUARY, FEBRUARY),
        "still": (NOVEMBER, DECEMBER, JANUARY, FEBRUARY),
    }
    rows = [
        (month, item, "Basement", month.month)
        for item in months_by_item
        for month in months_by_item[item]
    ]
    assert answer("basement_streaks", monthly_extracts=make_extracts(*rows)) == [
        ("c1", "over", OCTOBER, DECEMBER, 3, KIM, 12, False),
        ("c1", "still", NOVEMBER, FEBRUARY, 4, KIM, 2, True),
    ]


def test_tied_managers_share_rank_and_change_is_null_after_missing_month(answer):
    opportunities = [(OCTOBER, KIM, 30), (OCTOBER, LEE, 10), (OCTOBER, PAT, 30)]
    opportunities += [(NOVEMBER, KIM, 50), (DECEMBER, KIM, 10), (DECEMBER, LEE, 20)]
    rows = make_extracts(
        *(
            (month, manager, "Basement", amount)
            for month, manager, amount in opportunities
        )
    )
    extracts = [row | {"manager_email": row["item_no"]} for row in rows]
    assert answer("manager_opportunity_trend", monthly_extracts=extracts) == [
        (OCTOBER, KIM, 30, None, 30.0, 1),
        (OCTOBER, LEE, 10, None, 10.0, 3),
        (OCTOBER, PAT, 30, None, 30.0, 1),
        (NOVEMBER, KIM, 50, 20, 40.0, 1),
        (DECEMBER, KIM, 10, -40, 30.0, 2),
        (DECEMBER, LEE, 20, None, 15.0, 1),
    ]


def test_basement_turnover_classifies_all_four_movement_types(answer):
    extracts = make_extracts(
        *((FEBRUARY, str(item), "Basement", item) for item in (1, 2, 3))
    )
    lines = [
        make_line(1),
        make_line(2, category="Attic"),
        make_line(4, opp_to_floor="40"),
    ]
    assert answer(
        "basement_turnover", monthly_extracts=extracts, pricing_lines=lines
    ) == [
        (PAT, "continuing", 1, 1, 10),
        (PAT, "dropped", 1, 3, 0),
        (PAT, "new", 1, 0, 40),
        (PAT, "resolved", 1, 2, 0),
    ]


def test_rolling_sales_use_twelve_month_window_and_track_late_postings(answer):
    late_line = make_invoice_line(2, "2024-02-29", "1", 1, 20, 0, posted="2024-03-01")
    first_line = make_invoice_line(1, "2024-01-31", "1", 1, 100, 0)
    last_line = make_invoice_line(3, "2025-01-01", "1", 1, -3, 0)
    rows = answer(
        "rolling_ttm_by_customer",
        invoice_lines=[first_line, late_line, late_line, last_line],
    )
    assert [row[2:] for row in rows] == [
        (100, 100, 100),
        (20, 120, 100),
        *[(0, 120, 120)] * 10,
        (-3, 17, 17),
    ]


def test_margin_bridge_reconciles(answer):
    duplicate_line = make_invoice_line(2, "2024-03-01", "7", 2, 90, 50)
    sales = [
        make_invoice_line(1, "2024-02-29", "007", 3, 100, -10),
        duplicate_line,
        duplicate_line,
        make_invoice_line(3, "2023-03-01", "lost", 1, 8, 3),
        make_invoice_line(4, "2025-02-28", "new", 1, 9, 2),
        make_invoice_line(5, "2025-03-01", "too late", 1, 1000, 0),
        make_invoice_line(6, "2024-06-01", "7", -1, -45, -25),
    ]
    # Prorated to two units, the prior-period amount is 66 and the prior-period cost is -6.
    assert answer("margin_bridge", invoice_lines=sales) == [
        ("c1", 115, 47, 7, -5, 24, -56, -38)
    ]


def test_peer_benchmark_is_sales_weighted_over_other_customers_in_channel(answer):
    cases = [("a", "Web", 100, 0.1), ("b", "Web", 300, 0.3), ("c", "Web", 100, 0.25)]
    lines = [
        make_line(
            n, item_no="7", bill_to=customer, channel=channel, gross_sales=str(sales)
        )
        | {"comm_margin": str(margin)}
        for n, (customer, channel, sales, margin) in enumerate(
            [*cases, ("d", "Shop", 100, 0.9)]
        )
    ]
    assert answer("peer_margin_benchmark", pricing_lines=lines) == [
        (0, "7", 100, 2, 287.5, "below"),
        (1, "7", 300, 2, 175.0, "above"),
        (2, "7", 250, 2, 250.0, "level"),
        (3, "7", 900, 0, None, None),
    ]


def test_outlier_must_exceed_five_median_absolute_deviations(answer):
    margins = [150, 190, 190, 200, 200, 200, 200, 210, 210, 251]
    lines = [
        make_line(n, item_no="7", comm_margin=f"0.{margin_milli}")
        for n, margin_milli in enumerate(margins)
    ]
    assert answer("margin_outliers", pricing_lines=lines) == [
        (9, "7", 251, 200.0, 10.0, 10)
    ]


def test_exclusion_audit_classifies_each_entry(answer):
    expected = [
        ("email", "Oak, Pat", "wrong_list", 2),
        ("email", "nobody@example.com", "no_match", 0),
        ("email", f"{PAT} ", "padded", 1),
        ("name", "OAK, PAT", "in_effect", 2),
        ("other", PAT, "unknown_list", 1),
    ]
    entries = [{"list_name": name, "entry_text": text} for name, text, *_ in expected]
    lines = [make_line(1), make_line(2, **manager_fields("Oak, Pat", "namesake"))]
    actual = answer(
        "exclusion_list_audit", pricing_lines=lines, recipient_exclusions=entries
    )
    assert actual == expected


def test_coverage_reports_whitespace_padded_rvp_names_separately(answer):
    lines = [
        make_line(1),
        make_line(2, rvp_name="NORTH, LEE"),
        make_line(3, rvp_name=" North, Lee"),
        make_line(4, manager_email=None),
        make_line(5, rep_email=None),
    ]
    assert answer("report_coverage", pricing_lines=lines) == [
        (" north, lee", "Basement", True, True, 1, 100, 10),
        ("north, lee", "Basement", False, False, 1, 100, 10),
        ("north, lee", "Basement", True, False, 1, 100, 10),
        ("north, lee", "Basement", True, True, 2, 200, 20),
    ]
