"""Test the report operators on thirteen lines with hand-calculated expected results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marginpost.analytics.audits import cleaning_audit
from marginpost.operators import summaries
from marginpost.operators.audience import Audience
from marginpost.operators.cleaning import clean_lines, count_missing_contacts
from marginpost.operators.details import get_detail_columns, build_detail_lines
from marginpost.operators.directory import (
    MANAGER,
    MANAGER_BY_ADDRESS,
    SALES_REP,
    build_directory,
    build_directory_slices,
)
from marginpost.operators.normalize import normalize_lines
from marginpost.scale.staging import stage
from marginpost.schema import ATTIC, SchemaError
from tests.builders import make_df, make_line, manager_fields, collect_records, values

COLUMNS = (
    "category item_no item_desc gross_sales comm_margin opp_to_floor opp_to_target "
    "rep_name rep_email manager_name manager_email rvp_name"
).split()
# A dash stands for null.
LINES = """\
Basement|00123|Tape|1000.5|0.1234|100.5|200|Ash, Kim A|kim|Oak, Pat|pat|North, Lee
Basement|124.0|Film|2001.5|0.5015|101.5|300|Ash, Kim A|kim|Oak, Pat|pat|NORTH, LEE
Basement|125|Tape|1,234|-|1500|2500|Birch, Jo|jo|Oak, Pat|pat|North, Lee
Attic|126|Box & Lid|1234567|0.0625|7|9|Ash, Kim A|kim|Oak, Pat|pat|North, Lee
Basement|127|Wrap|50|0.2|40|60|-|-|Oak, Pat|pat|North, Lee
-|128|Glue|10|0.2|5|6|Ash, Kim A|kim|Oak, Pat|pat|North, Lee
Others|129|Glue|99|0.2|9|9|Ash, Kim A|kim|Oak, Pat|pat|North, Lee
Basement|130|Glue|99|0.2|9|9|Ash, Kim A|kim|Oak, Pat|-|North, Lee
Basement|131|Glue|99|0.2|9|9|Fir, Max|max|Yew, Ola|ola|South, Ari
Attic|132|Glue|99|0.2|9|9|Fir, Max|max|Yew, Ola|ola|-
Attic|AB-1|Bag|300|-0.0004|0|0|Cedar|cy|Elm, Sam|sam|North, Lee
Attic|12.9|Total|800|0.3|0|0|Cedar|cy|Elm, Sam B|sam|North, Lee
Attic|133|Bag|500|0.3|0|0|Cedar|cy|Elm, Sam|sam|North, Lee"""


@pytest.fixture(scope="module")
def raw(spark):
    rows = [
        {"row_id": row_id}
        | {k: v for k, v in zip(COLUMNS, text.split("|")) if v != "-"}
        for row_id, text in enumerate(LINES.splitlines(), 1)
    ]
    return make_df(spark, rows[::-1])


@pytest.fixture(scope="module")
def lines(raw):
    return stage(normalize_lines(clean_lines(raw, "north, LEE")))


def team_summary(lines, role=MANAGER):
    audience = Audience.of(lines, role)
    return summaries.build_team_summary(
        summaries.aggregate_by_recipient(lines, audience), audience.keys
    )


def test_cleaning_keeps_null_categories_and_counts_lines_per_rule(raw, lines):
    assert [row_id for (row_id,) in values(lines, "row_id")] == [
        1,
        2,
        3,
        4,
        5,
        6,
        11,
        12,
        13,
    ]
    assert count_missing_contacts(raw) == 2
    assert dict(values(cleaning_audit(raw, "north, lee"), "reason", "n_lines")) == {
        "missing_manager": 1,
        "excluded_category": 1,
        "out_of_scope": 2,
        "kept": 9,
    }


def test_normalize_lines_is_idempotent(lines):
    assert values(normalize_lines(lines), *lines.columns) == values(
        lines, *lines.columns
    )


def test_directory_uses_last_distinct_name_per_email(lines):
    columns = ("recipient_email", "recipient_name")
    assert values(build_directory(lines, MANAGER), *columns) == [
        ("pat", "Oak, Pat"),
        ("sam", "Elm, Sam B"),
    ]
    second_pair = build_directory_slices(lines, MANAGER, {"second": slice(1, 2)})
    assert values(second_pair, *columns) == [("sam", "Elm, Sam")]


@pytest.mark.parametrize(
    ("role", "rows"), [(MANAGER, [12]), (MANAGER_BY_ADDRESS, [12, 13, 11])]
)
def test_matching_by_email_includes_all_manager_name_variants(lines, role, rows):
    sam_details = build_detail_lines(lines, Audience.of(lines, role)).filter(
        "recipient_email = 'sam'"
    )
    assert values(sam_details, "row_no", "row_id") == list(enumerate(rows, 1))


def test_team_summary_totals_only_named_reps_and_skips_empty_categories(lines):
    basement_summary = team_summary(lines).filter("category = 'Basement'")
    columns = ("recipient_email", "row_no", "rep_name", "gross_sales", "opp_to_floor")
    assert values(basement_summary, *columns) == [
        ("pat", 1, "Birch, Jo", 0, 1500),
        ("pat", 2, "Ash, Kim A", 3002, 202),
        ("pat", 3, "Total", 3002, 1702),
    ]


def test_same_name_managers_count_lines_once_and_unnamed_reps_total_zero(spark):
    rows = [
        make_line(1),
        make_line(2, **manager_fields("Oak, Pat", "pat2")),
        make_line(3, category=ATTIC, rep_name=None),
    ]
    totals = team_summary(normalize_lines(make_df(spark, rows))).filter("is_total")
    assert (
        values(totals, "category", "gross_sales")
        == [(ATTIC, 0)] * 2 + [("Basement", 200)] * 2
    )


def test_details_are_sorted_numerically_and_formatted_as_strings(lines):
    details = build_detail_lines(lines, Audience.of(lines, MANAGER)).filter(
        "category = 'Basement'"
    )
    assert values(details, "row_no", "item_no", "gross_sales", "comm_margin") == [
        (1, "124", "2,002", "50.1%"),
        (2, "123", "1,000", "12.3%"),
        (3, "125", "0", "0.0%"),
        (4, "127", "50", "20.0%"),
    ]
    assert [len(get_detail_columns(lines, role)) for role in (MANAGER, SALES_REP)] == [
        19,
        19,
    ]
    assert [
        len(get_detail_columns(lines, role, ATTIC)) for role in (MANAGER, SALES_REP)
    ] == [17, 17]


def test_rep_opportunity_includes_null_category_lines(lines):
    (kim_metrics,) = summaries.rep_metrics(lines).filter("rep_email = 'kim'").collect()
    assert tuple(kim_metrics) == ("kim", 2, 1, 3002, 1234567, 214)


def test_item_named_total_is_not_flagged_as_total_row(lines):
    cedar_summary = summaries.build_item_summary(lines).filter("rep_name = 'Cedar'")
    assert values(
        cedar_summary, "category", "row_no", "item", "is_total", "gross_sales"
    ) == [
        ("Attic", 1, "Bag", False, 800),
        ("Attic", 2, "Total", False, 800),
        ("Attic", 3, "Total", True, 1600),
        ("Basement", 1, "Total", True, 0),
    ]


def test_items_can_be_grouped_by_an_extra_column(lines):
    summary = summaries.build_item_summary(
        lines.withColumn("Item Name", F.lit("Any")), "Item Name"
    )
    cedar_summary = summary.filter("rep_name = 'Cedar' AND NOT is_total")
    assert values(cedar_summary, "item", "gross_sales") == [("Any", 1600)]


def test_source_and_extra_column_types_are_inferred_from_headers(spark):
    raw_row = {
        "Item #": 12345678.0,
        "Gross Sales (TTM)": "2.5",
        "$ Gross Sales (TTM)": "999",
        "Comm. Margin (TTM)": 0.5015,
        "Net Sales": "1.5",
        "Avg. Sales Margin": "0.12345",
        "Repeat Sales": "1.5",
        "Shopper": "Kim",
    }
    (normalized_row,) = collect_records(
        normalize_lines(spark.createDataFrame([[*raw_row.values()]], [*raw_row]))
    )
    assert normalized_row == {
        "item_no": "12345678",
        "gross_sales": 2,
        "comm_margin": 0.501,
        "Net Sales": 2,
        "Avg. Sales Margin": 0.123,
        "Repeat Sales": "1.5",
        "Shopper": 0,
    }


def test_missing_columns_fail_fast_with_descriptive_schema_error(raw):
    with pytest.raises(SchemaError, match="no sales, opportunity or margin"):
        normalize_lines(raw.select("row_id", "category", "rep_name"))
    with pytest.raises(SchemaError, match="Manager Name"):
        build_directory(raw.drop("manager_name"), MANAGER)
    with pytest.raises(SchemaError, match="Sales Rep Email"):
        build_directory(raw.drop("rep_email"), SALES_REP)
