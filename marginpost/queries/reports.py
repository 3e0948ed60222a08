"""Queries that build report tables and export them as stored tables or workbooks."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.functions.display import parse_money_text, parse_percent_text
from marginpost.functions.headers import (
    canonical_name,
    is_margin_header,
    is_money_header,
)
from marginpost.operators import sheets, summaries
from marginpost.operators.audience import Audience, filter_recipient_lines
from marginpost.operators.cleaning import is_category, filter_reported_lines
from marginpost.operators.details import (
    get_detail_columns,
    build_detail_lines,
    format_for_display,
)
from marginpost.operators.directory import MANAGER, MANAGER_BY_ADDRESS, SALES_REP, Role
from marginpost.operators.normalize import (
    normalize_lines,
    with_item_id,
    cast_money_columns,
)
from marginpost.plans.exports import (
    export_sheets,
    export_uploads_to_reps,
    export_workbooks,
)
from marginpost.queries.common import (
    SAMPLE_RUN,
    read_cleaned_lines,
    resolve_output_folder,
    read_raw_lines,
)
from marginpost.scale.parallel import repartition_if_few_files
from marginpost.schema import MONEY_COLUMNS, REPORTED_CATEGORIES
from marginpost.sinks.reports import reconcile_totals, build_sheet_inventory
from marginpost.sources.attachments import read_detail_cells
from marginpost.sources.tables import read_table
from marginpost.sources.workbooks import excel_serial_to_date

logger = logging.getLogger(__name__)


def rep_summary_totals(
    spark: SparkSession, data_dir: str, role: Role = MANAGER
) -> DataFrame:
    """Rank each manager's reps by opportunity and sales, and add the team total."""
    lines = cast_money_columns(read_cleaned_lines(spark, data_dir))
    managers = Audience.everyone(lines, role)
    return summaries.build_team_summary(
        summaries.aggregate_by_recipient(lines, managers), managers.keys
    ).select(
        "recipient_email",
        F.col("recipient_name").alias("manager_name"),
        "category",
        "row_no",
        "rep_name",
        "is_total",
        "gross_sales",
        "opp_to_floor",
    )


def rep_summary_totals_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``rep_summary_totals`` keyed by email, to separate managers with the same name."""
    return rep_summary_totals(spark, data_dir, MANAGER_BY_ADDRESS)


def manager_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-rep metrics included in each manager's message."""
    lines = cast_money_columns(read_cleaned_lines(spark, data_dir))
    managers = Audience.everyone(lines, MANAGER)
    digest = summaries.build_team_digest(
        summaries.aggregate_by_recipient(lines, managers), managers.keys
    )
    return digest.select(
        "recipient_email", "category", "row_no", "rep_name", *MONEY_COLUMNS
    )


def rep_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five key metrics for each rep."""
    return summaries.rep_metrics(
        cast_money_columns(read_cleaned_lines(spark, data_dir))
    )


def rep_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each rep's sales and opportunities by category."""
    summary = summaries.build_category_summary(
        cast_money_columns(read_cleaned_lines(spark, data_dir))
    )
    return summary.select("rep_email", "category", "row_no", *MONEY_COLUMNS)


def rep_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each rep's sales and opportunities by item in both categories, with totals."""
    summary = summaries.build_item_summary(
        cast_money_columns(read_cleaned_lines(spark, data_dir))
    )
    item = F.col("item").alias("item_desc")
    return summary.select(
        "rep_name", "category", "row_no", item, "is_total", *MONEY_COLUMNS
    )


def visible_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and visible (price-sensitive) lines for the team, rep and item summaries."""
    return summaries.count_visible_items(
        filter_reported_lines(read_raw_lines(spark, data_dir))
    )


def manager_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's two detail sheets, sorted and formatted for display."""
    lines = normalize_lines(read_cleaned_lines(spark, data_dir))
    sheet_name = F.col("category").alias("sheet_name")
    return build_detail_lines(lines, Audience.everyone(lines, MANAGER)).select(
        "recipient_email",
        sheet_name,
        "row_no",
        "row_id",
        *get_detail_columns(lines, MANAGER),
    )


def rep_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each named rep's two detail sheets, sorted and formatted for display."""
    lines = normalize_lines(read_cleaned_lines(spark, data_dir))
    reps = Audience.of(lines, SALES_REP)
    detail_columns = get_detail_columns(lines, SALES_REP)
    return build_detail_lines(lines, reps).select(
        "recipient_email", "row_no", "row_id", *detail_columns
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the width and format of each detail sheet column, per manager email."""
    lines = normalize_lines(read_cleaned_lines(spark, data_dir))
    formatted_lines = format_for_display(lines, get_detail_columns(lines, MANAGER))
    basement, attic = (
        sheets.profile_columns(
            formatted_lines.filter(is_category(category)),
            ["manager_email", "category"],
            get_detail_columns(lines, MANAGER, category),
        )
        for category in REPORTED_CATEGORIES
    )
    return basement.unionByName(attic)


def single_recipient_lookup(
    spark: SparkSession,
    data_dir: str,
    manager_name: str = "Kolvenmarsh, Ondrel",
    rep_email: str = "tessaro.brindlequay@example.com",
) -> DataFrame:
    """Look up one manager's lines by name and one rep's by email, warning if either has none."""
    lines = with_item_id(cast_money_columns(read_cleaned_lines(spark, data_dir)))

    def get_recipient_lines(role: Role, recipient: str) -> DataFrame:
        matched_lines = filter_recipient_lines(lines, role, recipient)
        if matched_lines.isEmpty():
            logger.warning(
                "There are no lines for %s %r", role.recipient_type, recipient
            )
        return matched_lines.withColumn("recipient_type", F.lit(role.recipient_type))

    combined_lines = get_recipient_lines(MANAGER, manager_name).unionByName(
        get_recipient_lines(SALES_REP, rep_email)
    )
    output_columns = [
        "row_id",
        "category",
        "rep_name",
        "bill_to",
        "item_id",
        "gross_sales",
        "opp_to_floor",
    ]
    return combined_lines.select("recipient_type", *output_columns)


def manager_report_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each manager's four report tables and return the sheet inventory."""
    lines, managers = _load_lines_and_audience(spark, data_dir, MANAGER)
    exported_sheets = export_sheets(
        lines, managers, resolve_output_folder(spark, output_dir)
    )
    return build_sheet_inventory(exported_sheets, managers.members).drop(
        "first_row_id", "last_row_id"
    )


def rep_report_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each rep's two detail tables and return the sheet inventory."""
    lines, reps = _load_lines_and_audience(spark, data_dir, SALES_REP)
    exported_sheets = export_sheets(
        lines, reps, resolve_output_folder(spark, output_dir)
    )
    return build_sheet_inventory(exported_sheets, reps.members).drop("first_rep")


def reconcile_report_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the amounts as shown to managers and reconcile the details with the summary totals."""
    lines = cast_money_columns(read_cleaned_lines(spark, data_dir))
    amounts = lines.select(
        "row_id", "category", *MONEY_COLUMNS, "rep_name", "manager_name"
    )
    output = resolve_output_folder(spark, output_dir)
    return reconcile_totals(
        export_sheets(amounts, Audience.everyone(lines, MANAGER), output)
    )


def manager_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SAMPLE_RUN.run_date,
) -> DataFrame:
    """Write each manager's four-sheet workbook and return it with per-sheet row counts."""
    lines, managers = _load_lines_and_audience(spark, data_dir, MANAGER)
    workbooks = export_workbooks(
        lines, managers, resolve_output_folder(spark, output_dir), run_date
    )
    row_count_columns = (
        "basement_summary_rows",
        "attic_summary_rows",
        "basement_rows",
        "attic_rows",
    )
    return _with_sheet_row_counts(workbooks, *row_count_columns)


def rep_workbook_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SAMPLE_RUN.run_date,
) -> DataFrame:
    """Write each rep's two-sheet workbook and return it with per-sheet row counts."""
    lines, reps = _load_lines_and_audience(spark, data_dir, SALES_REP)
    workbooks = export_workbooks(
        lines, reps, resolve_output_folder(spark, output_dir), run_date
    )
    return _with_sheet_row_counts(workbooks, "basement_rows", "attic_rows")


def upload_columns_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build rep workbooks from the uploads and read back their dates and extra columns."""
    files = read_table(spark, data_dir, "workbook_files")
    output = resolve_output_folder(spark, output_dir)
    header, text = F.col("header"), F.col("text")
    is_date = (canonical_name(header) == "last_trans_date") & F.col("is_number")
    is_extra = canonical_name(header).isNull()
    is_numeric = is_money_header(header) | is_margin_header(header)
    numeric_value = F.when(text.endswith("%"), parse_percent_text(text)).otherwise(
        parse_money_text(text)
    )
    cells = read_detail_cells(export_uploads_to_reps(files, output))
    return cells.filter(is_date | is_extra).select(
        "recipient_email",
        "sheet_name",
        "row_no",
        "header",
        F.when(is_date, excel_serial_to_date(text)).alias("cell_date"),
        F.when(is_extra & is_numeric, numeric_value).alias("cell_number"),
        F.when(is_extra & ~is_numeric, text).alias("cell_text"),
    )


def _load_lines_and_audience(
    spark: SparkSession, data_dir: str, role: Role
) -> tuple[DataFrame, Audience]:
    cleaned_lines = read_cleaned_lines(spark, data_dir)
    return normalize_lines(
        repartition_if_few_files(cleaned_lines, "row_id")
    ), Audience.of(cleaned_lines, role)


def _with_sheet_row_counts(workbooks: DataFrame, *names: str) -> DataFrame:
    row_counts = (
        F.col("sheet_rows")[index].alias(name) for index, name in enumerate(names)
    )
    return workbooks.select("recipient_email", "file_name", *row_counts, "workbook")
