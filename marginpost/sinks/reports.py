"""Store reports as tables, one per sheet. Unlike workbooks, tables have no row limit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.display import parse_money_text
from marginpost.functions.numbers import total
from marginpost.operators.sheets import Sheet
from marginpost.scale.parallel import run_concurrently
from marginpost.sinks.tables import Table


def sheet_table(folder: Folder, sheet_name: str) -> Table:
    """Return the table for a sheet. Use its ``lookup`` to read a recipient's rows by email."""
    return Table(
        folder / sheet_name.lower().replace(" ", "_"),
        bucket_by="recipient_email",
        sort_by=("recipient_email", "row_no"),
        rebalance=False,
    )


def store_sheets(
    sheets: Sequence[Sheet], folder: Folder, recipients_df: DataFrame | None = None
) -> list[Sheet]:
    """Write each sheet to its table and return sheets backed by the stored data.

    Overwrites all existing output or, if ``recipients_df`` is given, only the rows matching its
    ``recipient_email`` values.
    """

    def write_sheet(sheet: Sheet) -> Sheet:
        table = sheet_table(folder, sheet.name)
        if recipients_df is None:
            return replace(sheet, rows=table.write(sheet.rows))
        table.upsert(sheet.rows, recipients_df)
        return replace(sheet, rows=table.read_for_update(recipients_df))

    return run_concurrently(
        folder.spark, [partial(write_sheet, sheet) for sheet in sheets]
    )


def build_sheet_inventory(
    sheets: Sequence[Sheet], recipients_df: DataFrame
) -> DataFrame:
    """Summarize row count, gross sales, and first and last entries per recipient and sheet.

    ``n_rows`` includes the total row; the other metrics exclude it.
    """
    sheet_numbers = F.sequence(F.lit(1), F.lit(len(sheets)))
    all_sheets_df = recipients_df.select(
        "recipient_email", F.explode(sheet_numbers).alias("sheet_no")
    )
    is_data_row = ~F.col("is_total")
    is_first_row = is_data_row & (F.col("row_no") == 1)
    return (
        _union_sheets(sheets)
        .unionByName(all_sheets_df, allowMissingColumns=True)
        .groupBy("recipient_email", "sheet_no")
        .agg(
            F.lit([sheet.name for sheet in sheets])[F.col("sheet_no") - 1].alias(
                "sheet_name"
            ),
            F.count("row_no").alias("n_rows"),
            total(parse_money_text("gross_sales"), is_data_row).alias("gross_sales"),
            F.max(F.when(is_first_row, F.col("rep_name"))).alias("first_rep"),
            F.min_by("row_id", "row_no").alias("first_row_id"),
            F.max_by("row_id", "row_no").alias("last_row_id"),
        )
    )


def reconcile_totals(sheets: Sequence[Sheet]) -> DataFrame:
    """Reconcile gross sales on each manager's detail sheets against the summary total.

    Both amounts are parsed from the formatted text. Lines with no rep name explain the difference.
    """
    sales = parse_money_text("gross_sales")
    is_detail_row = F.col("row_id").isNotNull()
    return (
        _union_sheets(sheets)
        .groupBy("recipient_email", "category")
        .agg(
            total(sales, is_detail_row).alias("detail_sales"),
            total(sales, F.col("is_total")).alias("summary_sales"),
            F.max(F.when(F.col("is_total"), F.col("gross_sales"))).alias(
                "summary_text"
            ),
            F.count_if(is_detail_row & F.isnull("rep_name")).alias("unnamed_lines"),
        )
        .withColumn("difference", F.col("detail_sales") - F.col("summary_sales"))
    )


def _union_sheets(sheets: Sequence[Sheet]) -> DataFrame:
    """Union all sheets, selecting only the columns needed for validation."""
    defaults = {
        "is_total": F.lit(False),
        "row_id": F.lit(None).cast("long"),
        "rep_name": F.lit(None).cast("string"),
    }
    sheet_dfs = [
        sheet.rows.select(
            "recipient_email",
            F.lit(sheet_no).cast("long").alias("sheet_no"),
            F.lit(sheet.category).alias("category"),
            "row_no",
            "gross_sales",
            *(
                name if name in sheet.rows.columns else default.alias(name)
                for name, default in defaults.items()
            ),
        )
        for sheet_no, sheet in enumerate(sheets, 1)
    ]
    return reduce(DataFrame.unionByName, sheet_dfs)
