"""Analyses of historical extracts and invoices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginpost.analytics import history, invoices, sketches
from marginpost.queries.common import (
    SAMPLE_RUN,
    invoice_lines,
    resolve_output_folder,
    read_past_extracts,
    read_raw_lines,
)
from marginpost.sinks.tables import Table


def category_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-over-month category transitions of customer-item pairs."""
    return history.category_migration(read_past_extracts(spark, data_dir))


def basement_turnover(
    spark: SparkSession, data_dir: str, run_date: date = SAMPLE_RUN.run_date
) -> DataFrame:
    """Compute each manager's Basement entries and exits since last month's extract."""
    lines = read_raw_lines(spark, data_dir)
    extracts = read_past_extracts(spark, data_dir)
    return history.basement_turnover(lines, extracts, run_date)


def basement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-item pairs that were underpriced for at least three consecutive months."""
    return history.basement_streaks(read_past_extracts(spark, data_dir))


def manager_opportunity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's monthly Basement opportunity, with its change and rank."""
    return history.compute_opportunity_trend(read_past_extracts(spark, data_dir))


def ttm_from_invoices(
    spark: SparkSession, data_dir: str, run_date: date = SAMPLE_RUN.run_date
) -> DataFrame:
    """Compute trailing-twelve-month sales, margins and last sale per customer and item."""
    return invoices.aggregate_trailing_year(invoice_lines(spark, data_dir), run_date)


def margin_bridge(
    spark: SparkSession, data_dir: str, run_date: date = SAMPLE_RUN.run_date
) -> DataFrame:
    """Break down each customer's yearly profit change by price, cost, volume, new and lost items."""
    return invoices.margin_bridge(invoice_lines(spark, data_dir), run_date)


def rolling_ttm_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-twelve-month sales per customer and month."""
    return invoices.compute_rolling_sales(invoice_lines(spark, data_dir))


def invoice_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = SAMPLE_RUN.run_date,
) -> DataFrame:
    """Write the year's transactions for each reported item, bucketed by manager address."""
    table = Table(
        resolve_output_folder(spark, output_dir) / "invoice_drilldown",
        bucket_by="manager_email",
        sort_by=("manager_email", "bill_to", "item_id", "recency_no"),
    )
    lines = read_raw_lines(spark, data_dir)
    sales = invoice_lines(spark, data_dir)
    return table.write(invoices.build_invoice_drilldown(lines, sales, run_date))


def invoices_below_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales below the floor margin in effect at the time of sale."""
    sales = invoice_lines(spark, data_dir)
    extracts = read_past_extracts(spark, data_dir)
    return invoices.find_sales_below_floor(sales, extracts)


def price_change_after_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices before and after a customer-item pair was first flagged as Basement."""
    sales = invoice_lines(spark, data_dir)
    extracts = read_past_extracts(spark, data_dir)
    return invoices.compare_prices_around_first_flag(extracts, sales)


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly buyer sketches per item and estimate distinct buyers over a rolling year."""
    table = Table(
        resolve_output_folder(spark, output_dir) / "buyer_sketches", ("sales_month",)
    )
    stored = table.write(
        sketches.build_monthly_buyer_sketches(invoice_lines(spark, data_dir))
    )
    return sketches.estimate_rolling_buyers(stored)
