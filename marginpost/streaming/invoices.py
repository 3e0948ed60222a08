"""Daily aggregates and alerts from a stream of invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.analytics.history import CUSTOMER_ITEM_KEYS
from marginpost.analytics.invoices import (
    is_costed_sale,
    line_margin,
    overall_margin,
    shortfall_milli,
)
from marginpost.folders import Folder
from marginpost.functions.dates import MICROS_PER_DAY, utc_day
from marginpost.functions.numbers import plausible_margin, to_thousandths, total
from marginpost.operators.cleaning import is_category
from marginpost.operators.normalize import filter_customer_item_rows
from marginpost.scale.joins import LookupTable
from marginpost.scale.latest import get_latest_rows
from marginpost.scale.staging import stage_measured
from marginpost.schema import BASEMENT
from marginpost.sinks.tables import Table
from marginpost.sinks.versions import VersionedTable
from marginpost.streaming.jobs import (
    RunningJob,
    for_each_batch,
    write_batch,
    upsert_into,
)


def maintain_daily_margins(
    invoices: DataFrame, output: Folder, interval: str | None = None
) -> RunningJob:
    """Maintain daily sales and margin per customer, updating past days when late lines arrive."""
    posting_delay_us = F.unix_micros("posted_at") - F.unix_micros("invoiced_at")
    daily_margins = (
        invoices.filter(F.col("bill_to").isNotNull())
        .dropDuplicates(["invoice_line_id"])
        .groupBy("bill_to", utc_day("invoiced_at").alias("sales_day"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(posting_delay_us > MICROS_PER_DAY).alias("late_lines"),
            total("amount_cents").alias("sales_cents"),
            overall_margin().alias("margin"),
        )
    )
    table = VersionedTable(output / "daily_margins", ("sales_day", "bill_to"))
    return upsert_into(table, daily_margins, output, interval)


def alert_below_floor(
    lines: DataFrame, invoices: DataFrame, output: Folder, interval: str | None = None
) -> RunningJob:
    """Write one alert per incoming sale of a Basement item below its floor margin in the extract.

    The job's only state is the alerts table, which it uses to deduplicate redelivered sales.
    """
    floor_lookup = LookupTable(_get_monitored_pairs(lines), CUSTOMER_ITEM_KEYS)
    table = Table(
        output / "below_floor_alerts", ("batch_id",), sort_by=("invoice_line_id",)
    )

    def write_alerts(sales: DataFrame, batch_id: int) -> None:
        below_floor = floor_lookup.join(sales, spread_by="invoice_line_id").filter(
            shortfall_milli() > 0
        )
        columns = [
            "invoice_line_id",
            "invoiced_at",
            "rep_email",
            *CUSTOMER_ITEM_KEYS,
            "floor_milli",
        ]
        alerts = below_floor.select(*columns, line_margin().alias("margin")).distinct()
        if table.exists():
            # Ids increase in posting order, so Parquet predicate pushdown skips older alerts.
            alerts, stats = stage_measured(alerts, least=F.min("invoice_line_id"))
            is_recent = (F.col("batch_id") < batch_id) & (
                F.col("invoice_line_id") >= stats["least"]
            )
            alerts = alerts.join(
                table.read().filter(is_recent), "invoice_line_id", "left_anti"
            )
        write_batch(table, alerts, batch_id)

    new_sales = filter_customer_item_rows(invoices.filter(is_costed_sale())).select(
        "invoice_line_id",
        "invoiced_at",
        *CUSTOMER_ITEM_KEYS,
        "amount_cents",
        "cost_cents",
    )
    query = for_each_batch(new_sales, write_alerts, output, table.folder.name, interval)
    return RunningJob([query], lambda: table.read().drop("batch_id"))


def _get_monitored_pairs(lines: DataFrame) -> DataFrame:
    """Return customer-item pairs whose latest line is Basement with a rep email and valid floor."""
    rows = filter_customer_item_rows(lines).select(
        *CUSTOMER_ITEM_KEYS, "row_id", "category", "rep_email", "floor_margin"
    )
    floor_milli = to_thousandths(plausible_margin("floor_margin")).alias("floor_milli")
    basement = get_latest_rows(rows, CUSTOMER_ITEM_KEYS, ["row_id"]).filter(
        is_category(BASEMENT)
    )
    return basement.select(*CUSTOMER_ITEM_KEYS, "rep_email", floor_milli).dropna()
