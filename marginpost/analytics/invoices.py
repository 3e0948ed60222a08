"""Analyses of the invoice transactions underlying the extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.analytics.history import CUSTOMER_ITEM_KEYS, deduplicate_monthly_pairs
from marginpost.functions.dates import (
    in_trailing_year,
    month_number,
    month_of_number,
    utc_day,
)
from marginpost.functions.numbers import (
    to_decimal,
    plausible_margin,
    safe_divide,
    to_thousandths,
    total,
)
from marginpost.operators.cleaning import is_category, filter_reported_lines
from marginpost.operators.normalize import filter_customer_item_rows, with_item_id
from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import descending, number_rows
from marginpost.scale.staging import stage
from marginpost.schema import BASEMENT


def deduplicate_invoice_lines(invoices: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per invoice line with its ID and ``columns``, which may include ``item_id``.

    Redelivered records are exact duplicates, so a distinct over just these columns removes them.
    """
    return with_item_id(invoices).select("invoice_line_id", *columns).distinct()


def is_costed_sale() -> Column:
    """Return whether an invoice line has a margin: a positive amount and a non-null cost."""
    return (F.col("amount_cents") > 0) & F.col("cost_cents").isNotNull()


def is_priced_sale() -> Column:
    """Return whether an invoice line has a unit price: a positive amount and quantity."""
    return (F.col("amount_cents") > 0) & (F.col("quantity") > 0)


def line_margin() -> Column:
    """Return an invoice line's margin as a fraction of its amount."""
    return safe_divide(F.col("amount_cents") - F.col("cost_cents"), "amount_cents")


def overall_margin() -> Column:
    """Return the aggregate margin over lines with both an amount and a cost, including returns."""
    amount = F.when(F.col("cost_cents").isNotNull(), F.col("amount_cents"))
    return safe_divide(F.sum(amount - F.col("cost_cents")), F.sum(amount))


def shortfall_milli() -> Column:
    """Return a line's exact profit shortfall against ``floor_milli``, in thousandths of a cent."""
    amount = to_decimal("amount_cents")
    return (
        amount * F.col("floor_milli").cast("short")
        - (amount - to_decimal("cost_cents")) * 1000
    )


def aggregate_trailing_year(invoices: DataFrame, as_of: date) -> DataFrame:
    """Aggregate sales, margins and last transaction date per customer and item.

    Covers the twelve months before the month of ``as_of``.
    """
    recent = filter_customer_item_rows(
        invoices.filter(in_trailing_year("invoiced_at", as_of))
    )
    recency_key = F.when(is_costed_sale(), F.struct("invoiced_at", "invoice_line_id"))
    return (
        deduplicate_invoice_lines(
            recent, *CUSTOMER_ITEM_KEYS, "invoiced_at", "amount_cents", "cost_cents"
        )
        .groupBy(*CUSTOMER_ITEM_KEYS)
        .agg(
            F.count("*").alias("n_lines"),
            total("amount_cents").alias("sales_cents"),
            overall_margin().alias("comm_margin"),
            F.max_by(line_margin(), recency_key).alias("last_comm_margin"),
            utc_day(F.max("invoiced_at")).alias("last_trans_date"),
        )
    )


def margin_bridge(invoices: DataFrame, as_of: date) -> DataFrame:
    """Decompose each customer's change in profit from the prior year to the trailing year.

    Items sold in only one year count as new or lost. For the rest, the prior amount and cost are
    restated at the current quantity, truncated toward zero to whole cents. The differences between
    current and restated values are the price and cost effects, and the remainder is the volume
    effect. The five components sum exactly to the change in profit.
    """
    is_current = in_trailing_year("invoiced_at", as_of)
    is_prior = in_trailing_year("invoiced_at", date(as_of.year - 1, as_of.month, 1))
    valid_invoices = invoices.filter((F.col("quantity") > 0) & (is_current | is_prior))
    valid_invoices = filter_customer_item_rows(
        valid_invoices.dropna(subset=["amount_cents", "cost_cents"])
    )
    measures = ("quantity", "amount_cents", "cost_cents")
    sales = deduplicate_invoice_lines(
        valid_invoices, *CUSTOMER_ITEM_KEYS, is_current.alias("is_current"), *measures
    )

    def sum_measures(in_year: Column) -> Column:
        return F.struct(
            *(F.sum(F.when(in_year, to_decimal(name))).alias(name) for name in measures)
        )

    def profit(totals: Column) -> Column:
        return totals["amount_cents"] - totals["cost_cents"]

    def restate_prior(name: str) -> Column:
        return F.expr(f"prior.{name} * current.quantity div prior.quantity")

    prior, current = F.col("prior"), F.col("current")
    effects = {
        "prior_profit": profit(prior),
        "current_profit": profit(current),
        "new_items": F.when(prior["quantity"].isNull(), profit(current)),
        "lost_items": F.when(current["quantity"].isNull(), -profit(prior)),
        "price_effect": current["amount_cents"] - restate_prior("amount_cents"),
        "cost_effect": restate_prior("cost_cents") - current["cost_cents"],
        "volume_effect": restate_prior("amount_cents")
        - restate_prior("cost_cents")
        - profit(prior),
    }
    return (
        sales.groupBy(*CUSTOMER_ITEM_KEYS)
        .agg(
            sum_measures(~F.col("is_current")).alias("prior"),
            sum_measures(F.col("is_current")).alias("current"),
        )
        .groupBy("bill_to")
        .agg(
            *(total(value).cast("long").alias(name) for name, value in effects.items())
        )
    )


def compute_rolling_sales(invoices: DataFrame) -> DataFrame:
    """Compute each customer's monthly and trailing-twelve-month (TTM) sales.

    Also returns TTM sales as posted by each month's close. Months without sales are filled in
    between a customer's first and last sale.
    """
    sold_month = F.col("sold")
    posted_month = F.col("posted")
    month = F.col("month")
    monthly_totals = (
        deduplicate_invoice_lines(
            invoices.filter(F.col("bill_to").isNotNull()),
            "bill_to",
            "amount_cents",
            month_number(utc_day("invoiced_at")).alias("sold"),
            month_number(utc_day("posted_at")).alias("posted"),
        )
        .groupBy("bill_to", "sold", "posted")
        .agg(total("amount_cents").alias("cents"))
    )
    # Explode each total over the 12 months it contributes to, and further to fill longer sales gaps.
    customer_window = Window.partitionBy("bill_to")
    next_sold_month = F.lead(sold_month).over(
        customer_window.orderBy(sold_month, posted_month)
    )
    end_month = F.least(
        F.greatest(sold_month + 11, next_sold_month),
        F.max(sold_month).over(customer_window),
    )
    in_ttm = month - sold_month < 12
    return (
        monthly_totals.withColumn("until", end_month)
        .withColumn("month", F.explode(F.sequence(sold_month, "until")))
        .groupBy("bill_to", month_of_number(month).alias("sales_month"))
        .agg(
            total("cents", month == sold_month).alias("month_cents"),
            total("cents", in_ttm).alias("ttm_cents"),
            total("cents", in_ttm & (posted_month <= month)).alias(
                "ttm_at_close_cents"
            ),
        )
    )


def build_invoice_drilldown(
    lines: DataFrame, invoices: DataFrame, as_of: date
) -> DataFrame:
    """Return trailing-year invoice lines for each manager's reported items, ranked newest first."""
    reported = (
        filter_customer_item_rows(filter_reported_lines(lines))
        .groupBy("manager_email", *CUSTOMER_ITEM_KEYS)
        .agg(F.bool_or(is_category(BASEMENT)).alias("in_basement"))
    )
    recent = filter_customer_item_rows(
        invoices.filter(in_trailing_year("invoiced_at", as_of))
    )
    detail_columns = ["invoiced_at", "quantity", "amount_cents"]
    # Number rows before the join to avoid repeating the work for managers who report the same item.
    numbered = number_rows(
        stage(deduplicate_invoice_lines(recent, *CUSTOMER_ITEM_KEYS, *detail_columns)),
        CUSTOMER_ITEM_KEYS,
        [descending(F.unix_micros("invoiced_at")), descending("invoice_line_id")],
        "recency_no",
    )
    return (
        LookupTable(reported, CUSTOMER_ITEM_KEYS)
        .join(numbered, spread_by="invoice_line_id")
        .select(
            "manager_email",
            "invoice_line_id",
            *CUSTOMER_ITEM_KEYS,
            "in_basement",
            *detail_columns,
            "recency_no",
        )
    )


def find_sales_below_floor(invoices: DataFrame, extracts: DataFrame) -> DataFrame:
    """Find sales below the floor margin in effect on their invoice date.

    A floor is effective from its extract month until the pair's next floor. Each pair has at most
    one floor per month, which bounds the join fan-out per sale.
    """
    next_floor_month = F.lead("floor_month").over(
        Window.partitionBy(*CUSTOMER_ITEM_KEYS).orderBy("floor_month")
    )
    floors = (
        deduplicate_monthly_pairs(extracts, "floor_margin", "rep_email")
        .select(
            *CUSTOMER_ITEM_KEYS,
            "rep_email",
            F.col("report_month").alias("floor_month"),
            to_thousandths(plausible_margin("floor_margin")).alias("floor_milli"),
        )
        .filter(F.col("floor_milli").isNotNull())
        .withColumn("replaced_on", next_floor_month)
    )
    sales = deduplicate_invoice_lines(
        filter_customer_item_rows(invoices.filter(is_costed_sale())),
        *CUSTOMER_ITEM_KEYS,
        utc_day("invoiced_at").alias("day"),
        "amount_cents",
        "cost_cents",
    )
    invoice_date = F.col("day")
    return (
        LookupTable(floors, CUSTOMER_ITEM_KEYS)
        .join(sales, spread_by="invoice_line_id")
        .filter(invoice_date >= F.col("floor_month"))
        .filter(F.isnull("replaced_on") | (invoice_date < F.col("replaced_on")))
        .filter(shortfall_milli() > 0)
        .select(
            "invoice_line_id",
            *CUSTOMER_ITEM_KEYS,
            "floor_month",
            "floor_milli",
            (shortfall_milli().cast("double") / 1000).alias("shortfall_cents"),
            "rep_email",
        )
    )


def compare_prices_around_first_flag(
    extracts: DataFrame, invoices: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compare each pair's units and mean price before and after it was first flagged Basement."""
    first_flags = LookupTable(
        deduplicate_monthly_pairs(extracts, "category")
        .filter(is_category(BASEMENT))
        .groupBy(*CUSTOMER_ITEM_KEYS)
        .agg(F.min("report_month").alias("flagged_month")),
        CUSTOMER_ITEM_KEYS,
    )
    priced_sales = filter_customer_item_rows(invoices.filter(is_priced_sale()))
    sales = deduplicate_invoice_lines(
        priced_sales, *CUSTOMER_ITEM_KEYS, "invoiced_at", "quantity", "amount_cents"
    )
    days_since_flag = F.col("days_since_flag")
    totals = (
        first_flags.join(sales, spread_by="invoice_line_id")
        .withColumn(
            "days_since_flag", F.date_diff(utc_day("invoiced_at"), "flagged_month")
        )
        .filter(days_since_flag.between(-window_days, window_days - 1))
        .unionByName(first_flags.rows, allowMissingColumns=True)
        .groupBy(*CUSTOMER_ITEM_KEYS, "flagged_month")
        .agg(
            total("quantity", days_since_flag < 0).alias("units_before"),
            total("quantity", days_since_flag >= 0).alias("units_after"),
            total("amount_cents", days_since_flag < 0).alias("cents_before"),
            total("amount_cents", days_since_flag >= 0).alias("cents_after"),
        )
    )
    # Cross-multiply to compare the two prices without rounding error.
    scaled_after = to_decimal("cents_after") * to_decimal("units_before")
    scaled_before = to_decimal("cents_before") * to_decimal("units_after")
    return totals.withColumns(
        {
            "price_before": safe_divide("cents_before", "units_before"),
            "price_after": safe_divide("cents_after", "units_after"),
            "raised": F.when(
                F.least("units_before", "units_after") > 0, scaled_after > scaled_before
            ),
        }
    ).drop("cents_before", "cents_after")
