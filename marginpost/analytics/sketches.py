"""Approximate aggregations using fixed-size sketches that merge across tasks at any group size."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.analytics.invoices import deduplicate_invoice_lines
from marginpost.functions.dates import month_number, month_start, utc_day
from marginpost.functions.numbers import parse_plain_number
from marginpost.operators.cleaning import is_category, filter_reported_lines
from marginpost.operators.normalize import filter_customer_item_rows, with_item_id
from marginpost.schema import BASEMENT

# 2^14 registers give a standard error of 0.8%, and low cardinalities are nearly exact.
_HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
_SKETCH_MERGE_GROUPS = 1000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def estimate_distinct_reach(lines: DataFrame) -> DataFrame:
    """Estimate the distinct customers and items reported per manager, per RVP and company-wide.

    Sketches are built once per manager and RVP, then unioned to roll up to all three levels.
    """
    sketches = (
        with_item_id(filter_reported_lines(lines))
        .groupBy("manager_email", "rvp_email", "category")
        .agg(
            F.count("*").alias("n_lines"),
            _distinct_sketch("bill_to").alias("customers"),
            _distinct_sketch("item_id").alias("items"),
        )
    )
    scopes = F.map_from_arrays(
        F.lit(["manager", "rvp", "company"]),
        F.array("manager_email", "rvp_email", F.lit("")),
    )
    return (
        sketches.select("*", F.explode(scopes).alias("scope_kind", "scope_email"))
        .filter(F.col("scope_email").isNotNull())
        .groupBy("scope_kind", "scope_email", "category")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("distinct_items"),
        )
    )


def estimate_margin_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th margin percentiles per product group and channel."""
    quantiles = F.percentile_approx(
        "margin", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lines.withColumn("margin", parse_plain_number("comm_margin"))
        .groupBy("cat1", "channel")
        .agg(
            F.count("margin").alias("n_lines"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .filter(F.col("n_lines") > 0)
    )


def find_frequent_basement_items(
    lines: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return all items on at least ``min_share`` of Basement lines, and none below half that share.

    A single pass builds a frequent-items sketch with an error below a quarter of ``min_share``, so
    a threshold at three quarters of it satisfies both bounds. Only sketches are shuffled, and they
    are merged in two stages so that no single task receives every partial sketch.
    """
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(16 / min_share)
    merge_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        with_item_id(lines.filter(is_category(BASEMENT) & F.col("item_no").isNotNull()))
        .select(
            "item_id", (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merger")
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("n_lines"),
            F.expr(f"approx_top_k_accumulate(item_id, {max_tracked})").alias("sketch"),
        )
        # Without a grouping key, an empty partition emits an empty sketch that Spark cannot combine.
        .groupBy(F.lit(True))
        .agg(
            F.sum("n_lines").alias("total_lines"),
            F.expr(f"approx_top_k_estimate({merge_expr}, {top_k})").alias("top"),
        )
        .select(F.inline("top").alias("item_id", "est_lines"), "total_lines")
        .filter(F.col("est_lines") >= 0.75 * min_share * F.col("total_lines"))
    )


def build_monthly_buyer_sketches(invoices: DataFrame) -> DataFrame:
    """Count sales and build an HLL sketch of distinct buyers per item and month."""
    purchases = filter_customer_item_rows(invoices.filter(F.col("quantity") > 0))
    month = month_start(utc_day("invoiced_at")).alias("sales_month")
    return (
        deduplicate_invoice_lines(purchases, "bill_to", "item_id", month)
        .groupBy("item_id", "sales_month")
        .agg(
            F.count("*").alias("month_lines"),
            _distinct_sketch("bill_to").alias("buyers"),
        )
    )


def estimate_rolling_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate trailing 12-month buyers per item from ``build_monthly_buyer_sketches`` output."""
    window = (
        Window.partitionBy("item_id")
        .orderBy(month_number("sales_month"))
        .rangeBetween(-11, 0)
    )
    buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(window))
    return sketches.select(
        "item_id", "sales_month", "month_lines", buyers.alias("ttm_customers")
    )


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_PRECISION
    )
