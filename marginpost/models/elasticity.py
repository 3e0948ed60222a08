"""Estimate the price elasticity of demand for each item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.analytics.invoices import deduplicate_invoice_lines, is_priced_sale

# Below this log-price variance, an item's price is treated as constant.
_MIN_PRICE_VARIANCE = 1e-4


def compute_price_moments(invoices: DataFrame) -> DataFrame:
    """Compute per-item means, variance and covariance of log unit price and log quantity."""
    priced_sales = invoices.filter(is_priced_sale() & F.col("item_no").isNotNull())
    log_price = F.ln(F.col("amount_cents") / F.col("quantity"))
    log_quantity = F.ln("quantity")
    return (
        deduplicate_invoice_lines(priced_sales, "item_id", "quantity", "amount_cents")
        .groupBy("item_id")
        .agg(
            F.count("*").alias("n_lines"),
            (F.sum("amount_cents") / F.sum("quantity")).alias("mean_price_cents"),
            F.avg(log_price).alias("log_price"),
            F.avg(log_quantity).alias("log_quantity"),
            F.var_pop(log_price).alias("variance"),
            F.covar_pop(log_price, log_quantity).alias("covariance"),
        )
    )


def estimate_price_elasticities(invoices: DataFrame, min_lines: int = 10) -> DataFrame:
    """Fit a least-squares regression of log quantity on log unit price for each item."""
    variance = F.col("variance")
    slope = F.when(variance >= _MIN_PRICE_VARIANCE, F.col("covariance") / variance)
    return (
        compute_price_moments(invoices)
        .filter(F.col("n_lines") >= min_lines)
        .select(
            "item_id",
            "n_lines",
            "mean_price_cents",
            slope.alias("elasticity"),
            (F.col("log_quantity") - slope * F.col("log_price")).alias("intercept"),
        )
    )
