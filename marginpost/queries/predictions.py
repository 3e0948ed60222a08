"""Queries that fit models and return predictions. Models with a holdout set report metrics on it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginpost.models import effects, segments
from marginpost.models.categories import suggest_categories
from marginpost.models.elasticity import estimate_price_elasticities
from marginpost.models.expected_margin import predict_expected_margins
from marginpost.models.labelling import rebuild_extract
from marginpost.models.price_increases import PricingPolicy, recommend_prices
from marginpost.models.product_groups import suggest_product_groups
from marginpost.models.recovery import predict_recovery
from marginpost.queries.common import (
    SAMPLE_RUN,
    invoice_lines,
    resolve_output_folder,
    read_past_extracts,
    read_raw_lines,
)
from marginpost.sources.tables import read_table


def margin_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer and item effects on margin, each controlling for the other."""
    return effects.estimate_margin_effects(read_raw_lines(spark, data_dir))


def category_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each line's category with a classifier trained on the labelled lines."""
    return suggest_categories(read_raw_lines(spark, data_dir)).report(
        resolve_output_folder(spark, output_dir)
    )


def expected_margin_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each line's expected margin from its item, customer and channel."""
    return predict_expected_margins(read_raw_lines(spark, data_dir)).report(
        resolve_output_folder(spark, output_dir)
    )


def product_group_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each item's product group with a classifier trained on item descriptions."""
    predictions = suggest_product_groups(read_raw_lines(spark, data_dir))
    return predictions.report(resolve_output_folder(spark, output_dir))


def basement_recovery_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_from: date = date(2024, 11, 1),
) -> DataFrame:
    """Predict the probability that each Basement item leaves that category by the next month."""
    predictions = predict_recovery(read_past_extracts(spark, data_dir), holdout_from)
    return predictions.report(resolve_output_folder(spark, output_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into eight segments by product mix."""
    return segments.segment_customers(read_raw_lines(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each item's price elasticity of demand."""
    return estimate_price_elasticities(invoice_lines(spark, data_dir))


def rebuild_extract_from_invoices(
    spark: SparkSession, data_dir: str, run_date: date = SAMPLE_RUN.run_date
) -> DataFrame:
    """Rebuild a labelled extract from transactions, ready for a report run."""
    return rebuild_extract(
        invoice_lines(spark, data_dir), read_raw_lines(spark, data_dir), run_date
    )


def price_increase_recommendation(
    spark: SparkSession,
    data_dir: str,
    policy: PricingPolicy = PricingPolicy(),
    sales_table: str = "invoice_lines",
) -> DataFrame:
    """Recommend the price increase that maximizes margin gain for each Basement line."""
    sales = read_table(spark, data_dir, sales_table)
    lines = read_raw_lines(spark, data_dir)
    extracts = read_past_extracts(spark, data_dir)
    return recommend_prices(lines, sales, extracts, policy)
