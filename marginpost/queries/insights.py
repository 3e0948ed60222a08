"""Audits and analyses of the current extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginpost.analytics import audits, margins, opportunity, similarity, sketches
from marginpost.queries.common import SAMPLE_RVP, resolve_output_folder, read_raw_lines
from marginpost.sinks.tables import Table


def cleaning_audit(
    spark: SparkSession, data_dir: str, rvp: str | None = SAMPLE_RVP
) -> DataFrame:
    """Report the line count and dollar amount removed by each cleaning rule."""
    return audits.cleaning_audit(read_raw_lines(spark, data_dir), rvp)


def coercion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values silently coerced to zero, per measure and manager."""
    return audits.audit_numeric_coercion(read_raw_lines(spark, data_dir))


def duplicate_customer_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer-item pairs and how much they inflate sales."""
    return audits.find_duplicate_customer_items(read_raw_lines(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of each manager's reported lines for manual review."""
    return audits.sample_lines_for_review(read_raw_lines(spark, data_dir))


def hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up Basement and Attic totals at every level, from rep to company."""
    return opportunity.build_hierarchy_rollup(read_raw_lines(spark, data_dir))


def opportunity_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of Basement opportunity by channel, product group, vendor and visibility."""
    table = Table(
        resolve_output_folder(spark, output_dir) / "opportunity_cube",
        sort_by=("grouped_by",),
    )
    return table.write(
        opportunity.build_opportunity_cube(read_raw_lines(spark, data_dir))
    )


def top_customers_per_rep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's top five customers by Basement opportunity, for use as a call list."""
    return opportunity.find_top_customers(read_raw_lines(spark, data_dir))


def opportunity_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by Basement opportunity, with the cumulative share of the total."""
    return opportunity.opportunity_pareto(read_raw_lines(spark, data_dir))


def key_value_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top items that account for most of each customer's spend."""
    return opportunity.find_key_value_items(read_raw_lines(spark, data_dir))


def customer_margin_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each customer's Basement opportunity would offset lowering its Attic prices."""
    return opportunity.compute_margin_offsets(read_raw_lines(spark, data_dir))


def peer_margin_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each line's margin with other customers' margins for the same item and channel."""
    return margins.compute_peer_benchmark(read_raw_lines(spark, data_dir))


def margin_band_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's lines by margin band, relative to the floor, target and start margins."""
    return margins.count_lines_by_margin_band(read_raw_lines(spark, data_dir))


def margin_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find margins that are outliers for their item and need review."""
    return margins.margin_outliers(read_raw_lines(spark, data_dir))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers who buy similar sets of items."""
    return similarity.find_similar_customers(read_raw_lines(spark, data_dir))


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reported customers and items per manager, per RVP and company-wide."""
    return sketches.estimate_distinct_reach(read_raw_lines(spark, data_dir))


def approx_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate margin quantiles per product group and channel."""
    return sketches.estimate_margin_quantiles(read_raw_lines(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently underpriced items, as candidates for a central price change."""
    return sketches.find_frequent_basement_items(read_raw_lines(spark, data_dir))
