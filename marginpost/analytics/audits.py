"""Data quality audits for a raw extract: rejected lines, coercion failures and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.functions.numbers import money, parse_plain_number, total
from marginpost.operators.cleaning import (
    REJECTION_REASONS,
    rejection_reason,
    filter_reported_lines,
)
from marginpost.operators.normalize import filter_customer_item_rows, cast_money_columns
from marginpost.schema import MEASURE_COLUMNS, SHEET_COLUMNS


def cleaning_audit(lines: DataFrame, rvp: str | None = None) -> DataFrame:
    """Return line counts and dollar totals for each rejection reason plus 'kept' (four rows).

    Each rejected line is attributed to the first cleaning rule it fails.
    """
    reason = F.coalesce(rejection_reason(rvp), F.lit("kept")).alias("reason")
    all_reasons = lines.sparkSession.range(1).select(
        F.explode(F.lit([*REJECTION_REASONS, "kept"])).alias("reason")
    )
    return (
        cast_money_columns(
            lines.select(
                reason, F.lit(1).alias("n_lines"), "gross_sales", "opp_to_floor"
            )
        )
        .unionByName(all_reasons, allowMissingColumns=True)
        .groupBy("reason")
        .agg(
            *(
                total(name).alias(name)
                for name in ("n_lines", "gross_sales", "opp_to_floor")
            )
        )
    )


def audit_numeric_coercion(lines: DataFrame) -> DataFrame:
    """Count null, plain numeric and unparseable values per manager and measure.

    Unparseable values are the ones silently coerced to zero.
    """
    text = F.col("unparsed_text")
    n_cells = F.col("count")
    is_unparsed = text.isNotNull()
    return (
        lines.unpivot("manager_email", list(MEASURE_COLUMNS), "measure", "cell")
        .withColumn("is_plain", parse_plain_number("cell").isNotNull())
        .withColumn(
            "unparsed_text", F.when(~F.col("is_plain"), F.col("cell").cast("string"))
        )
        .groupBy("manager_email", "measure", "is_plain", "unparsed_text")
        .count()
        .groupBy("manager_email", "measure")
        .agg(
            total(n_cells, ~F.col("is_plain") & ~is_unparsed).alias("n_null"),
            total(n_cells, F.col("is_plain")).alias("n_plain"),
            total(n_cells, is_unparsed).alias("n_unparsed"),
            total(n_cells, text.rlike("[0-9]")).alias("n_with_digits"),
            F.min_by(text, F.when(is_unparsed, F.struct(-n_cells, text))).alias(
                "commonest_text"
            ),
        )
    )


def find_duplicate_customer_items(lines: DataFrame) -> DataFrame:
    """Return duplicated customer-item pairs and the excess sales from all but their last line."""
    # Group by a hash of the 27 columns to reduce shuffle size.
    row_hash = F.unhex(F.sha2(F.to_json(F.array(*map(_as_string, SHEET_COLUMNS))), 256))
    sales = F.col("sales")
    return (
        filter_customer_item_rows(lines)
        .withColumns({"variant": row_hash, "sales": money("gross_sales")})
        .groupBy("bill_to", "item_id", "variant", "category", "sales")
        .agg(F.count("*").alias("copies"), F.max("row_id").alias("row_id"))
        .groupBy("bill_to", "item_id")
        .agg(
            F.sum("copies").alias("n_lines"),
            F.count("*").alias("n_variants"),
            F.count_distinct(F.struct("category")).alias("n_categories"),
            F.max("row_id").alias("last_row_id"),
            (F.sum(sales * F.col("copies")) - F.max_by(sales, "row_id")).alias(
                "excess_sales"
            ),
        )
        .filter(F.col("n_lines") > 1)
    )


def sample_lines_for_review(
    lines: DataFrame, lines_per_sheet: int = 10, seed: int = 0
) -> DataFrame:
    """Sample each manager's Basement and Attic lines uniformly, stratified by category.

    Lines are ranked by a hash of their ID, so the sample is deterministic for a given seed. Spark
    applies the limit in each task before the shuffle.
    """
    strata_keys = ["manager_email", "category"]
    reported = filter_reported_lines(lines).select("row_id", *strata_keys)
    sample_window = Window.partitionBy(*strata_keys).orderBy(
        F.xxhash64(F.lit(seed), "row_id"), "row_id"
    )
    sampled = reported.withColumn("draw", F.row_number().over(sample_window)).filter(
        F.col("draw") <= lines_per_sheet
    )
    strata_sizes = reported.groupBy(*strata_keys).agg(
        F.count("*").alias("stratum_lines")
    )
    return sampled.join(strata_sizes, strata_keys).select(
        "row_id", *strata_keys, "stratum_lines"
    )


def _as_string(name: str) -> Column:
    return F.col(name).cast("string")
