"""Margin analyses for a raw extract: peer benchmarks, guide margin bands and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import (
    to_decimal,
    money,
    parse_plain_number,
    plausible_margin,
    safe_divide,
    to_thousandths,
)
from marginpost.operators.normalize import filter_customer_item_rows, with_item_id
from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import running_sums
from marginpost.scale.staging import stage

# Margin bands in ascending order, each mapped to the column holding its exclusive upper bound.
_BAND_LIMITS = {
    "below_floor": "floor_margin",
    "below_target": "target_margin",
    "below_start": "start_margin",
}


def compute_peer_benchmark(lines: DataFrame) -> DataFrame:
    """Compare each line's margin to other customers' sales-weighted mean for its item and channel.

    Peer totals are the market totals minus the customer's own, which avoids a line-level self-join.
    """
    market_keys = ["item_id", "channel"]
    margin_milli = F.col("margin_milli").cast("short")
    valid_lines = stage(
        filter_customer_item_rows(lines)
        .select(
            "row_id",
            "bill_to",
            *market_keys,
            money("gross_sales").alias("sales"),
            to_thousandths(plausible_margin("comm_margin")).alias("margin_milli"),
        )
        .dropna(subset=["channel", "margin_milli"])
        .filter(F.col("sales") > 0)
    ).withColumns(
        {"sales": to_decimal("sales"), "earned": to_decimal("sales") * margin_milli}
    )

    customer_totals = valid_lines.groupBy(*market_keys, "bill_to").agg(
        F.count("*").alias("own_lines"),
        F.sum("sales").alias("own_sales"),
        F.sum("earned").alias("own_earned"),
    )
    market_totals = customer_totals.groupBy(*market_keys).agg(
        (F.count("*") - 1).alias("peer_customers"),
        F.sum("own_sales").alias("market_sales"),
        F.sum("own_earned").alias("market_earned"),
    )
    # Most customers have one line per market, which already holds their totals and needs no lookup.
    multi_line_totals = LookupTable(
        customer_totals.filter(F.col("own_lines") > 1), [*market_keys, "bill_to"]
    )
    joined = multi_line_totals.join(
        LookupTable(market_totals, market_keys).join(valid_lines, "row_id"),
        "row_id",
        "left",
    )

    peer_sales = F.col("market_sales") - F.coalesce("own_sales", "sales")
    peer_profit_milli = F.col("market_earned") - F.coalesce("own_earned", "earned")
    scaled_diff = peer_sales * margin_milli - peer_profit_milli
    comparison = (
        F.when(scaled_diff > 0, "above")
        .when(scaled_diff < 0, "below")
        .when(peer_sales > 0, "level")
    )
    return joined.select(
        "row_id",
        "item_id",
        "margin_milli",
        "peer_customers",
        safe_divide(peer_profit_milli, peer_sales).alias("peer_milli"),
        comparison.alias("side"),
    )


def count_lines_by_margin_band(lines: DataFrame) -> DataFrame:
    """Count the lines in each guide margin band per manager and product group."""
    margin_columns = ["comm_margin", *_BAND_LIMITS.values()]
    band = F.when(F.greatest(*map(F.isnull, margin_columns)), "unknown_band")
    for name, upper_bound in _BAND_LIMITS.items():
        band = band.when(F.col("comm_margin") < F.col(upper_bound), name)
    bands = ["unknown_band", *_BAND_LIMITS, "at_start_or_more"]
    return (
        lines.filter(F.col("manager_email").isNotNull())
        .withColumns(
            {name: to_thousandths(parse_plain_number(name)) for name in margin_columns}
        )
        .withColumn("band", band.otherwise(bands[-1]))
        .groupBy("manager_email", "cat1")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(F.col("band") == name).alias(name) for name in bands),
        )
    )


def margin_outliers(
    lines: DataFrame, mad_threshold: float = 5, min_lines: int = 10
) -> DataFrame:
    """Find margin outliers per item using the median absolute deviation (MAD).

    An outlier is more than ``mad_threshold`` MADs from its item's exact median margin.
    """
    margins = stage(
        with_item_id(lines.filter(F.col("item_no").isNotNull()))
        .select(
            "row_id",
            "item_id",
            to_thousandths(parse_plain_number("comm_margin")).alias("margin_milli"),
        )
        .dropna(subset="margin_milli")
    )
    histogram = stage(margins.groupBy("item_id", "margin_milli").count())
    medians = _compute_medians(histogram, ["item_id"], "margin_milli", "median_milli")
    abs_deviation = F.abs(F.col("margin_milli") - F.col("median_milli"))
    deviation_histogram = stage(
        LookupTable(medians.filter(F.col("n_lines") >= min_lines), ["item_id"])
        .join(histogram, spread_by="margin_milli")
        .groupBy("item_id", "median_milli", abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    item_mads = _compute_medians(
        deviation_histogram, ["item_id", "median_milli"], "distance", "mad_milli"
    )
    return (
        LookupTable(item_mads.filter(F.col("mad_milli") > 0), ["item_id"])
        .join(margins, spread_by="row_id")
        .filter(abs_deviation > mad_threshold * F.col("mad_milli"))
        .select(
            "row_id", "item_id", "margin_milli", "median_milli", "mad_milli", "n_lines"
        )
    )


def _compute_medians(
    histogram: DataFrame, group_keys: list[str], value_column: str, output_column: str
) -> DataFrame:
    """Compute exact medians from each distinct value's ``count``, holding no group in memory."""
    cumulative_counts = running_sums(
        histogram,
        group_keys,
        [value_column],
        {"seen": F.col("count")},
        with_totals=True,
    )
    twice_cumulative = 2 * F.col("seen")
    n_lines = F.col("total_seen")
    lower = F.min(F.when(twice_cumulative >= n_lines, F.col(value_column)))
    upper = F.min(F.when(twice_cumulative > n_lines, F.col(value_column)))
    median = (lower + upper) / 2
    return cumulative_counts.groupBy(*group_keys).agg(
        median.alias(output_column), F.max(n_lines).alias("n_lines")
    )
