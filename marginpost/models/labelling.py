"""Build the labelled extract from invoice transactions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.analytics.invoices import aggregate_trailing_year
from marginpost.functions.numbers import safe_divide, to_thousandths
from marginpost.operators.normalize import with_item_id
from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import number_rows
from marginpost.scale.staging import stage
from marginpost.schema import (
    ATTIC,
    BASEMENT,
    OTHERS,
    PEOPLE_COLUMNS,
    SHEET_COLUMNS,
    VISIBLE_LEVELS,
)

# Ordered from most to least specific. Each line uses the first group with enough peers.
_PEER_GROUPS = {
    "item_in_channel": ["item_id", "channel"],
    "item": ["item_id"],
    "product_group_in_channel": ["cat1", "channel"],
}


@dataclass(frozen=True)
class LabellingRules:
    """Thresholds for deriving guide margins and item visibility.

    Attributes:
        floor_quantile: Quantile of peer margins used as the floor margin.
        target_quantile: Quantile of peer margins used as the target margin.
        start_quantile: Quantile of peer margins used as the start margin (the opening offer).
        min_peers: Minimum number of lines in a peer group.
        high_share: Minimum share of a customer's spend for an item to have high visibility.
        medium_share: Minimum share of a customer's spend for an item to have medium visibility.
    """

    floor_quantile: float = 0.25
    target_quantile: float = 0.5
    start_quantile: float = 0.75
    min_peers: int = 5
    high_share: float = 0.1
    medium_share: float = 0.02


def rebuild_extract(
    invoices: DataFrame,
    lines: DataFrame,
    as_of: date,
    rules: LabellingRules = LabellingRules(),
) -> DataFrame:
    """Build a typed extract with one line per customer-item pair sold in the trailing twelve months.

    A line is Basement if its margin is below the peer floor margin, and Attic if it is above the
    start margin and the item is visible. Lines without peers or a valid margin are Others. An
    opportunity is the annual gain from raising the last price to reach the floor or target margin,
    at constant cost and volume.

    Names, descriptions and the sales hierarchy come from ``lines``, an earlier extract. The result
    is valid input for a report run; ``peer_group`` and ``peer_lines`` describe each line's peers.
    """
    enriched = _get_enriched_sales(invoices, lines, as_of)
    margin = F.col("comm_margin")
    sales = F.col("sales_cents") / 100
    spend_share = safe_divide("sales_cents", "customer_cents")
    visibility = (
        F.when(spend_share >= rules.high_share, "High")
        .when(spend_share >= rules.medium_share, "Medium")
        .otherwise("Low")
    )
    is_comparable = (sales > 0) & margin.between(-1, 1)
    is_visible = F.col("item_visibility").isin(*VISIBLE_LEVELS)
    category = (
        F.when(is_comparable & (margin < F.col("floor_margin")), BASEMENT)
        .when(is_comparable & (margin > F.col("start_margin")) & is_visible, ATTIC)
        .otherwise(OTHERS)
    )

    def compute_opportunity(guide: str) -> Column:
        increase = safe_divide(
            F.col(guide) - F.coalesce("last_comm_margin", margin), 1 - F.col(guide)
        )
        return F.rint(
            F.when(is_comparable & (increase > 0), sales * increase).otherwise(0)
        ).cast("long")

    numbered = number_rows(enriched, [], ["bill_to", "item_id"], "row_id")
    return (
        _with_guide_margins(numbered, enriched.filter(is_comparable), rules)
        .withColumn("item_visibility", visibility)
        .withColumns(
            {
                "category": category,
                "item_no": F.col("item_id"),
                "gross_sales": F.rint(sales).cast("long"),
                "opp_to_floor": compute_opportunity("floor_margin"),
                "opp_to_target": compute_opportunity("target_margin"),
            }
        )
        .select("row_id", *SHEET_COLUMNS, "peer_group", "peer_lines")
    )


def _get_enriched_sales(
    invoices: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return trailing-year sales per customer-item pair, joined with customer and item attributes."""

    def last_non_null(value: Column | str, required_column: str) -> Column:
        return F.max_by(
            value, F.when(F.col(required_column).isNotNull(), F.col("row_id"))
        )

    pair_sales = stage(aggregate_trailing_year(invoices, as_of))
    spend = F.when(F.col("sales_cents") > 0, F.col("sales_cents"))
    spend_with_margin = F.when(F.col("comm_margin").isNotNull(), spend)
    customer_metrics = pair_sales.groupBy("bill_to").agg(
        F.sum(spend).alias("customer_cents"),
        safe_divide(
            F.sum(spend * F.col("comm_margin")), F.sum(spend_with_margin)
        ).alias("customer_margin"),
    )
    customers = lines.groupBy("bill_to").agg(
        *(
            last_non_null(name, name).alias(name)
            for name in ("customer_name", "channel")
        ),
        last_non_null(F.struct(*PEOPLE_COLUMNS), "manager_email").alias("people"),
    )
    items = with_item_id(lines).groupBy("item_id")
    items = items.agg(
        *(last_non_null(c, c).alias(c) for c in ("item_desc", "vendor_name", "cat1"))
    )

    df = LookupTable(
        customer_metrics.join(customers, "bill_to", "left"), ["bill_to"]
    ).join(pair_sales, "item_id")
    df = (
        LookupTable(items, ["item_id"])
        .join(df, "bill_to", "left")
        .select("*", "people.*")
    )
    margin_columns = ("comm_margin", "last_comm_margin", "customer_margin")
    rounded_margins = {
        name: F.rint(F.col(name) * 1000) / 1000 for name in margin_columns
    }
    return stage(df.withColumns(rounded_margins).drop("people"))


def _with_guide_margins(
    df: DataFrame, peers: DataFrame, rules: LabellingRules
) -> DataFrame:
    """Add floor, target and start margins from each row's most specific eligible peer group.

    The quantiles are exact. The aggregation buffer stays small because margins are rounded to
    thousandths between -1 and 1, with one count per distinct value.
    """
    quantile_levels = [
        rules.floor_quantile,
        rules.target_quantile,
        rules.start_quantile,
    ]
    quantiles = F.percentile(to_thousandths(F.col("comm_margin")), quantile_levels)
    guide_columns = ("floor_margin", "target_margin", "start_margin")
    for name, group_keys in _PEER_GROUPS.items():
        peer_stats = F.struct(
            F.lit(name).alias("peer_group"),
            F.count("*").alias("peer_lines"),
            *(
                (F.rint(quantiles[i]) / 1000).alias(guide)
                for i, guide in enumerate(guide_columns)
            ),
        )
        groups = peers.groupBy(*group_keys).agg(peer_stats.alias(name))
        eligible_groups = groups.filter(F.col(name)["peer_lines"] >= rules.min_peers)
        df = LookupTable(eligible_groups, group_keys).join(df, "row_id", "left")
    return df.withColumn("closest", F.coalesce(*_PEER_GROUPS)).select("*", "closest.*")
