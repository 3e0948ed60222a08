"""Sales and opportunity breakdowns of a raw extract by hierarchy, product and customer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.functions.numbers import (
    to_decimal,
    money,
    plausible_margin,
    to_thousandths,
    total,
)
from marginpost.functions.text import item_id
from marginpost.operators.cleaning import is_category, filter_reported_lines
from marginpost.operators.normalize import filter_customer_item_rows, cast_money_columns
from marginpost.scale.ranking import descending, running_sums
from marginpost.scale.staging import stage
from marginpost.schema import ATTIC, BASEMENT, MONEY_COLUMNS

_HIERARCHY = ("vp_email", "rvp_email", "manager_email", "rep_email")
_CUBE_DIMENSIONS = ("channel", "cat1", "vendor_name", "item_visibility")


def build_hierarchy_rollup(lines: DataFrame) -> DataFrame:
    """Roll up Basement and Attic totals at each ``depth``, from company (0) to rep (4)."""
    is_basement = is_category(BASEMENT)
    sales = F.col("gross_sales")
    return _compute_subtotals(
        cast_money_columns(filter_reported_lines(lines)),
        "depth",
        {depth: _HIERARCHY[:depth] for depth in range(len(_HIERARCHY) + 1)},
        {
            "basement_sales": F.when(is_basement, sales),
            "attic_sales": F.when(~is_basement, sales),
            "basement_opp": F.when(is_basement, F.col("opp_to_floor")),
        },
    ).withColumn("depth", F.col("depth").cast("long"))


def build_opportunity_cube(
    lines: DataFrame, dimensions: Sequence[str] = _CUBE_DIMENSIONS
) -> DataFrame:
    """Compute Basement totals for every subset of ``dimensions``, identified by ``grouped_by``."""
    subsets = [
        subset
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return _compute_subtotals(
        _get_basement_lines(lines),
        "grouped_by",
        {",".join(subset): subset for subset in subsets},
        {name: F.col(name) for name in MONEY_COLUMNS},
    )


def find_top_customers(lines: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each rep's top customers by Basement opportunity, with each customer's top item."""
    opportunity = F.col("opp_to_floor")
    top_item = F.max_by("item_no", F.struct(opportunity, descending("row_id")))
    customer_totals = stage(
        _get_basement_lines(lines)
        .dropna(subset=["rep_email", "bill_to"])
        .groupBy("rep_email", "bill_to")
        .agg(
            F.sum(opportunity).alias("opp_to_floor"),
            F.count("*").alias("n_lines"),
            item_id(top_item).alias("top_item_id"),
        )
        .filter(opportunity > 0)
    )
    # Filtering right after the window lets Spark apply the limit in each task before the shuffle.
    rank_window = Window.partitionBy("rep_email").orderBy(opportunity.desc(), "bill_to")
    ranked = customer_totals.withColumn("rank_no", F.row_number().over(rank_window))
    top_customers = ranked.filter(F.col("rank_no") <= top_n)
    rep_totals = customer_totals.groupBy("rep_email").agg(
        F.sum(opportunity).alias("book")
    )
    return top_customers.join(rep_totals, "rep_email").select(
        "rep_email",
        F.col("rank_no").cast("long"),
        "bill_to",
        "opp_to_floor",
        "n_lines",
        "top_item_id",
        (opportunity / F.col("book")).alias("opp_share"),
    )


def opportunity_pareto(lines: DataFrame) -> DataFrame:
    """Rank all customers with Basement opportunity and add the cumulative share of the total."""
    customer_totals = stage(
        _get_basement_lines(lines)
        .filter(F.col("bill_to").isNotNull())
        .groupBy("bill_to")
        .agg(F.sum("opp_to_floor").alias("opp_to_floor"))
        .filter(F.col("opp_to_floor") > 0)
    )
    sum_exprs = {"rank_no": F.lit(1), "running_opp": F.col("opp_to_floor")}
    sort_keys = [descending("opp_to_floor"), "bill_to"]
    share = F.col("running_opp") / F.col("total_running_opp")
    return running_sums(
        customer_totals, [], sort_keys, sum_exprs, with_totals=True
    ).select(
        "bill_to",
        "rank_no",
        "opp_to_floor",
        "running_opp",
        share.alias("running_share"),
    )


def find_key_value_items(lines: DataFrame, percent_of_spend: int = 80) -> DataFrame:
    """Find the smallest set of items covering ``percent_of_spend`` of each customer's spend.

    These are the items for which the customer is most price-sensitive.
    """
    spend = F.col("spend")
    item_totals = stage(
        filter_customer_item_rows(lines)
        .groupBy("bill_to", "item_id")
        .agg(
            F.sum(money("gross_sales")).alias("spend"),
            (F.count_if(is_category(ATTIC)) > 0).alias("in_attic"),
        )
        .filter(spend > 0)
    )
    sum_exprs = {"rank_no": F.lit(1), "spent": spend}
    sort_keys = [descending(spend), "item_id"]
    preceding_spend = F.col("spent") - spend
    total_spend = F.col("total_spent")
    return (
        running_sums(item_totals, ["bill_to"], sort_keys, sum_exprs, with_totals=True)
        .filter(
            to_decimal(preceding_spend) * 100
            < to_decimal(total_spend) * percent_of_spend
        )
        .withColumn("spend_share", spend / total_spend)
        .select("bill_to", "item_id", "rank_no", "spend", "spend_share", "in_attic")
    )


def compute_margin_offsets(lines: DataFrame) -> DataFrame:
    """Check per customer whether raising Basement to floor offsets lowering Attic to target."""
    actual, target = (
        to_thousandths(plausible_margin(name))
        for name in ("comm_margin", "target_margin")
    )
    excess_margin = F.greatest(actual - target, F.lit(0)).cast("short")
    exposure = to_decimal(F.greatest("gross_sales", F.lit(0))) * excess_margin
    is_attic = is_category(ATTIC)
    return (
        cast_money_columns(filter_reported_lines(lines))
        .filter(F.col("bill_to").isNotNull())
        .groupBy("bill_to")
        .agg(
            F.count_if(is_attic).alias("attic_lines"),
            F.count_if(~is_attic).alias("basement_lines"),
            total(exposure, is_attic).alias("exposure_milli"),
            total("opp_to_floor", ~is_attic).alias("basement_opp"),
        )
        .filter(F.col("attic_lines") > 0)
        .select(
            "bill_to",
            "attic_lines",
            "basement_lines",
            (F.col("exposure_milli").cast("double") / 1000).alias("attic_exposure"),
            "basement_opp",
            (to_decimal("basement_opp") * 1000 >= F.col("exposure_milli")).alias(
                "covered"
            ),
        )
    )


def _get_basement_lines(lines: DataFrame) -> DataFrame:
    return cast_money_columns(
        filter_reported_lines(lines).filter(is_category(BASEMENT))
    )


def _compute_subtotals(
    lines: DataFrame,
    label_column: str,
    grouping_sets: Mapping[str | int, Sequence[str]],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute line counts, exact distinct customer counts and sums per labelled grouping set.

    ``cube`` with a distinct count would shuffle every line once per grouping set. Instead, lines
    are pre-aggregated by customer and all dimensions before being exploded across the sets. No
    shuffle is keyed on customer alone, so large customers do not cause skew.
    """
    dimensions = max(grouping_sets.values(), key=len)
    sum_exprs = [F.sum(name).alias(name) for name in ("n_lines", *measures)]
    pre_aggregated = lines.groupBy("bill_to", *dimensions).agg(
        F.count("*").alias("n_lines"),
        *(total(value).alias(name) for name, value in measures.items()),
    )

    def null_unless_grouped(name: str) -> Column:
        labels = [label for label, columns in grouping_sets.items() if name in columns]
        return F.when(F.col(label_column).isin(labels), F.col(name))

    return (
        pre_aggregated.withColumn(label_column, F.explode(F.lit(list(grouping_sets))))
        .withColumns({name: null_unless_grouped(name) for name in dimensions})
        .groupBy("bill_to", label_column, *dimensions)
        .agg(*sum_exprs)
        .groupBy(label_column, *dimensions)
        .agg(F.count("bill_to").alias("customers"), *sum_exprs)
        .select(label_column, *dimensions, "n_lines", "customers", *measures)
    )
