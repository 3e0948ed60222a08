"""Aggregate typed lines by rep, category and item.

Every summary starts with a hash aggregate, so lines for a skewed recipient are partially
aggregated in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.functions.numbers import total
from marginpost.operators.audience import Audience
from marginpost.operators.cleaning import is_category, is_reported
from marginpost.scale.ranking import descending, number_rows
from marginpost.scale.staging import stage
from marginpost.schema import (
    ATTIC,
    BASEMENT,
    MONEY_COLUMNS,
    OPPORTUNITY_COLUMNS,
    REPORTED_CATEGORIES,
    VISIBLE_LEVELS,
    column,
)

TOTAL_LABEL = "Total"


def importance_sort_key() -> Column:
    """Return the descending report sort key: gross sales for Attic, else opportunity to floor."""
    measure = F.when(is_category(ATTIC), F.col("gross_sales")).otherwise(
        F.col("opp_to_floor")
    )
    return descending(measure)


def money_sums() -> list[Column]:
    """Return sum expressions for the three money columns, aliased to their original names."""
    return [F.sum(name).alias(name) for name in MONEY_COLUMNS]


def mask_attic_opportunities(df: DataFrame) -> DataFrame:
    """Set opportunity columns to null on Attic rows, for which no price increase is proposed."""
    return df.withColumns(
        {
            name: F.when(~is_category(ATTIC), F.col(name))
            for name in OPPORTUNITY_COLUMNS
            if name in df.columns
        }
    )


def aggregate_by_recipient(lines: DataFrame, audience: Audience) -> DataFrame:
    """Count lines and sum money columns by recipient, category and, for managers, rep name.

    Lines are aggregated before routing, so recipients who share a name reuse the same aggregates.
    """
    group_keys = ["category"]
    if audience.role.leads_team:
        lines = lines.filter(is_reported())
        group_keys = ["category", "rep_name"]
    totals = lines.groupBy(*audience.line_keys, *group_keys).agg(
        F.count("*").alias("n_lines"), *money_sums()
    )
    return audience.route(totals, spread_by=group_keys[-1])


def build_team_digest(recipient_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rank each manager's named reps by importance, using ``aggregate_by_recipient`` output."""
    return _rank_reps(recipient_totals.filter(F.col("rep_name").isNotNull()), keys)


def build_team_summary(recipient_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the team digest with a trailing total row per category.

    Lines with a null rep name are excluded from all rows, including the total. A category with only
    such lines has a total of zero, and a category with no lines has no rows.
    """
    group_keys = [*keys, "recipient_name", "category"]
    has_rep_name = F.col("rep_name").isNotNull()
    is_total = F.col("is_total")
    summary = (
        recipient_totals.withColumn("is_named", has_rep_name)
        .groupingSets([[*group_keys, "rep_name"], group_keys], *group_keys, "rep_name")
        .agg(
            (F.grouping("rep_name") == 1).alias("is_total"),
            total("gross_sales", F.col("is_named")).alias("gross_sales"),
            total("opp_to_floor", F.col("is_named")).alias("opp_to_floor"),
        )
        .filter(is_total | has_rep_name)
        .withColumn(
            "rep_name", F.when(is_total, TOTAL_LABEL).otherwise(F.col("rep_name"))
        )
    )
    return _rank_reps(summary, keys, "is_total")


def _rank_reps(
    df: DataFrame, keys: Sequence[str], *leading_sort_keys: str
) -> DataFrame:
    """Rank reps per team and category. A window suffices: each partition has one row per rep."""
    team_window = Window.partitionBy(*keys, "category").orderBy(
        *leading_sort_keys, importance_sort_key(), "rep_name"
    )
    numbered = df.withColumn("row_no", F.row_number().over(team_window).cast("long"))
    return mask_attic_opportunities(numbered)


def rep_metrics(lines: DataFrame) -> DataFrame:
    """Compute each rep's Basement and Attic counts and sales, and opportunity over all lines."""
    is_basement = is_category(BASEMENT)
    is_attic = is_category(ATTIC)
    return (
        lines.filter(F.col("rep_email").isNotNull())
        .groupBy("rep_email")
        .agg(
            F.count_if(is_basement).alias("basement_count"),
            F.count_if(is_attic).alias("attic_count"),
            total("gross_sales", is_basement).alias("basement_sales"),
            total("gross_sales", is_attic).alias("attic_sales"),
            F.sum("opp_to_floor").alias("opp_to_floor"),
        )
    )


def build_category_summary(lines: DataFrame) -> DataFrame:
    """Sum money columns by rep and category, numbering each rep's categories alphabetically."""
    rep_window = Window.partitionBy("rep_email").orderBy("category")
    return (
        lines.filter(F.col("rep_email").isNotNull() & F.col("category").isNotNull())
        .groupBy("rep_email", "category")
        .agg(*money_sums())
        .withColumn("row_no", F.row_number().over(rep_window).cast("long"))
    )


def aggregate_by_item(lines: DataFrame, item_column: str = "item_desc") -> DataFrame:
    """Sum money columns by rep name, category and ``item``.

    Lines excluded from the item tables are grouped under a null category so that every rep appears.
    """
    is_reported_item = is_reported() & column(item_column).isNotNull()
    return (
        lines.filter(F.col("rep_name").isNotNull())
        .groupBy(
            "rep_name",
            F.when(is_reported_item, F.col("category")).alias("category"),
            F.when(is_reported_item, column(item_column).cast("string")).alias("item"),
        )
        .agg(*money_sums())
    )


def build_item_summary(lines: DataFrame, item_column: str = "item_desc") -> DataFrame:
    """Rank items by importance per rep name and reported category, with a total even if empty."""
    item_totals = stage(aggregate_by_item(lines, item_column))
    ranked_items = number_rows(
        item_totals.filter(is_reported()),
        ["rep_name", "category"],
        [importance_sort_key(), "item"],
    )
    matches_category = F.col("category") == F.col("table")
    total_rows = (
        item_totals.withColumn("table", F.explode(F.lit(list(REPORTED_CATEGORIES))))
        .groupBy("rep_name", "table")
        .agg(
            F.lit(TOTAL_LABEL).alias("item"),
            (F.count_if(matches_category) + 1).alias("row_no"),
            *(total(name, matches_category).alias(name) for name in MONEY_COLUMNS),
        )
        .withColumnRenamed("table", "category")
    )
    item_rows = ranked_items.withColumn("is_total", F.lit(False))
    return mask_attic_opportunities(
        item_rows.unionByName(total_rows.withColumn("is_total", F.lit(True)))
    )


def count_visible_items(reported_lines: DataFrame) -> DataFrame:
    """Count lines, and lines whose price customers notice, for the team, rep and item summaries."""

    def build_entry(
        kind: str, owner_column: str, member: Column, count_column: str
    ) -> Column:
        return F.struct(
            F.lit(kind).alias("summary_kind"),
            F.col(owner_column).alias("owner"),
            member.alias("member"),
            F.col(count_column).isNotNull().alias("is_named"),
        )

    entries = F.array(
        build_entry("team", "manager_email", F.col("rep_name"), "manager_name"),
        build_entry("rep", "rep_email", F.lit(""), "rep_name"),
        build_entry("item", "rep_name", F.col("item_desc"), "rep_name"),
    )
    return (
        reported_lines.select("category", "item_visibility", F.inline(entries))
        .dropna(subset=["owner", "member"])
        .groupBy("summary_kind", "owner", "category", "member")
        .agg(
            F.count_if("is_named").alias("n_lines"),
            F.count_if(F.col("item_visibility").isin(*VISIBLE_LEVELS)).alias(
                "visible_lines"
            ),
        )
    )
