"""Month-over-month analyses of customer-item pairs and managers.

Window partitions here hold at most one row per month, so no pair or manager can cause skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.functions.dates import in_month, month_number, month_start
from marginpost.functions.numbers import money, total
from marginpost.operators.cleaning import is_category
from marginpost.operators.normalize import filter_customer_item_rows
from marginpost.scale.joins import LookupTable
from marginpost.scale.latest import get_latest_rows
from marginpost.scale.ranking import descending, running_sums
from marginpost.scale.staging import stage
from marginpost.schema import ATTIC, BASEMENT, OTHERS

CUSTOMER_ITEM_KEYS = ["bill_to", "item_id"]


def deduplicate_monthly_pairs(extracts: DataFrame, *columns: str) -> DataFrame:
    """Return the keys and ``columns`` of the last-loaded row per month, customer and item."""
    rows = filter_customer_item_rows(extracts).select(
        month_start("report_month").alias("report_month"),
        *CUSTOMER_ITEM_KEYS,
        "extract_row_id",
        *columns,
    )
    return get_latest_rows(
        rows, ["report_month", *CUSTOMER_ITEM_KEYS], ["extract_row_id"]
    ).drop("extract_row_id")


def adjacent_month_value(
    value: Column | str, offset: int, partition_keys: list[str] = CUSTOMER_ITEM_KEYS
) -> Column:
    """Return ``value`` for the next (1) or previous (-1) calendar month; null if it has no row."""
    window = Window.partitionBy(*partition_keys).orderBy("report_month")
    offset_month = F.lead("report_month", offset).over(window)
    is_adjacent = offset_month == F.add_months("report_month", offset)
    return F.when(is_adjacent, F.lead(value, offset).over(window))


def category_migration(extracts: DataFrame) -> DataFrame:
    """Count customer-item pairs by state transition between consecutive months."""
    month = F.col("report_month")
    state = F.col("state")
    opportunity = F.col("opportunity")
    label = F.when(is_category(BASEMENT, ATTIC, OTHERS), F.col("category")).otherwise(
        "unlabelled"
    )

    def build_transition(
        report_month: Column, from_state: Column, to_state: Column, change: Column
    ) -> Column:
        return F.struct(
            report_month.alias("report_month"),
            from_state.alias("from_state"),
            to_state.alias("to_state"),
            change.alias("change"),
        )

    absent = F.lit("absent")
    entry_transition = build_transition(
        month, F.col("state_before"), state, opportunity - F.col("opportunity_before")
    )
    exit_transition = F.when(
        F.col("leaves"),
        build_transition(F.add_months(month, 1), state, absent, -opportunity),
    )
    transitions = (
        deduplicate_monthly_pairs(extracts, "category", "opp_to_floor")
        .withColumns({"state": label, "opportunity": money("opp_to_floor")})
        .withColumns(
            {
                "state_before": F.coalesce(adjacent_month_value(state, -1), absent),
                "opportunity_before": F.coalesce(
                    adjacent_month_value(opportunity, -1), F.lit(0)
                ),
                "leaves": adjacent_month_value(state, 1).isNull(),
            }
        )
        .select(F.inline(F.array(entry_transition, exit_transition)))
        .groupBy("report_month", "from_state", "to_state")
        .agg(F.count("*").alias("n_pairs"), F.sum("change").alias("opp_change"))
    )
    months = (
        filter_customer_item_rows(extracts)
        .select(month_start(month).alias("report_month"))
        .distinct()
    )
    comparable_months = months.intersect(months.select(F.add_months(month, 1)))
    return transitions.join(comparable_months, "report_month")


def basement_turnover(
    lines: DataFrame, extracts: DataFrame, run_date: date
) -> DataFrame:
    """Summarize each manager's new, continuing, resolved and dropped Basement items vs. last month.

    An item that left the Basement is 'resolved' if it now has another category, or 'dropped' if it
    is no longer listed. Items are attributed to their current manager, or the prior one if dropped.
    """
    columns = ["category", "manager_email", "opp_to_floor"]
    in_last_month = in_month("report_month", F.add_months(F.lit(run_date), -1))
    prior = deduplicate_monthly_pairs(extracts.filter(in_last_month), *columns)
    current = get_latest_rows(
        filter_customer_item_rows(lines).select(
            *CUSTOMER_ITEM_KEYS, "row_id", *columns
        ),
        CUSTOMER_ITEM_KEYS,
        ["row_id"],
    )

    was_basement, is_basement = (
        F.col(f"{side}.category").eqNullSafe(BASEMENT) for side in ("before", "now")
    )
    is_listed = F.col("now.row_id").isNotNull()
    movement = (
        F.when(was_basement & is_basement, "continuing")
        .when(is_basement, "new")
        .when(is_listed, "resolved")
        .otherwise("dropped")
    )
    manager_email = F.when(is_listed, F.col("now.manager_email")).otherwise(
        F.col("before.manager_email")
    )
    return (
        prior.alias("before")
        .join(current.alias("now"), CUSTOMER_ITEM_KEYS, "full")
        .filter(was_basement | is_basement)
        .groupBy(manager_email.alias("manager_email"), movement.alias("movement"))
        .agg(
            F.count("*").alias("n_items"),
            total(money(F.col("before.opp_to_floor")), was_basement).alias(
                "opp_before"
            ),
            total(money(F.col("now.opp_to_floor")), is_basement).alias("opp_now"),
        )
    )


def basement_streaks(extracts: DataFrame, min_months: int = 3) -> DataFrame:
    """Find each pair's streaks of at least ``min_months`` consecutive months in the Basement."""
    # Gaps and islands: month number minus row number is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy(*CUSTOMER_ITEM_KEYS).orderBy("report_month")
    )
    latest_month = extracts.agg(month_start(F.max("report_month"))).scalar()
    return (
        deduplicate_monthly_pairs(extracts, "category", "rep_email", "opp_to_floor")
        .filter(is_category(BASEMENT))
        .withColumn("streak", month_number("report_month") - row_number)
        .groupBy(*CUSTOMER_ITEM_KEYS, "streak")
        .agg(
            F.min("report_month").alias("first_month"),
            F.max("report_month").alias("last_month"),
            F.count("*").alias("n_months"),
            F.max_by("rep_email", "report_month").alias("rep_email"),
            F.max_by(money("opp_to_floor"), "report_month").alias("opp_to_floor"),
        )
        .filter(F.col("n_months") >= min_months)
        .withColumn("ongoing", F.col("last_month") == latest_month)
        .drop("streak")
    )


def compute_opportunity_trend(extracts: DataFrame) -> DataFrame:
    """Compute each manager's monthly Basement opportunity, change, three-month mean and rank."""
    opportunity = F.col("basement_opp")
    window = Window.partitionBy("manager_email").orderBy(month_number("report_month"))
    monthly_totals = stage(
        deduplicate_monthly_pairs(extracts, "category", "manager_email", "opp_to_floor")
        .filter(F.col("manager_email").isNotNull())
        .groupBy("report_month", "manager_email")
        .agg(total(money("opp_to_floor"), is_category(BASEMENT)).alias("basement_opp"))
    )
    ranks = LookupTable(
        _rank_within_month(monthly_totals),
        ["report_month", "basement_opp"],
        narrow=True,
    )
    return ranks.join(monthly_totals, spread_by="manager_email").select(
        *monthly_totals.columns,
        (opportunity - F.max(opportunity).over(window.rangeBetween(-1, -1))).alias(
            "opp_change"
        ),
        F.avg(opportunity).over(window.rangeBetween(-2, 0)).alias("mean_3m"),
        "rank_no",
    )


def _rank_within_month(monthly_totals: DataFrame) -> DataFrame:
    """Rank opportunity totals within each month, highest first.

    Ties collapse to one row, and each month's ranking is distributed across tasks.
    """
    tie_count = F.col("count")
    value_counts = monthly_totals.groupBy("report_month", "basement_opp").count()
    cumulative_counts = running_sums(
        value_counts,
        ["report_month"],
        [descending("basement_opp")],
        {"through": tie_count},
    )
    rank = (F.col("through") - tie_count + 1).alias("rank_no")
    return cumulative_counts.select("report_month", "basement_opp", rank)
