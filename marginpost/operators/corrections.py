"""Apply a change feed with late-arriving and duplicate corrections to an extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import money, total
from marginpost.operators.cleaning import filter_reported_lines
from marginpost.scale.latest import get_latest_rows
from marginpost.schema import SHEET_COLUMNS, column

# Ordering columns for changes to the same line; the greatest value takes precedence.
CHANGE_ORDER = ("changed_at", "change_id")


def is_valid_change() -> Column:
    """Return whether a change is an upsert or a delete. The result is never null."""
    return F.coalesce(F.col("op").isin("upsert", "delete"), F.lit(False))


def is_upsert() -> Column:
    """Return whether a change is an upsert."""
    return F.col("op") == "upsert"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per line, regardless of arrival order or duplicates."""
    return get_latest_rows(changes.filter(is_valid_change()), ["row_id"], CHANGE_ORDER)


def as_baseline_upserts(lines: DataFrame) -> DataFrame:
    """Convert lines to baseline upserts that sort before every real change."""
    return lines.withColumns(
        {
            "op": F.lit("upsert"),
            "changed_at": F.lit(None).cast("timestamp"),
            "change_id": F.lit(None).cast("long"),
        }
    )


def filter_newer_changes(latest_changes: DataFrame, versions: DataFrame) -> DataFrame:
    """Keep the latest changes whose line has an older stored version, or none at all."""
    stored_versions = versions.select("row_id", F.struct(*CHANGE_ORDER).alias("known"))
    is_newer = F.isnull("known") | (F.struct(*CHANGE_ORDER) > F.col("known"))
    return (
        latest_changes.join(stored_versions, "row_id", "left")
        .filter(is_newer)
        .drop("known")
    )


def apply_line_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``get_latest_changes`` to the lines."""
    unchanged = lines.join(latest_changes.select("row_id"), "row_id", "left_anti")
    corrected = unchanged.unionByName(
        latest_changes.filter(is_upsert()), allowMissingColumns=True
    )
    return corrected.select(*map(column, lines.columns))


def summarize_sheet_changes(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Summarize each sheet (manager email and category) altered by ``latest_changes``.

    Each row has the counts of added, removed and edited lines, and the opportunity to floor before
    and after. Only changed lines are compared in full; the rest are read for a single sum.
    """
    sheet_keys = ["manager_email", "category"]

    def build_snapshot(df: DataFrame, name: str) -> DataFrame:
        return filter_reported_lines(df).select(
            "row_id", *sheet_keys, F.struct(*SHEET_COLUMNS).alias(name)
        )

    before = build_snapshot(
        lines.join(latest_changes.select("row_id"), "row_id", "left_semi"), "before"
    )
    after = build_snapshot(latest_changes.filter(is_upsert()), "after")
    old, new = F.col("before"), F.col("after")
    differences = (
        before.join(after, ["row_id", *sheet_keys], "full")
        .filter(~old.eqNullSafe(new))
        .groupBy(*sheet_keys)
        .agg(
            F.count_if(old.isNull()).alias("added"),
            F.count_if(new.isNull()).alias("removed"),
            F.count_if(old.isNotNull() & new.isNotNull()).alias("edited"),
            total(money(new["opp_to_floor"]) - money(old["opp_to_floor"])).alias(
                "opp_change"
            ),
        )
    )
    sheet_totals = (
        filter_reported_lines(lines)
        .groupBy(*sheet_keys)
        .agg(total(money("opp_to_floor")).alias("opp"))
    )
    opp_before = F.coalesce("opp", F.lit(0))
    return differences.join(sheet_totals, sheet_keys, "left").select(
        *sheet_keys,
        "added",
        "removed",
        "edited",
        opp_before.alias("opp_before"),
        (opp_before + F.col("opp_change")).alias("opp_after"),
    )
