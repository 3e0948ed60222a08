"""Maintain an SCD Type 2 history of each customer's rep and manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.dates import month_start
from marginpost.scale.latest import get_latest_rows
from marginpost.scale.staging import scratch_scope, stage
from marginpost.sinks.versions import VersionedTable

_OWNER_COLUMNS = ("rep_email", "manager_email")


def merge_ownership(extracts: DataFrame, output: Folder) -> DataFrame:
    """Upsert complete monthly extracts into the ownership history and return the full history.

    Each row covers successive observed months with the same owner and is valid until the customer's
    next interval starts. Rows store their months, so merges are idempotent and months can be
    backfilled in any order.
    """
    table = VersionedTable(output / "ownership", ("bill_to",))
    with scratch_scope(output.spark):
        owners = stage(_get_monthly_owners(extracts))
        if table.exists():
            stored = table.read_for(owners.select("bill_to"))
            existing = stored.select(
                "bill_to", F.explode("months").alias("month"), *_OWNER_COLUMNS
            )
            owners = owners.unionByName(
                existing.join(owners, ["bill_to", "month"], "left_anti")
            )
        table.upsert(_build_ownership_intervals(owners))
    return table.read().drop("months")


def _get_monthly_owners(extracts: DataFrame) -> DataFrame:
    rows = extracts.dropna(subset=["bill_to", *_OWNER_COLUMNS]).select(
        "bill_to",
        month_start("report_month").alias("month"),
        "extract_row_id",
        *(F.lower(name).alias(name) for name in _OWNER_COLUMNS),
    )
    return get_latest_rows(rows, ["bill_to", "month"], ["extract_row_id"]).drop(
        "extract_row_id"
    )


def _build_ownership_intervals(owners: DataFrame) -> DataFrame:
    """Collapse monthly owners into validity intervals.

    The windows and ``collect_list`` process at most one row per customer and month, so large
    customers do not cause skew.
    """
    customer_window = Window.partitionBy("bill_to").orderBy("month")
    owner = F.struct(*_OWNER_COLUMNS)
    interval_start = F.max(F.when(F.col("is_handover"), F.col("month"))).over(
        customer_window
    )
    next_start = F.lead("valid_from").over(
        Window.partitionBy("bill_to").orderBy("valid_from")
    )
    return (
        owners.withColumn(
            "is_handover", ~owner.eqNullSafe(F.lag(owner).over(customer_window))
        )
        .withColumn("valid_from", interval_start)
        .groupBy("bill_to", "valid_from", *_OWNER_COLUMNS)
        .agg(F.count("*").alias("months_seen"), F.collect_list("month").alias("months"))
        .withColumn("valid_to", next_start)
        .select(
            "bill_to",
            "valid_from",
            "valid_to",
            *_OWNER_COLUMNS,
            "months_seen",
            "months",
        )
    )
