"""Build the run manifest: status and line counts for each recipient on the roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.functions.text import item_id
from marginpost.operators.cleaning import is_category, is_reported
from marginpost.operators.directory import Role
from marginpost.scale.staging import stage
from marginpost.schema import BASEMENT, MAX_SHEET_ROWS


def build_manifest(
    lines: DataFrame, roster: DataFrame, role: Role, max_rows: int = MAX_SHEET_ROWS
) -> DataFrame:
    """Return each recipient's status, with counts of their Basement and Attic lines.

    ``report_lines`` counts the lines routed to the recipient. Of those, ``foreign_lines`` have a
    different email and ``odd_item_lines`` have a non-numeric item id. ``lost_lines`` have the
    recipient's email but are not routed to them. ``too_large`` is true if a category exceeds
    ``max_rows``.
    """
    has_numeric_item_id = F.coalesce(item_id().rlike(r"\A\d+\z"), F.lit(False))
    pair_counts = stage(
        lines.filter(is_reported())
        .groupBy(
            F.col(role.email).alias("recipient_email"),
            F.col(role.name).alias("recipient_name"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_category(BASEMENT)).alias("n_basement"),
            F.count_if(~has_numeric_item_id).alias("n_odd"),
        )
    )

    # Use three lookups to avoid a quadratic join between recipients who share a name.
    routed_counts = pair_counts.groupBy(role.recipient_key).agg(
        F.sum("n_lines").alias("report_lines"),
        F.sum("n_basement").alias("basement"),
        F.sum("n_odd").alias("odd_item_lines"),
    )
    email_counts = pair_counts.groupBy("recipient_email").agg(
        F.sum("n_lines").alias("addressed")
    )
    join_keys = sorted({"recipient_email", role.recipient_key})
    delivered_counts = pair_counts.groupBy(*join_keys).agg(
        F.sum("n_lines").alias("delivered")
    )
    roster_counts = (
        roster.join(routed_counts, role.recipient_key, "left")
        .join(email_counts, "recipient_email", "left")
        .join(delivered_counts, join_keys, "left")
        .fillna(0)
    )

    report_lines = F.col("report_lines")
    delivered = F.col("delivered")
    status = F.coalesce(
        "skip_reason", F.when(report_lines == 0, "no_data").otherwise("ready")
    )
    largest_sheet_rows = F.greatest("basement", report_lines - F.col("basement"))
    return roster_counts.select(
        "recipient_email",
        "recipient_name",
        status.alias("status"),
        "report_lines",
        (report_lines - delivered).alias("foreign_lines"),
        (F.col("addressed") - delivered).alias("lost_lines"),
        "odd_item_lines",
        (largest_sheet_rows > max_rows).alias("too_large"),
    )
