"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.schema import column


def get_latest_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's latest row by ``order_by``, with any aggregates over all the key's rows.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per
    task before the shuffle. Select only the required columns before calling this.
    """
    value_columns = [column(name) for name in df.columns if name not in group_by]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*group_by)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )
