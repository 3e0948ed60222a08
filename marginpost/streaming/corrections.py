"""Incrementally update manager totals from a stream of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.functions.numbers import total
from marginpost.operators.cleaning import filter_reported_lines
from marginpost.operators.corrections import (
    CHANGE_ORDER,
    as_baseline_upserts,
    get_latest_changes,
    is_upsert,
    filter_newer_changes,
)
from marginpost.operators.normalize import cast_money_columns
from marginpost.scale.latest import get_latest_rows
from marginpost.scale.parallel import run_concurrently
from marginpost.scale.staging import stage
from marginpost.sinks.versions import VersionedTable
from marginpost.streaming.jobs import RunningJob, add_to_totals, for_each_batch

_SHEET_KEYS = ("manager_email", "category")
_VERSION_COLUMNS = [
    "row_id",
    "op",
    *CHANGE_ORDER,
    *_SHEET_KEYS,
    "gross_sales",
    "opp_to_floor",
]
# The baseline extract is loaded as a batch that precedes the first micro-batch.
_INITIAL_BATCH_ID = -1


def maintain_corrected_totals(
    lines: DataFrame, changes: DataFrame, output: Folder, interval: str | None = None
) -> RunningJob:
    """Initialize totals from an extract, then apply changes with last-write-wins semantics.

    ``line_versions`` stores the contributions of each line's last two versions. Each batch
    retracts the versions it supersedes and adds the new ones. It reads only entries from earlier
    batches, so a replayed batch produces the same deltas.
    """
    versions_table = VersionedTable(output / "line_versions", ("row_id",))
    totals_table = VersionedTable(output / "corrected_totals", _SHEET_KEYS)

    def write_changes(added: DataFrame, superseded: DataFrame, batch_id: int) -> None:
        entries = added.withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).unionByName(superseded.withColumn("batch_id", F.lit(batch_id - 1)))
        run_concurrently(
            output.spark,
            [
                lambda: versions_table.upsert(entries),
                lambda: add_to_totals(
                    totals_table, _compute_deltas(added, superseded), batch_id
                ),
            ],
        )

    def apply_changes(batch: DataFrame, batch_id: int) -> None:
        stored_versions = versions_table.read_for(batch.select("row_id"))
        previous = stored_versions.filter(F.col("batch_id") < batch_id).select(
            *_VERSION_COLUMNS
        )
        current = stage(get_latest_rows(previous, ["row_id"], CHANGE_ORDER))
        newer_changes = stage(filter_newer_changes(get_latest_changes(batch), current))
        write_changes(
            newer_changes, current.join(newer_changes, "row_id", "left_semi"), batch_id
        )

    if not (versions_table.exists() and totals_table.exists()):
        baseline = cast_money_columns(
            as_baseline_upserts(filter_reported_lines(lines)).select(*_VERSION_COLUMNS)
        )
        write_changes(baseline, baseline.limit(0), _INITIAL_BATCH_ID)
    versions = cast_money_columns(changes.select(*_VERSION_COLUMNS))
    query = for_each_batch(
        versions, apply_changes, output, "corrected_totals", interval
    )
    return RunningJob([query], lambda: totals_table.read().drop("batch_id"))


def _compute_deltas(added: DataFrame, superseded: DataFrame) -> DataFrame:
    sign = F.col("sign")
    retractions = superseded.withColumn("sign", F.lit(-1))
    signed_rows = added.withColumn("sign", F.lit(1)).unionByName(retractions)
    return (
        filter_reported_lines(signed_rows.filter(is_upsert()))
        .groupBy(*_SHEET_KEYS)
        .agg(
            total(sign).alias("n_lines"),
            total(sign, F.col("change_id").isNotNull()).alias("corrected_lines"),
            total(sign * F.col("gross_sales")).alias("gross_sales"),
            total(sign * F.col("opp_to_floor")).alias("opp_to_floor"),
        )
    )
