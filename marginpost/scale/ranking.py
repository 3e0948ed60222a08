"""Exact row numbers and running sums for groups that are too large for one task.

A window function processes a whole group in one task. Here each large group is first range
partitioned into slices, using sort keys sampled by hash as boundaries. Windows run per slice, and
each slice is then offset by the total of the preceding slices. The boundaries are deterministic, so
they are stable across task retries. Their number is bounded by a multiple of the shuffle partition
count, so they and the per-slice totals are safe to broadcast.

The rows are shuffled once. Their group and sort columns are scanned twice more, so stage any input
that is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.scale.staging import with_column_evaluated_once
from marginpost.scale.tuning import SLICE_ROWS, get_shuffle_partitions
from marginpost.schema import column

_SLICES_PER_TASK = 8


def descending(integer_column: Column | str) -> Column:
    """Return a sort key that puts an integer column in descending order."""
    return F.bitwise_not(integer_column)


def nulls_last(name: str) -> Column:
    """Return an ascending sort key that puts nulls last."""
    return F.struct(F.isnull(name).alias("is_null"), F.col(name).alias("value"))


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str = "row_no",
    row_weight: int = 1,
    placed_by: Sequence[str] = (),
    id_column: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group.

    Args:
        df: The DataFrame to number.
        group_by: The grouping columns. If empty, all rows form one group. Nulls group together.
        order_by: Ascending sort keys that together are unique within a group.
        output_column: The name of the row number column.
        row_weight: Row size relative to a typical row, so that wide rows get smaller slices.
        placed_by: A subset of the grouping columns to repartition by. Small groups with the same
            values are colocated in one partition, so only a few groups should share those values.
            Large groups are distributed as usual.
        id_column: A unique row identifier. If given, slice boundaries are sampled by its hash, so
            that sort keys are computed only for the sampled rows.
    """
    return running_sums(
        df,
        group_by,
        order_by,
        {output_column: F.lit(1)},
        row_weight=row_weight,
        placed_by=placed_by,
        id_column=id_column,
    )


def running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    sums: Mapping[str, Column],
    with_totals: bool = False,
    row_weight: int = 1,
    placed_by: Sequence[str] = (),
    id_column: str | None = None,
) -> DataFrame:
    """Add per-group running sums. ``sums`` maps output column names to non-null expressions.

    ``with_totals`` also adds the sum over the whole group, as ``total_<name>``.
    """
    rows_per_slice = max(1, SLICE_ROWS.of(df.sparkSession) // row_weight)
    sliced = _slice(df, group_by, order_by, rows_per_slice, id_column)
    group_window = Window.partitionBy("_cut_group")
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.filter(F.col("_cut_group").isNotNull())
        .groupBy("_cut_group", "_slice")
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            "_cut_group",
            "_slice",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in sums
            ),
            *(F.sum(name).over(group_window).alias(f"_group_{name}") for name in sums),
        )
    )

    if placed_by:
        sliced = sliced.repartition(*placed_by, "_slice")
    slice_window = Window.partitionBy(*group_by, "_slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_slice_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_sums, result_columns = {}, []
    for name, value in sums.items():
        slice_sums[name] = F.sum(value).over(running_window)
        result_columns.append(
            (F.col(name) + F.coalesce(f"_before_{name}", F.lit(0))).alias(name)
        )
        if with_totals:
            slice_sums[f"total_{name}"] = F.sum(value).over(full_slice_window)
            result_columns.append(
                F.coalesce(f"_group_{name}", f"total_{name}").alias(f"total_{name}")
            )
    joined = sliced.withColumns(slice_sums).join(
        F.broadcast(slice_offsets), ["_cut_group", "_slice"], "left"
    )
    return joined.select(*map(column, df.columns), *result_columns)


def _slice(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    rows_per_slice: int,
    id_column: str | None,
) -> DataFrame:
    """Add each row's ``_slice`` index and, for split groups, the group key as ``_cut_group``."""
    spark = df.sparkSession
    max_boundaries = _SLICES_PER_TASK * get_shuffle_partitions(spark) - 1
    sort_key = F.struct(*order_by)
    # A literal group key would be constant-folded, leaving the join below without a join key.
    group_key = (
        F.struct(*group_by) if group_by else F.pmod(F.xxhash64(sort_key), F.lit(1))
    )
    keyed = df.withColumns({"_group": group_key, "_key": sort_key})
    sample_hash = F.xxhash64(id_column) if id_column else F.xxhash64("_group", "_key")
    boundaries = (
        keyed.select("_group", "_key", sample_hash.alias("_draw"))
        .filter(F.pmod("_draw", F.lit(rows_per_slice)) == 0)
        .orderBy("_draw", "_group", "_key")
        .limit(max_boundaries)
        .groupBy(F.col("_group").alias("_cut_group"))
        .agg(F.sort_array(F.collect_list("_key")).alias("_cuts"))
    )
    sliced = keyed.join(
        F.broadcast(boundaries), F.col("_group") == F.col("_cut_group"), "left"
    )

    # Binary search for the number of boundaries at or below the key. It is unrolled because a
    # lambda would disable code generation, and the boundary array would then be copied per row.
    sliced = sliced.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = f"_passed + {1 << bit}"
        step_expr = f"IF(get(_cuts, {candidate} - 1) <= _key, {candidate}, _passed)"
        sliced = sliced.withColumn("_passed", F.expr(step_expr))
    # When tracing a join key, the optimizer would inline the steps, tripling the expression size
    # with each one.
    indexed = sliced.drop("_group", "_key", "_cuts")
    return with_column_evaluated_once(indexed, "_slice", F.col("_passed")).drop(
        "_passed"
    )
