"""Estimate customer and item effects on margin with ridge regression.

The model is ``value = mean + customer effect + item effect``. With one coefficient per customer
and per item, the coefficient vector is too large for one machine, so the normal equations are
solved on DataFrames. Customer effects are eliminated, and the reduced system for item effects is
solved by preconditioned conjugate gradient, with two joins per iteration. The observations are
pre-partitioned by item and by customer, so an iteration shuffles only vectors and broadcasts none.
"""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import plausible_margin
from marginpost.operators.normalize import filter_customer_item_rows
from marginpost.scale.joins import PrepartitionedTable
from marginpost.scale.staging import (
    create_scratch_folder,
    scratch_scope,
    stage,
    stage_measured,
)

_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class Effects:
    """A fitted effects model. Each DataFrame has its ID column, ``n_lines`` and ``effect``."""

    mean: float
    customers: DataFrame
    items: DataFrame


def estimate_margin_effects(lines: DataFrame, penalty: float = 5) -> DataFrame:
    """Estimate customer margins adjusted for product mix and item margins adjusted for customer mix."""
    margins = filter_customer_item_rows(lines).withColumn(
        "value", plausible_margin("comm_margin")
    )
    model = fit_effects(margins.filter(F.col("value").isNotNull()), penalty)

    def to_adjusted_margins(kind: str, effects: DataFrame, id_column: str) -> DataFrame:
        return effects.select(
            F.lit(kind).alias("kind"),
            F.col(id_column).alias("entity_id"),
            "n_lines",
            (F.col("effect") + model.mean).alias("adjusted_margin"),
        )

    customers = to_adjusted_margins("customer", model.customers, "bill_to")
    return customers.unionByName(to_adjusted_margins("item", model.items, "item_id"))


def fit_effects(
    observations: DataFrame, penalty: float, tolerance: float = 1e-8
) -> Effects:
    """Fit effects by minimising the squared errors plus ``penalty`` times the squared effects.

    Args:
        observations: Rows with non-null ``bill_to``, ``item_id`` and ``value``.
        penalty: Positive L2 regularisation strength, equivalent to that many extra zero-effect lines.
        tolerance: Maximum absolute error of any effect compared with the exact solution.
    """
    spark = observations.sparkSession
    results_folder = create_scratch_folder(spark, "effects")
    with scratch_scope(spark):
        pair_totals, stats = stage_measured(
            observations.groupBy("bill_to", "item_id").agg(
                F.count("*").alias("n"), F.sum("value").alias("summed")
            ),
            mean=F.sum("summed") / F.sum("n"),
        )
        mean = stats["mean"] or 0.0
        with (
            closing(
                PrepartitionedTable(pair_totals, "bill_to", spread_by="item_id")
            ) as by_customer,
            closing(
                PrepartitionedTable(pair_totals, "item_id", spread_by="bill_to")
            ) as by_item,
        ):
            customers, items = _solve(by_customer, by_item, mean, penalty, tolerance)
            customers = stage(customers, results_folder / "customers")
            return Effects(mean, customers, stage(items, results_folder / "items"))


def _solve(
    by_customer: PrepartitionedTable,
    by_item: PrepartitionedTable,
    mean: float,
    penalty: float,
    tolerance: float,
) -> tuple[DataFrame, DataFrame]:
    n = F.col("n")
    centred_sum = F.col("summed") - F.col("n") * mean

    def solve_customer_effects(df: DataFrame, pair_residual: Column) -> DataFrame:
        """Compute ridge estimates of customer effects from each customer-item pair's residual."""
        effect = F.sum(pair_residual) / (F.sum(n) + penalty)
        return df.groupBy("bill_to").agg(
            F.sum(n).alias("n_lines"), effect.alias("effect")
        )

    state = stage(
        by_customer.join(solve_customer_effects(by_customer.rows, centred_sum))
        .groupBy("item_id")
        .agg(
            F.sum(n).alias("n_lines"),
            F.sum(centred_sum - n * F.col("effect")).alias("residual"),
        )
    )
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")
    diagonal = F.col("n_lines") + penalty
    state = state.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})

    for _ in range(_MAX_ITERATIONS):
        pair_directions = by_item.join(state.select("item_id", "direction"))
        customer_correction = (
            by_customer.join(solve_customer_effects(pair_directions, n * direction))
            .groupBy("item_id")
            .agg(F.sum(n * F.col("effect")).alias("absorbed"))
        )
        state, stats = stage_measured(
            state.join(customer_correction.hint("merge"), "item_id")
            .withColumn("image", diagonal * direction - F.col("absorbed"))
            .drop("absorbed"),
            worst=F.max(F.abs(residual)),
            norm=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / diagonal),
            image_norm=F.sum(matvec * matvec / diagonal),
        )
        # The system is diagonally dominant by at least the penalty, which bounds the error.
        if (stats["worst"] or 0.0) <= tolerance * penalty:
            items = state.select("item_id", "n_lines", "effect")
            return (
                solve_customer_effects(
                    by_item.join(items), centred_sum - n * F.col("effect")
                ),
                items,
            )

        step_size = stats["norm"] / stats["curvature"]
        next_norm = (
            stats["norm"]
            - 2 * step_size * stats["overlap"]
            + step_size**2 * stats["image_norm"]
        )
        next_residual = residual - step_size * matvec
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + next_norm / stats["norm"] * direction,
            }
        )
    raise ArithmeticError(f"The effects did not converge in {_MAX_ITERATIONS} steps")
