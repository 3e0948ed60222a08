"""Recommend the price increase that maximises margin gain for each Basement line.

Raising a price by a fraction x scales volume by ``(1 + x) ** elasticity`` and adds x to the margin
on each unit. It may also prompt the customer to review its Attic items, which puts part of their
above-target margin at risk. The gain is unimodal, so binary search finds its maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.analytics.history import CUSTOMER_ITEM_KEYS
from marginpost.analytics.invoices import is_priced_sale
from marginpost.analytics.opportunity import compute_margin_offsets
from marginpost.functions.numbers import money, plausible_margin, safe_divide
from marginpost.models.elasticity import compute_price_moments
from marginpost.models.recovery import label_basement_outcomes
from marginpost.operators.cleaning import is_category, filter_reported_lines
from marginpost.operators.normalize import filter_customer_item_rows, with_item_id
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import with_column_evaluated_once, stage, stage_measured
from marginpost.schema import BASEMENT

# Search step counts up to 2**53, the limit of exact integer precision in a double.
_STEP_BITS = 53


@dataclass(frozen=True)
class PricingPolicy:
    """Constraints and assumptions for price recommendations.

    Attributes:
        max_increase: Optional cap on a single price increase.
        step: Step size; every increase is a multiple of it.
        attic_risk: Share of a customer's above-target Attic margin lost per unit of increase. At 1,
            raising all its Basement prices by 10% loses a tenth of that margin.
        default_elasticity: Fallback used when the invoices contain no price variation.
        elasticity_prior: Price variation (sum of squared log-price deviations) at which an item's
            own elasticity and the pooled elasticity are weighted equally.
        acceptance_prior: Number of past Basement months at which a customer's own recovery rate
            and the overall rate are weighted equally.
    """

    max_increase: float | None = None
    step: float = 0.005
    attic_risk: float = 1.0
    default_elasticity: float = -1.0
    elasticity_prior: float = 1.0
    acceptance_prior: float = 10.0


def recommend_prices(
    lines: DataFrame,
    invoices: DataFrame,
    extracts: DataFrame,
    policy: PricingPolicy = PricingPolicy(),
) -> DataFrame:
    """Return one row per reported Basement line, with an ``action`` of 'raise', 'hold' or 'no_data'.

    Increases are capped by the line's target margin, which must be below 100%. ``limited_by`` names
    the binding constraint: 'target_margin', the policy's 'max_increase', or 'falling_gain'.

    ``annual_gain`` is in dollars, net of lost volume and Attic risk. ``expected_gain`` weights it by
    the customer's historical Basement recovery rate and should be used for ranking.
    ``price_source`` is the customer's 'last_sale' or the 'item_mean'; a 'never_invoiced' item gets
    an increase but a null price.
    """
    df = stage(
        with_item_id(filter_reported_lines(lines).filter(is_category(BASEMENT))).select(
            "row_id",
            *CUSTOMER_ITEM_KEYS,
            "rep_email",
            money("gross_sales").alias("gross_sales"),
            F.coalesce(
                *map(plausible_margin, ("last_comm_margin", "comm_margin"))
            ).alias("margin"),
            plausible_margin("target_margin").alias("target_margin"),
        )
    )
    df = _with_attic_exposure(df, lines)
    df = _with_acceptance_rate(df, extracts, policy)
    df = _with_price_elasticity(df, invoices, policy)

    increase = F.col("best.increase")
    gain = F.col("best.gain")
    price = F.col("price_cents")
    action = (
        F.when(increase > 0, "raise").when(increase == 0, "hold").otherwise("no_data")
    )
    return with_column_evaluated_once(df, "best", _best_increase(policy)).select(
        "row_id",
        *CUSTOMER_ITEM_KEYS,
        "rep_email",
        "gross_sales",
        "margin",
        "target_margin",
        "elasticity",
        action.alias("action"),
        increase.alias("increase"),
        "best.limited_by",
        _margin_after_increase(increase).alias("new_margin"),
        "price_source",
        price,
        (price * (1 + increase)).alias("new_price_cents"),
        gain.alias("annual_gain"),
        "acceptance",
        (gain * F.col("acceptance")).alias("expected_gain"),
    )


def _margin_after_increase(increase: Column) -> Column:
    return (F.col("margin") + increase) / (1 + increase)


def _best_increase(policy: PricingPolicy) -> Column:
    """Return the optimal increase, its gain and the binding constraint, or null for invalid inputs."""
    margin = F.col("margin")
    sales = F.col("gross_sales")
    target = F.col("target_margin")

    def to_increase(steps: Column) -> Column:
        return F.rint(steps * policy.step * 1e6) / 1e6

    def compute_gain(steps: Column) -> Column:
        increase = to_increase(steps)
        gain_per_dollar = (
            F.pow(1 + increase, "elasticity") * (margin + increase) - margin
        )
        return sales * (
            gain_per_dollar - policy.attic_risk * increase * F.col("attic_per_dollar")
        )

    def find_violation(steps: Column) -> Column:
        return (
            F.when(_margin_after_increase(to_increase(steps)) > target, "target_margin")
            .when(to_increase(steps) > F.lit(policy.max_increase), "max_increase")
            .when(compute_gain(steps) <= compute_gain(steps - 1), "falling_gain")
        )

    def advance_if_feasible(steps: Column, stride: Column) -> Column:
        return F.when(
            find_violation(steps + stride).isNull(), steps + stride
        ).otherwise(steps)

    def build_result(steps: Column) -> Column:
        limited_by = find_violation(steps + 1).alias("limited_by")
        return F.struct(
            to_increase(steps).alias("increase"),
            compute_gain(steps).alias("gain"),
            limited_by,
        )

    strides = F.lit([2.0**bit for bit in reversed(range(_STEP_BITS))])
    is_valid = (sales > 0) & margin.isNotNull() & (target < 1)
    return F.when(
        is_valid, F.aggregate(strides, F.lit(0.0), advance_if_feasible, build_result)
    )


def _with_attic_exposure(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each customer's above-target Attic margin per dollar of Basement sales."""
    sales_by_customer = df.filter(F.col("gross_sales") > 0).groupBy("bill_to")
    customers = (
        sales_by_customer.agg(F.sum("gross_sales").alias("basement_sales"))
        .join(compute_margin_offsets(lines), "bill_to")
        .select(
            "bill_to",
            safe_divide("attic_exposure", "basement_sales").alias("attic_per_dollar"),
        )
    )
    joined = LookupTable(customers, ["bill_to"]).join(df, "row_id", "left")
    return joined.fillna({"attic_per_dollar": 0.0})


def _with_acceptance_rate(
    df: DataFrame, extracts: DataFrame, policy: PricingPolicy
) -> DataFrame:
    """Add each customer's historical recovery rate, shrunk towards the overall rate."""
    history, stats = stage_measured(
        label_basement_outcomes(extracts)
        .filter(F.col("in_basement"))
        .groupBy("bill_to")
        .agg(
            F.count("recovered").alias("chances"),
            F.count_if("recovered").alias("recoveries"),
        ),
        rate=safe_divide(F.sum("recoveries"), F.sum("chances")),
    )
    overall_rate = 1.0 if stats["rate"] is None else stats["rate"]
    prior_weight = policy.acceptance_prior
    acceptance = (F.col("recoveries") + prior_weight * overall_rate) / (
        F.col("chances") + prior_weight
    )
    customers = LookupTable(
        history.select("bill_to", acceptance.alias("acceptance")), ["bill_to"]
    )
    return customers.join(df, "row_id", "left").fillna({"acceptance": overall_rate})


def _with_price_elasticity(
    df: DataFrame, invoices: DataFrame, policy: PricingPolicy
) -> DataFrame:
    """Add the unit price and the item's elasticity, shrunk towards the pooled value and capped at 0."""
    ss_xx, ss_xy = (
        F.col("n_lines") * F.col(name) for name in ("variance", "covariance")
    )
    moments, stats = stage_measured(
        compute_price_moments(invoices), slope=safe_divide(F.sum(ss_xy), F.sum(ss_xx))
    )
    pooled_slope = min(
        0.0, policy.default_elasticity if stats["slope"] is None else stats["slope"]
    )
    prior_weight = policy.elasticity_prior
    elasticity = F.least(
        (ss_xy + prior_weight * pooled_slope) / (ss_xx + prior_weight), F.lit(0.0)
    )
    items = moments.select(
        "item_id", "mean_price_cents", elasticity.alias("elasticity")
    )

    unit_price = F.col("amount_cents") / F.col("quantity")
    sort_key = F.struct("invoiced_at", "invoice_line_id")
    last_price = F.max_by(unit_price, sort_key).alias("last_price")
    prices = (
        filter_customer_item_rows(invoices.filter(is_priced_sale()))
        .groupBy(*CUSTOMER_ITEM_KEYS)
        .agg(last_price)
    )

    df = (
        LookupTable(items, ["item_id"])
        .join(df, "row_id", "left")
        .fillna({"elasticity": pooled_slope})
    )
    df = LookupTable(prices, CUSTOMER_ITEM_KEYS).join(df, "row_id", "left")
    price_source = (
        F.when(F.isnotnull("last_price"), "last_sale")
        .when(F.isnotnull("mean_price_cents"), "item_mean")
        .otherwise("never_invoiced")
    )
    price = F.coalesce("last_price", "mean_price_cents")
    return df.withColumns({"price_cents": price, "price_source": price_source})
