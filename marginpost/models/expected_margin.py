"""Predict the expected margin of each line, including lines without direct peers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import plausible_margin
from marginpost.models.effects import fit_effects
from marginpost.models.evaluation import (
    Predictions,
    evaluate_predictions,
    in_split,
    split,
)
from marginpost.operators.normalize import with_item_id
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage_measured

# A guaranteed bound on each effect's error; the typical error is a hundred times smaller.
_TOLERANCE = 0.005


def predict_expected_margins(lines: DataFrame, penalty: float = 2) -> Predictions:
    """Predict each line's margin as the training mean plus market, customer and item effects.

    A market is a product group within a channel. Keys unseen in training get a zero effect, so the
    prediction for a new item falls back to its market.
    """
    actual = F.col("actual_margin")
    df, train_stats = stage_measured(
        with_item_id(lines)
        .withColumn("actual_margin", plausible_margin("comm_margin"))
        .select(
            "row_id",
            split(actual.isNotNull()).alias("split"),
            actual,
            F.struct("cat1", "channel").alias("market"),
            "bill_to",
            "item_id",
        ),
        mean=F.avg(F.when(in_split("train"), actual)),
    )
    mean = train_stats["mean"] or 0.0

    def add_effect(predictions: DataFrame, effects: DataFrame, key: str) -> DataFrame:
        joined = LookupTable(effects.select(key, "effect"), [key]).join(
            predictions, "row_id", "left"
        )
        expected = F.col("expected") + F.coalesce("effect", F.lit(0.0))
        return joined.withColumn("expected", expected).drop("effect")

    market_effect = (F.sum(actual - mean) / (F.count("*") + penalty)).alias("effect")
    markets = df.filter(in_split("train")).groupBy("market").agg(market_effect)
    df = add_effect(df.withColumn("expected", F.lit(mean)), markets, "market")

    residuals = df.filter(in_split("train")).withColumn(
        "value", actual - F.col("expected")
    )
    model = fit_effects(
        residuals.dropna(subset=["bill_to", "item_id"]), penalty, _TOLERANCE
    )
    df = add_effect(add_effect(df, model.customers, "bill_to"), model.items, "item_id")

    expected = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "expected")).alias(
        "expected_margin"
    )
    return evaluate_predictions(
        df.select("row_id", "split", actual, expected),
        mean_absolute_error=F.abs(actual - F.col("expected_margin")),
        error_of_train_mean=F.abs(actual - mean),
    )
