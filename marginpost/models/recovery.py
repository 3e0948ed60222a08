"""Predict which Basement items will leave that category by next month."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.analytics.history import (
    CUSTOMER_ITEM_KEYS,
    adjacent_month_value,
    deduplicate_monthly_pairs,
)
from marginpost.functions.numbers import plausible_margin
from marginpost.models.evaluation import (
    Predictions,
    evaluate_predictions,
    in_split,
    split,
)
from marginpost.scale.staging import stage_measured
from marginpost.schema import BASEMENT

_MARGIN_FEATURES = ("comm_margin", "last_comm_margin", "floor_margin")
# Exponential decay scales for how recovery probability may fall with the gap below the floor margin.
_GAP_SCALES = (0.01, 0.03)


def label_basement_outcomes(extracts: DataFrame, *columns: str) -> DataFrame:
    """Label monthly rows with ``in_basement`` and ``recovered`` (next month's row is not Basement)."""
    return (
        deduplicate_monthly_pairs(extracts, "category", *columns)
        .withColumn("in_basement", F.col("category").eqNullSafe(BASEMENT))
        .withColumn("recovered", ~adjacent_month_value("in_basement", 1))
    )


def predict_recovery(extracts: DataFrame, holdout_from: date) -> Predictions:
    """Score every Basement row with a logistic regression trained on months before ``holdout_from``.

    Features use only the current and earlier months: the gap to the floor margin, the margin
    trend, and time spent in the Basement category.
    """
    recovered = F.col("recovered")
    output_columns = ["report_month", *CUSTOMER_ITEM_KEYS, "split", "recovered"]
    df, train_stats = stage_measured(
        label_basement_outcomes(extracts, *_MARGIN_FEATURES)
        .withColumns({name: plausible_margin(name) for name in _MARGIN_FEATURES})
        .withColumn("inputs", _feature_array())
        .filter(F.col("in_basement"))
        .withColumn(
            "split", split(recovered.isNotNull(), F.col("report_month") >= holdout_from)
        )
        .select(*output_columns, "inputs"),
        rate=F.avg(F.when(in_split("train"), recovered.cast("double"))),
    )
    base_rate = 0.5 if train_stats["rate"] is None else train_stats["rate"]
    score = F.lit(base_rate)
    if train_stats["rate"] is not None and 0 < base_rate < 1:
        score = _fit_probability_expr(df.filter(in_split("train")))

    predictions = evaluate_predictions(
        df.select(*output_columns, score.alias("score")), recovery_rate=recovered
    )
    return Predictions(
        predictions.rows,
        predictions.quality | {"roc_area": _compute_roc_auc(predictions)},
    )


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression over ``inputs``, so scoring needs no UDF."""
    examples = train_df.select(
        array_to_vector("inputs"), F.col("recovered").cast("double")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        examples.toDF("features", "label")
    )
    terms = (
        F.col("inputs")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))


def _feature_array() -> Column:
    gap = F.col("floor_margin") - F.coalesce("comm_margin", "last_comm_margin")
    trend = F.col("comm_margin") - adjacent_month_value("comm_margin", -1)
    cumulative_window = Window.partitionBy(*CUSTOMER_ITEM_KEYS).orderBy("report_month")
    features = [
        *(
            F.when(gap <= 0, 1.0).otherwise(F.exp(-gap / scale))
            for scale in _GAP_SCALES
        ),
        gap.isNull(),
        F.tanh(trend / _GAP_SCALES[-1]),
        ~adjacent_month_value("in_basement", -1),
        F.avg(F.col("in_basement").cast("double")).over(cumulative_window),
    ]
    return F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )


def _compute_roc_auc(predictions: Predictions) -> float | None:
    if not 0 < (predictions.quality["recovery_rate"] or 0) < 1:
        return None
    holdout_df = predictions.rows.filter(in_split("holdout"))
    labelled_df = holdout_df.withColumn("label", F.col("recovered").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
