"""Predict a category for lines that lack a valid one."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import parse_plain_number
from marginpost.models.evaluation import (
    Predictions,
    evaluate_predictions,
    in_split,
    split,
)
from marginpost.operators.cleaning import is_category
from marginpost.scale.staging import stage_measured
from marginpost.schema import (
    ATTIC,
    BASEMENT,
    MEASURE_COLUMNS,
    OPPORTUNITY_COLUMNS,
    OTHERS,
    VISIBLE_LEVELS,
)

_LABELS = [OTHERS, BASEMENT, ATTIC]
_GUIDE_MARGIN_COLUMNS = ("floor_margin", "target_margin", "start_margin")
# Far below any real feature value, so a single tree split isolates missing values.
_MISSING_VALUE_SENTINEL = -1e18


def suggest_categories(lines: DataFrame) -> Predictions:
    """Train a decision tree and predict a category and confidence for each line.

    Categories are defined by thresholds on the differences between a margin and its guide margins,
    so those differences are used as features and a decision tree is a good fit.
    """
    label = F.array_position(F.lit(_LABELS), F.col("category")) - 1
    df, train_stats = stage_measured(
        lines.withColumns(
            {name: parse_plain_number(name) for name in MEASURE_COLUMNS}
        ).select(
            "row_id",
            split(is_category(*_LABELS)).alias("split"),
            "category",
            _feature_array().alias("inputs"),
        ),
        n_rows=F.count_if(in_split("train")),
    )
    if train_stats["n_rows"]:
        df = df.withColumn("features", array_to_vector("inputs"))
        label_metadata = {"ml_attr": {"type": "nominal", "vals": _LABELS}}
        model = DecisionTreeClassifier(
            maxDepth=7, maxBins=128, minInstancesPerNode=10, seed=0
        ).fit(
            df.filter(in_split("train")).select(
                "features", label.alias("label", metadata=label_metadata)
            )
        )
        scored = model.transform(df).withColumn(
            "shares", vector_to_array("probability")
        )
    else:
        scored = df.withColumn("shares", F.lit([1 / len(_LABELS)] * len(_LABELS)))

    confidence = F.array_max("shares")
    predicted = F.lit(_LABELS)[F.array_position("shares", confidence) - 1]
    return evaluate_predictions(
        scored.select(
            "row_id",
            "split",
            "category",
            predicted.alias("predicted"),
            confidence.alias("confidence"),
        ),
        accuracy=F.col("predicted") == F.col("category"),
    )


def _feature_array() -> Column:
    margin = F.coalesce("comm_margin", "last_comm_margin")
    is_visible = F.initcap(F.trim("item_visibility")).isin(*VISIBLE_LEVELS)
    features = [
        *(margin - F.col(guide) for guide in _GUIDE_MARGIN_COLUMNS),
        *(F.signum(name) for name in OPPORTUNITY_COLUMNS),
        is_visible.cast("double"),
    ]
    return F.array(
        *(F.coalesce(feature, F.lit(_MISSING_VALUE_SENTINEL)) for feature in features)
    )
