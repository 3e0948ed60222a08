"""Train/holdout splitting and evaluation of predictions on the holdout set."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.scale.staging import stage_measured

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """A model's predictions for all rows and its holdout metrics."""

    rows: DataFrame
    quality: dict[str, float | None]

    def report(self, output: Folder) -> DataFrame:
        """Log the quality, write it to ``holdout_quality.json``, and return the rows."""
        logger.info("Holdout quality: %s", self.quality)
        output.write_note("holdout_quality.json", json.dumps(self.quality))
        return self.rows


def split(is_labelled: Column, is_holdout: Column | None = None) -> Column:
    """Assign rows to 'unlabelled', 'holdout' or 'train'. By default, hold out every fifth ``row_id``."""
    if is_holdout is None:
        is_holdout = F.col("row_id") % 5 == 0
    labelled_split = F.when(is_holdout, "holdout").otherwise("train")
    return F.when(is_labelled, labelled_split).otherwise("unlabelled")


def in_split(name: str) -> Column:
    """Return a predicate matching rows in the given split."""
    return F.col("split") == name


def evaluate_predictions(df: DataFrame, **metrics: Column) -> Predictions:
    """Stage the predictions and average each metric over the holdout set."""
    is_holdout = in_split("holdout")
    means = {
        name: F.avg(F.when(is_holdout, expr.cast("double")))
        for name, expr in metrics.items()
    }
    return Predictions(
        *stage_measured(df, holdout_rows=F.count_if(is_holdout), **means)
    )
