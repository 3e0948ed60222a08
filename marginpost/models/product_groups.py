"""Predict a product group for items that have none.

Each word in a description casts a weighted vote for the groups where its observed count exceeds its
expected count. Words that occur in all groups, such as colours, get little weight. Naive Bayes
overfits to the noise in those words and performs much worse on small training sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.models.evaluation import (
    Predictions,
    evaluate_predictions,
    in_split,
    split,
)
from marginpost.operators.normalize import with_item_id
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage

# Scale votes to integers so that sums, and therefore ties, do not depend on summation order.
_VOTE_SCALE = 1_000_000


def suggest_product_groups(lines: DataFrame, smoothing: float = 2) -> Predictions:
    """Predict each item's product group from its description alone.

    The description and label come from the item's first line. ``smoothing`` is a pseudocount of
    uninformative occurrences that down-weights rare words. Items without an informative word fall
    back to the most frequent group.
    """
    first_line = F.min_by(F.struct("row_id", "item_desc", "cat1"), "row_id")
    items = stage(
        with_item_id(lines.dropna(subset=["item_no", "item_desc"]))
        .groupBy("item_id")
        .agg(first_line.alias("line"))
        .select("item_id", "line.*")
        .withColumn("split", split(F.col("cat1").isNotNull()))
        .drop("row_id")
    )
    train_df = items.filter(in_split("train"))
    group_counts = LookupTable(
        train_df.groupBy("cat1").agg(F.count("*").alias("n_group")), ["cat1"]
    )
    n_items, most_frequent_group = group_counts.rows.agg(
        F.sum("n_group"), _best_group("n_group")
    ).first()

    word_group_counts = stage(
        train_df.select(_explode_words(), "cat1").groupBy("word", "cat1").count()
    )
    word_counts = word_group_counts.groupBy("word").agg(F.sum("count").alias("n_word"))
    expected_count = F.col("n_word") / F.lit(n_items) * F.col("n_group")
    excess_share = (F.col("count") - expected_count) / (F.col("n_word") + smoothing)
    votes = (
        group_counts.join(word_group_counts.join(word_counts, "word"), spread_by="word")
        .filter(excess_share > 0)
        .select("word", "cat1", F.ceil(_VOTE_SCALE * excess_share**2).alias("vote"))
    )
    top_groups = (
        LookupTable(votes, ["word"])
        .join(items.select("item_id", _explode_words()), spread_by="item_id")
        .groupBy("item_id", "cat1")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("item_id")
        .agg(_best_group("votes").alias("elected"))
    )
    predicted = F.coalesce("elected", F.lit(most_frequent_group)).alias(
        "predicted_cat1"
    )
    return evaluate_predictions(
        items.join(top_groups, "item_id", "left").select(*items.columns, predicted),
        accuracy=F.col("predicted_cat1") == F.col("cat1"),
    )


def _explode_words() -> Column:
    """Emit one row per distinct word. Match only letters, as sizes and pack counts are uninformative."""
    words = F.regexp_extract_all(F.lower("item_desc"), F.lit(r"\p{L}+"), 0)
    return F.explode(F.array_distinct(words)).alias("word")


def _best_group(score_column: str) -> Column:
    return F.min_by("cat1", F.struct(-F.col(score_column), "cat1"))
