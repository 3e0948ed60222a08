"""Segment customers by product mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import number_rows
from marginpost.scale.staging import stage


def segment_customers(
    lines: DataFrame, n_segments: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster customers with k-means on their share of lines in each product group.

    ``squared_distance`` is measured to the centroid recomputed from the final cluster assignments.
    """
    counts = stage(
        lines.dropna(subset=["bill_to", "cat1"]).groupBy("bill_to", "cat1").count()
    )
    group_index = LookupTable(
        number_rows(counts.select("cat1").distinct(), [], ["cat1"], "axis"), ["cat1"]
    )
    n_groups = group_index.rows.count()
    shares = F.transform(
        F.sequence(F.lit(1), F.lit(n_groups).cast("long")),
        lambda i: F.coalesce(F.try_element_at("counts", i), F.lit(0))
        / F.col("n_lines"),
    )
    product_mixes = stage(
        group_index.join(counts, spread_by="bill_to")
        .groupBy("bill_to")
        .agg(
            F.sum("count").alias("n_lines"),
            F.map_from_entries(F.collect_list(F.struct("axis", "count"))).alias(
                "counts"
            ),
        )
        .select("bill_to", "n_lines", shares.alias("mix"))
        .sortWithinPartitions("bill_to")
    )
    if n_groups > 1:
        features_df = product_mixes.withColumn("features", array_to_vector("mix"))
        model = KMeans(k=n_segments, seed=seed, predictionCol="segment").fit(
            features_df
        )
        assignments = model.transform(features_df).drop("features")
    else:
        assignments = product_mixes.withColumn("segment", F.lit(0))

    means = F.array(*(F.avg(F.col("mix")[i]) for i in range(n_groups)))
    centroids = assignments.groupBy("segment").agg(
        means.cast("array<double>").alias("centre")
    )
    squared_diffs = F.zip_with("mix", "centre", lambda share, mean: (share - mean) ** 2)
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    return (
        LookupTable(centroids, ["segment"])
        .join(assignments, spread_by="bill_to")
        .select(
            "bill_to", "n_lines", "segment", squared_distance.alias("squared_distance")
        )
    )
