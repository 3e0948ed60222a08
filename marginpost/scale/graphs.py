"""Graph algorithms using iterative joins. Iteration counts are logarithmic in the longest path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage, stage_measured


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each reachable (source, target) pair with its minimum hop count as ``distance``.

    Uses path doubling: once all paths of up to n hops are known, those of exactly n are extended by
    a known path to cover up to 2n hops. Edges are directed. A node is not listed as its own target.
    """
    distinct_edges = edges.filter(F.col("source") != F.col("target")).distinct()
    paths = distinct_edges.withColumn("distance", F.lit(1).cast("long"))
    max_distance = 1
    while True:
        is_longest = F.col("distance") == max_distance
        paths, metrics = stage_measured(paths, longest=F.count_if(is_longest))
        if not metrics["longest"]:
            return paths
        frontier = paths.filter(is_longest).select(
            "source", F.col("target").alias("via")
        )
        extended_paths = (
            LookupTable(paths.withColumnRenamed("source", "via"), ["via"])
            .join(frontier, spread_by="source")
            .filter(F.col("source") != F.col("target"))
            .select(
                "source", "target", (F.col("distance") + max_distance).alias("distance")
            )
        )
        paths = (
            paths.unionByName(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance *= 2


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    Takes undirected (source, target) edges. Roots themselves are not listed. Alternates the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until every component is a star.
    """
    edges = _orient_edges(undirected_edges)
    while True:
        edges = stage(edges)
        adjacency = edges.select("node", F.col("root").alias("neighbour")).unionByName(
            edges.select(F.col("root").alias("node"), F.col("node").alias("neighbour"))
        )
        neighbourhoods = adjacency.groupBy("node").agg(
            F.least("node", F.min("neighbour")).alias("least"),
            F.count("*").alias("degree"),
        )
        is_inner_node = (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        neighbourhoods, metrics = stage_measured(
            neighbourhoods, inner_nodes=F.count_if(is_inner_node)
        )
        if not metrics["inner_nodes"]:
            return edges
        edges = _small_star(stage(_large_star(edges, neighbourhoods)))


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = neighbourhoods.select(F.col("node").alias("root"), "least")
    joined = LookupTable(min_neighbours, ["root"]).join(edges, spread_by="node")
    return joined.select("node", F.col("least").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = LookupTable(
        edges.groupBy("node").agg(F.min("root").alias("target")), ["node"]
    )
    endpoints = F.explode(F.array("node", "root")).alias("source")
    return _orient_edges(
        min_neighbours.join(edges, spread_by="root").select(endpoints, "target")
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger ``node`` to smaller ``root``, dropping self-loops and duplicates."""
    endpoints = F.greatest("source", "target").alias("node"), F.least(
        "source", "target"
    ).alias("root")
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )
