"""Exact Hamming radius search over 64-bit fingerprints, using vantage-point trees.

A node splits fingerprints at their median distance from a vantage point. By the triangle
inequality, a query at distance d from that point has neighbours only between d - radius and
d + radius, so a subtree outside that range is pruned. The top of the tree is fitted on a sample,
and its leaves are the shards that Spark shuffles to: a fingerprint is indexed in one home shard,
and queries those whose boundaries its radius overlaps. Each task then builds the rest of the tree
over its own shard.

Distances in 64 bits concentrate around 32, so the work in one tree grows as about n^1.75. A tree is
therefore never planned for more than ``tree_size`` fingerprints. Larger inputs are partitioned into
a forest by blocks of bits, such that any two neighbours still share at least one tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage

Pairs = tuple[np.ndarray, np.ndarray]

_BITS = 64
_MAX_TOP_LEVELS = 5
_LEAF_SIZE = 64
_COMPARISON_BATCH_SIZE = 1 << 16
_PAIRS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class SearchSizes:
    """Sizes that control how a search is partitioned. They do not affect which pairs are found.

    Attributes:
        tree_size: The maximum number of fingerprints planned per tree.
        shard_size: The minimum number of fingerprints that justifies a separate shard.
        tile_size: A shard with more indexed points or queries than this is split across tasks.
        sample_size: The number of fingerprints sampled to fit the top of the tree.
    """

    tree_size: int = 1 << 20
    shard_size: int = 1 << 10
    tile_size: int = 1 << 16
    sample_size: int = 1 << 12


def find_neighbour_edges(
    fingerprints: DataFrame,
    radius: int,
    sizes: SearchSizes = SearchSizes(),
    every_pair: bool = False,
) -> DataFrame:
    """Return (``source``, ``target``) edges between fingerprints within ``radius`` bits.

    The input is a staged ``fingerprint`` column of distinct values. Every pair within the radius is
    found, but unless ``every_pair`` is set, each task emits only a spanning star for each connected
    component of its pairs, so a dense cluster produces few edges.
    """
    if not 0 <= radius < _BITS // 2:
        raise ValueError(f"The radius must be from 0 to {_BITS // 2 - 1} bits")

    def search_tile(tile: pa.Table) -> pa.Table:
        values = tile["fingerprint"].to_numpy().view(np.uint64)
        points, queries = (
            np.sort(values[tile[role].to_numpy()]) for role in ("lives", "asks")
        )
        pairs = _search(points, queries, radius)
        source, target = (
            _concat_pairs(list(pairs))
            if every_pair
            else _reduce_to_spanning_stars(pairs)
        )
        return pa.table(
            {"source": source.view(np.int64), "target": target.view(np.int64)}
        )

    tiles = _tile_skewed_shards(
        stage(_route_to_shards(fingerprints, radius, sizes)), sizes.tile_size
    )
    edges = tiles.groupBy("shard", "tile").applyInArrow(
        search_tile, "source long, target long"
    )
    endpoints = F.least("source", "target"), F.greatest("source", "target")
    return edges.select(*endpoints).toDF("source", "target").distinct()


def _route_to_shards(
    fingerprints: DataFrame, radius: int, sizes: SearchSizes
) -> DataFrame:
    """Replicate each fingerprint to every ``shard`` that it queries.

    ``lives`` flags the home shard in each tree, where the fingerprint is also indexed.
    """
    tree_ids, points_per_tree = _plan_forest(fingerprints.count(), radius, sizes)
    levels = min(
        _MAX_TOP_LEVELS, max(0, (points_per_tree // sizes.shard_size).bit_length() - 1)
    )
    hash_ordered = fingerprints.select("fingerprint").orderBy(F.xxhash64("fingerprint"))
    sample = np.array(
        [row[0] for row in hash_ordered.take(sizes.sample_size)], np.int64
    )
    splits = _build_top_splits(sample.view(np.uint64), levels)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            tree = batch["tree"].to_numpy()
            home_leaves = np.empty(len(values), np.int64)
            for leaf, rows in _iter_reachable_leaves(values.view(np.uint64), splits, 0):
                home_leaves[rows] = leaf
            for leaf, rows in _iter_reachable_leaves(
                values.view(np.uint64), splits, radius
            ):
                # Neighbours reach each other's shards, so only one needs to be replicated. Parity
                # picks which, and spreads the replicated queries about evenly across shards.
                home_leaf = home_leaves[rows]
                rows = rows[
                    (home_leaf == leaf)
                    | ((home_leaf < leaf) == ((home_leaf + leaf) % 2 == 0))
                ]
                shard = (tree[rows] << (_MAX_TOP_LEVELS + 1)) + leaf
                yield pa.record_batch(
                    {
                        "shard": shard,
                        "fingerprint": values[rows],
                        "lives": home_leaves[rows] == leaf,
                    }
                )

    tree_assignments = fingerprints.select(
        "fingerprint", F.explode(tree_ids).alias("tree")
    )
    return tree_assignments.mapInArrow(
        route_batches, "shard long, fingerprint long, lives boolean"
    )


def _plan_forest(count: int, radius: int, sizes: SearchSizes) -> tuple[Column, int]:
    """Return a column of each fingerprint's tree ids, and the expected fingerprints per tree.

    When split into radius + m blocks, neighbours agree on m whole blocks. Each choice of m blocks
    therefore gets a set of trees, hash-partitioned on those bits. With m = 0 there is one tree.
    """
    n_matching, n_keys = 0, 1
    while count > n_keys * sizes.tree_size and radius + n_matching < _BITS:
        n_matching += 1
        n_keys = 1 << (_BITS * n_matching // (radius + n_matching))
    n_blocks = radius + n_matching
    n_trees = max(1, min(n_keys, count // sizes.shard_size))
    tree_ids = []
    for index, key_blocks in enumerate(combinations(range(n_blocks), n_matching)):
        mask = sum(
            1 << bit for bit in range(_BITS) if bit * n_blocks // _BITS in key_blocks
        )
        key = F.col("fingerprint").bitwiseAND(np.uint64(mask).astype(np.int64).item())
        tree_ids.append(F.pmod(F.xxhash64(key), F.lit(n_trees)) + index * n_trees)
    return F.array(*tree_ids), count // n_trees


def _tile_skewed_shards(routed: DataFrame, tile_size: int) -> DataFrame:
    """Split skewed shards into a grid of tiles, each pairing a subset of points and of queries."""
    partition_counts = routed.groupBy("shard").agg(
        F.ceil(F.count_if("lives") / tile_size).alias("resident_parts"),
        F.ceil(F.count("*") / tile_size).alias("query_parts"),
    )
    skewed_shards = LookupTable(
        partition_counts.filter(F.col("query_parts") > 1), ["shard"], narrow=True
    )
    n_rows, n_columns = (
        F.greatest(name, F.lit(1)) for name in ("resident_parts", "query_parts")
    )
    row, column = (
        F.pmod(F.xxhash64("fingerprint"), count) for count in (n_rows, n_columns)
    )
    query_tiles = F.sequence(column, n_rows * n_columns - 1, n_columns)
    point_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    tiles = F.when(F.col("lives"), F.array_union(query_tiles, point_tiles)).otherwise(
        query_tiles
    )
    tiled = skewed_shards.join(routed, "fingerprint", "left").withColumn(
        "tile", F.explode(tiles)
    )
    return tiled.select(
        "shard",
        "tile",
        "fingerprint",
        (F.col("lives") & (F.floor(F.col("tile") / n_columns) == row)).alias("lives"),
        (F.col("tile") % n_columns == column).alias("asks"),
    )


def _split_by_vantage_point(points: np.ndarray) -> tuple[np.uint64, int, np.ndarray]:
    """Return a vantage point, the distance that splits points most evenly, and the inner mask."""
    vantage = points[len(points) // 2]
    distances = np.bitwise_count(points ^ vantage)
    threshold = int(
        np.abs(np.cumsum(np.bincount(distances)) - len(points) / 2).argmin()
    )
    return vantage, threshold, distances <= threshold


def _route_queries(
    queries: np.ndarray, vantage: np.uint64, threshold: int, radius: int
) -> Pairs:
    """Return masks of the queries that can have neighbours in the inner and outer subtrees."""
    distances = np.bitwise_count(queries ^ vantage)
    return distances <= threshold + radius, distances + radius > threshold


def _build_top_splits(
    sample: np.ndarray, levels: int, node: int = 1
) -> dict[int, tuple]:
    """Map nodes to (vantage point, threshold). Node n has children 2n (inner) and 2n + 1."""
    if not levels or len(sample) < 2:
        return {}
    vantage, threshold, is_inner = _split_by_vantage_point(sample)
    inner = _build_top_splits(sample[is_inner], levels - 1, 2 * node)
    outer = _build_top_splits(sample[~is_inner], levels - 1, 2 * node + 1)
    return {node: (vantage, threshold)} | inner | outer


def _iter_reachable_leaves(
    queries: np.ndarray, splits: dict[int, tuple], radius: int
) -> Iterator[tuple[int, np.ndarray]]:
    stack = [(1, np.arange(len(queries)))]
    while stack:
        node, rows = stack.pop()
        if node in splits:
            visit_inner, visit_outer = _route_queries(
                queries[rows], *splits[node], radius
            )
            stack += [(2 * node, rows[visit_inner]), (2 * node + 1, rows[visit_outer])]
        else:
            yield node, rows


def _search(points: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[Pairs]:
    """Yield neighbour pairs, building a tree over ``points`` as all queries traverse it."""
    stack = [(points, queries)]
    while stack:
        points, queries = stack.pop()
        if len(points) > _LEAF_SIZE and len(queries):
            vantage, threshold, is_inner = _split_by_vantage_point(points)
            visit_inner, visit_outer = _route_queries(
                queries, vantage, threshold, radius
            )
            stack += [
                (points[is_inner], queries[visit_inner]),
                (points[~is_inner], queries[visit_outer]),
            ]
            continue
        batch_size = _COMPARISON_BATCH_SIZE // _LEAF_SIZE
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(points[:, None] ^ batch) <= radius
            )
            left = points[matches // len(batch)]
            right = batch[matches % len(batch)]
            if (distinct := left != right).any():
                yield left[distinct], right[distinct]


def _concat_pairs(pairs: list[Pairs]) -> Pairs:
    empty = np.empty(0, np.uint64)
    return tuple(np.concatenate(endpoints) for endpoints in zip((empty, empty), *pairs))


def _reduce_to_spanning_stars(pair_batches: Iterator[Pairs]) -> Pairs:
    """Reduce pairs to stars incrementally, so that memory scales with the number of points."""
    buffer, count = [], 0
    for pairs in pair_batches:
        buffer.append(pairs)
        count += len(pairs[0])
        if count > _PAIRS_AT_ONCE:
            buffer = [_link_to_component_roots(*_concat_pairs(buffer))]
            count = 0
    return _link_to_component_roots(*_concat_pairs(buffer))


def _link_to_component_roots(left: np.ndarray, right: np.ndarray) -> Pairs:
    """Link every non-root point to the smallest point in its connected component."""
    points, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(points))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
    is_non_root = roots != np.arange(len(points))
    return points[is_non_root], points[roots[is_non_root]]
