"""Sharding by weighted rendezvous hashing over a hierarchy of regions, racks and shards.

Each row is routed down from the root. At each level, every child gets an exponentially distributed
score from a hash of the row's key and the child's name, with the child's weight as the rate, and
the lowest score is selected. Subtrees therefore receive rows in proportion to their weight. Scores
are independent of siblings, so a row only moves into or out of a subtree whose weight changed (Weil
et al., "CRUSH", 2006).

A shard can be in the layout but out of service. A row routed to one is retried, with a new score
for that region added to its previous score. This keeps the proportions exact, and enabling or
disabling a shard moves only the rows that it gains or loses.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marginpost.llm.arrays import splitmix64
from marginpost.scale.ranking import number_rows

_NO_SHARD = -1
# A document is about as large as this many ordinary rows.
_DOCUMENT_WEIGHT = 32


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    in_service: bool = True


@dataclass(frozen=True)
class _Node:
    seed: int
    weight: float
    children: tuple = ()
    shard: int = _NO_SHARD


def build_uniform_layout(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build equal-weight shards numbered from 0. Adding one only moves rows into the new shard."""
    shards_per_region = racks_per_region * shards_per_rack
    return [
        Shard(
            n,
            f"region-{n // shards_per_region}",
            f"rack-{n // shards_per_rack}",
            in_service=n < n_shards,
        )
        for n in range(ceil(n_shards / shards_per_region) * shards_per_region)
    ]


def shard_for_key(key: Column | str, layout: Sequence[Shard]) -> Column:
    """Return a key's shard number, based only on the key and the layout. Null keys are allowed."""
    shard_numbers = [shard.number for shard in layout]
    if (
        not any(shard.in_service for shard in layout)
        or min(s.weight for s in layout) <= 0
    ):
        raise ValueError("A layout needs a shard in service, and positive weights")
    if min(shard_numbers) < 0 or len(set(shard_numbers)) < len(shard_numbers):
        raise ValueError("Shard numbers must be distinct and not negative")
    regions = _build_subtrees(layout, ())

    def descend_tree(hashes: pa.Array) -> pa.Array:
        return pa.array(
            _map_keys_to_shards(hashes.to_numpy().view(np.uint64), regions), pa.int32()
        )

    return F.arrow_udf(descend_tree, "int")(F.xxhash64(key))


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by a hash of ``doc_id``, so a shard is read in a deterministic pseudo-random
    order and a large shard can be numbered by many tasks. No rows are dropped. Rows with the same
    ``doc_id``, including null, get adjacent slots.
    """
    row_struct = F.struct("*").alias("row")
    sharded = docs.select(
        row_struct, "doc_id", shard_for_key(key, layout).alias("shard")
    )
    sort_keys = [F.xxhash64("doc_id"), "doc_id"]
    numbered = number_rows(sharded, ["shard"], sort_keys, row_weight=_DOCUMENT_WEIGHT)
    input_columns = [
        F.col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    ]
    return numbered.select(*input_columns, "shard", (F.col("row_no") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to a new path, partitioned by shard, files sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _build_subtrees(shards: Sequence[Shard], path: tuple) -> tuple[_Node, ...]:
    """Build the children of the node at ``path``, a tuple of names from the root."""
    shards_by_child = defaultdict(list)
    for shard in shards:
        shards_by_child[
            (shard.region, shard.rack, shard.number)[: len(path) + 1]
        ].append(shard)
    nodes = []
    for child_path, child_shards in shards_by_child.items():
        seed = xxh64_intdigest(repr(child_path).encode())
        weight = sum(shard.weight for shard in child_shards)
        if len(child_path) < 3:
            nodes.append(_Node(seed, weight, _build_subtrees(child_shards, child_path)))
        else:
            nodes.append(
                _Node(
                    seed,
                    weight,
                    shard=child_path[2] if child_shards[0].in_service else _NO_SHARD,
                )
            )
    return tuple(nodes)


def _map_keys_to_shards(keys: np.ndarray, regions: Sequence[_Node]) -> np.ndarray:
    region_keys = np.tile(keys, (len(regions), 1))
    scores = np.array([_compute_rendezvous_scores(keys, region) for region in regions])
    shards = np.full(len(keys), _NO_SHARD)
    while len(unassigned := np.flatnonzero(shards == _NO_SHARD)):
        best_region = scores[:, unassigned].argmin(axis=0)
        for index in np.unique(best_region):
            rows = unassigned[best_region == index]
            shards[rows] = _descend(region_keys[index, rows], regions[index])
            region_keys[index, rows] = splitmix64(region_keys[index, rows])
            scores[index, rows] += _compute_rendezvous_scores(
                region_keys[index, rows], regions[index]
            )
    return shards


def _descend(keys: np.ndarray, node: _Node) -> np.ndarray:
    shards = np.full(len(keys), node.shard)
    if node.children:
        best_child = np.argmin(
            [_compute_rendezvous_scores(keys, child) for child in node.children], axis=0
        )
        for index in np.unique(best_child):
            shards[best_child == index] = _descend(
                keys[best_child == index], node.children[index]
            )
    return shards


def _compute_rendezvous_scores(keys: np.ndarray, node: _Node) -> np.ndarray:
    uniform = ((splitmix64(keys ^ np.uint64(node.seed)) >> 11) + 1) / 2.0**53
    return -np.log(uniform) / node.weight
