"""Tests for SimHash fingerprints and vantage-point search against brute-force results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from marginpost.llm import vantage
from marginpost.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from marginpost.llm.vantage import SearchSizes, find_neighbour_edges
from tests.builders import values
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)

SHARDED_SIZES = SearchSizes(shard_size=16)
TILED_SIZES = SearchSizes(shard_size=256, tile_size=150)
FOREST_SIZES = SearchSizes(tree_size=300, shard_size=64, tile_size=150)


def plain_simhash(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3)) if words]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def make_clustered_fingerprints() -> np.ndarray:
    """Generate scattered points with a few neighbours each, and a third of all in one cluster."""
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2**64, 300, dtype=np.uint64)
    points = np.concatenate([np.repeat(centres, 4), np.full(600, centres[0])])
    for _ in range(3):
        bit_flips = np.uint64(1) << rng.integers(0, 64, len(points), dtype=np.uint64)
        points ^= bit_flips * (rng.random(len(points)) < 0.8)
    return np.unique(points.view(np.int64))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        "",
        " ",
        "A",
        "a b\tC",
        "É é x y z",
        "a b c d e",
        "x " * 900,
        prose(1, 700),
    ]
    rows = values(make_numbered_documents(spark, texts), "doc_id", simhash())
    assert [signed_hash % 2**64 for _, signed_hash in rows] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("radius", "sizes"),
    [(4, SHARDED_SIZES), (4, TILED_SIZES), (4, FOREST_SIZES), (1, FOREST_SIZES)],
)
def test_radius_search_matches_brute_force(strained_spark, radius, sizes):
    points = make_clustered_fingerprints()
    distances = np.bitwise_count((points[:, None] ^ points).view(np.uint64))
    expected = points[np.argwhere(np.triu(distances <= radius, 1))].tolist()
    fingerprints_df = strained_spark.createDataFrame(pa.table({"fingerprint": points}))
    edges_df = find_neighbour_edges(fingerprints_df, radius, sizes, every_pair=True)
    assert values(edges_df, "source", "target") == list(map(tuple, expected))


def test_incremental_edge_reduction_preserves_connectivity(monkeypatch):
    monkeypatch.setattr(vantage, "_PAIRS_AT_ONCE", 7)
    path_nodes = np.random.default_rng(2).permutation(100).astype(np.uint64)
    edges = ((path_nodes[i : i + 1], path_nodes[i + 1 : i + 2]) for i in range(99))
    leaves, roots = vantage._reduce_to_spanning_stars(edges)
    assert leaves.tolist() == list(range(1, 100)) and not roots.any()


def test_duplicate_groups_match_connected_components(strained_spark):
    words, texts = prose(0, 600).split(), [prose(n) for n in range(1, 60)]
    for step in range(40):
        words[step * 15] = "edited"
        texts += [" ".join(words)] * (1 + step % 2)
    fingerprints = list(map(plain_simhash, texts))
    groups = [{n} for n in range(len(texts))]
    for i, j in np.ndindex(len(texts), len(texts)):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 4:
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    assert (
        max(
            (fingerprints[n] ^ fingerprints[min(group)]).bit_count()
            for n, group in enumerate(groups)
        )
        > 4
    )

    result_df = find_near_duplicates(
        make_numbered_documents(strained_spark, texts), sizes=SearchSizes(shard_size=4)
    )
    assert values(result_df, "doc_id", "component_id") == list(
        enumerate(map(min, groups))
    )


def test_near_dedup_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "fingerprint") == [
        (n, "mine") for n in (None, -6, 1, 4, 5, 5)
    ]
    assert find_near_duplicates(documents(spark, [])).isEmpty()
