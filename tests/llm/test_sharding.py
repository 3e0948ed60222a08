"""Tests for hash-tree sharding: row distribution, rebalancing and slot assignment."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from marginpost.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
)

NUM_KEYS = 48_000


def get_shard_assignments(spark, *layouts) -> list[tuple]:
    columns = {
        f"layout_{n}": shard_for_key("id", layout) for n, layout in enumerate(layouts)
    }
    return values(spark.range(NUM_KEYS, numPartitions=2).withColumns(columns), *columns)


def test_row_distribution_is_proportional_to_shard_weights(spark):
    layout = [
        Shard(0, "east", "a", 1),
        Shard(1, "east", "a", 2),
        Shard(2, "east", "b", 3),
        Shard(3, "west", "a", 4),
        Shard(4, "west", "a", 9, in_service=False),
    ]
    row_fractions = {
        shard: count / NUM_KEYS
        for (shard,), count in Counter(get_shard_assignments(spark, layout)).items()
    }
    assert row_fractions == pytest.approx({0: 0.1, 1: 0.2, 2: 0.3, 3: 0.4}, abs=0.01)


@pytest.mark.parametrize("count", [1, 7, 24, 25])
def test_adding_shard_moves_proportional_share_only_to_new_shard(spark, count):
    assignments = get_shard_assignments(
        spark, build_uniform_layout(count), build_uniform_layout(count + 1)
    )
    target_shards = [after for before, after in assignments if before != after]
    assert set(target_shards) == {count}
    assert len(target_shards) == pytest.approx(NUM_KEYS / (count + 1), rel=0.1)


def test_increasing_shard_weight_moves_rows_only_into_ancestor_subtrees(spark):
    layout = build_uniform_layout(24)
    assignments = get_shard_assignments(
        spark, layout, [replace(layout[0], weight=3), *layout[1:]]
    )
    moves = {
        (layout[before], layout[after])
        for before, after in assignments
        if before != after
    }
    assert moves
    for source, target in moves:
        assert target.region == "region-0"
        assert source.region != target.region or target.rack == "rack-0"
        assert source.rack != target.rack or target.number == 0


def test_slots_are_contiguous_and_independent_of_partitioning(strained_spark, tmp_path):
    docs = make_numbered_documents(strained_spark, [f"text {n}" for n in range(400)])
    sharded_df = assign_shards(docs, build_uniform_layout(3))
    write_shards(
        assign_shards(docs.repartition(5), build_uniform_layout(3)),
        str(tmp_path / "shards"),
    )
    columns = ("shard", "slot", "doc_id", "text")
    rows = values(sharded_df, *columns)
    assert (
        values(strained_spark.read.parquet(str(tmp_path / "shards")), *columns) == rows
    )
    slots_by_shard = defaultdict(list)
    for shard, slot, *_ in rows:
        slots_by_shard[shard].append(slot)
    assert len(rows) == 400 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_edge_case_rows_get_unique_shard_slots(spark):
    sharded_df = assign_shards(make_edge_case_documents(spark), build_uniform_layout(2))
    assert len(set(values(sharded_df, "shard", "slot"))) == len(EDGE_CASE_ROWS)
    assert Counter(values(sharded_df, "doc_id", "text")) == Counter(EDGE_CASE_ROWS)
    assert set(values(sharded_df, "row", "row_no", "`a.b`")) == {("mine",) * 3}
    assert assign_shards(documents(spark, []), build_uniform_layout(2)).isEmpty()


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a")] * 2]
)
def test_rejects_invalid_layout(layout):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", layout)
