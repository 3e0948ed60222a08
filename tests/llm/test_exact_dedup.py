"""Tests for exact deduplication and the perfect hash it uses."""

from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marginpost.llm import exact_dedup, perfect_hash
from marginpost.llm.exact_dedup import (
    build_index,
    deduplicate_exact,
    find_exact_duplicates,
    find_incremental_duplicates,
)
from tests.builders import values
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def make_digests(numbers: range) -> pa.Array:
    return pa.array([sha256(str(n).encode()).digest() for n in numbers], pa.binary())


def brute_force_dedup(texts: list[str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text)].append(doc_id)
    return sorted(
        (member_id, ids[0], len(ids), member_id == ids[0])
        for ids in groups.values()
        for member_id in ids
    )


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_is_minimal_and_perfect(count):
    levels = perfect_hash.build_perfect_hash(make_digests(range(count)))
    assert sorted(
        perfect_hash.lookup_slots(levels, make_digests(range(count)))
    ) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 4 * count + 32
    assert all(
        -1 <= slot < count
        for slot in perfect_hash.lookup_slots(levels, make_digests(range(-99, 0)))
    )


def test_groups_match_brute_force_on_skewed_data(strained_spark):
    texts = ["hot\t copy" if n % 3 else f"text {n * n % 2999}" for n in range(6000)]
    texts += [
        "hot\ncopy",
        "hot copy",
        " hot copy",
        "hot copy",
        "Hot copy",
        "hot \v\f\r copy",
    ]
    assert values(
        find_exact_duplicates(make_numbered_documents(strained_spark, texts)),
        *RESULT_COLUMNS,
    ) == brute_force_dedup(texts)


def test_heavily_duplicated_rows_are_counted_and_verified(strained_spark):
    rows = [(1, "hot")] * 300 + [
        (2, "hot"),
        (3, "cold"),
        *[(4, "cold")] * 200,
        (5, "alone"),
    ]
    assert values(
        find_exact_duplicates(documents(strained_spark, rows)), *RESULT_COLUMNS
    ) == [
        (1, 1, 301, True),
        (2, 1, 301, False),
        (3, 3, 201, True),
        (4, 3, 201, False),
        (5, 5, 1, True),
    ]


def test_digest_collisions_are_resolved_by_byte_comparison(spark):
    def hash_first_char(text):
        return exact_dedup.sha256(F.left(text, F.lit(1)))

    texts = ["ab", "ac", "ab", "b", "ac", "cd", "ce", "ad", "ce"]
    result_df = find_exact_duplicates(
        make_numbered_documents(spark, texts), hash_first_char
    )
    assert values(result_df, *RESULT_COLUMNS) == brute_force_dedup(texts)


def test_batch_is_deduplicated_against_stored_index(spark, tmp_path):
    history_df = documents(spark, [(90, "old"), (91, "old"), (92, "withdrawn since")])
    build_index(history_df).write.parquet(str(tmp_path / "index"))
    batch_df = documents(
        spark, [(1, "old"), (2, "new"), (3, "new"), (4, "withdrawn since")]
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert values(
        find_incremental_duplicates(
            batch_df, index_df, history_df.filter("doc_id < 92")
        ),
        *RESULT_COLUMNS,
    ) == [
        (1, 90, 1, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
        (4, 4, 1, True),
    ]


def test_extended_index_tracks_existing_new_and_replaced_canonical_docs(spark):
    history_df = documents(spark, [(90, "old"), (92, "withdrawn since")])
    first_batch_df = documents(
        spark, [(1, "old"), (2, "new"), (3, "new"), (4, "withdrawn since")]
    )
    index_df = build_index(history_df)
    history_df = history_df.filter("doc_id = 90")
    index_df = exact_dedup.extend_index(
        index_df, find_incremental_duplicates(first_batch_df, index_df, history_df)
    )
    assert values(index_df.select(F.inline("slots")), "winner.doc_id") == [
        (2,),
        (4,),
        (90,),
    ]
    second_batch_df = documents(
        spark, [(-4, "old"), (-3, "new"), (-2, "withdrawn\tsince"), (-1, "newer")]
    )
    result_df = find_incremental_duplicates(
        second_batch_df, index_df, history_df.unionByName(first_batch_df)
    )
    assert values(result_df, "doc_id", "keep_id") == [
        (-4, 90),
        (-3, 2),
        (-2, 4),
        (-1, -1),
    ]


def test_exact_dedup_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    assert values(find_exact_duplicates(docs), *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (-6, -6, 1, True),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 3, True),
        (5, 5, 1, True),
        (5, 5, 1, True),
    ]
    deduped_df = deduplicate_exact(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, -6, 1, 3, 4, 5, 5)
    ]
    assert deduplicate_exact(documents(spark, [])).isEmpty()
