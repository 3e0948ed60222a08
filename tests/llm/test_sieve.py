"""Tests for joining texts to document lookup tables that are too large to broadcast."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marginpost.llm.exact_dedup import deduplicate_exact
from marginpost.llm.identity import locator
from marginpost.llm.sieve import join_on_locator, split_by_bloom_filter
from marginpost.scale.tuning import BROADCAST_ROWS, SLICE_ROWS
from tests.builders import values
from tests.llm.corpus import make_edge_case_documents


def make_session(spark, broadcast_rows: int):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.setting, str(broadcast_rows))
    session.conf.set(SLICE_ROWS.setting, "100")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def make_docs_with_locators(session, count: int, doc_id_expr: str = "id"):
    docs = session.range(count, numPartitions=24).selectExpr(
        f"{doc_id_expr} AS doc_id", "'a' AS text"
    )
    return docs.select("doc_id", locator().alias("locator"))


def count_by_locator(df):
    return df.groupBy("locator").agg(F.count("*").alias("n_rows"))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    docs = make_docs_with_locators(spark, 32_000)
    candidates_df, rejected_df = split_by_bloom_filter(
        docs, docs.filter("doc_id % 10 = 0"), n_blocks=200
    )
    candidate_ids = {doc_id for (doc_id,) in values(candidates_df, "doc_id")}
    assert candidate_ids >= set(range(0, 32_000, 10)) and len(candidate_ids) < 3_210
    assert rejected_df.count() == 32_000 - len(candidate_ids)


@pytest.mark.parametrize("broadcast_rows", [8, 1], ids=["crowded_filter", "no_filter"])
def test_join_is_exact_regardless_of_false_positives(spark, broadcast_rows):
    docs = make_docs_with_locators(make_session(spark, broadcast_rows), 3000)
    lookup_df = count_by_locator(docs.filter("doc_id % 3 = 0"))
    assert values(join_on_locator(docs, lookup_df), "doc_id") == [
        (n,) for n in range(0, 3000, 3)
    ]
    unmatched_df = join_on_locator(docs, lookup_df, "left_anti")
    assert values(unmatched_df, "doc_id") == [(n,) for n in range(3000) if n % 3]


def test_skewed_join_key_is_spread_across_partitions(spark):
    session = make_session(spark, 99)
    session.conf.set("spark.sql.shuffle.partitions", "32")
    docs = make_docs_with_locators(session, 6000, "IF(id % 2 = 0, -1, id)")
    joined_df = join_on_locator(docs, count_by_locator(docs), "left_semi").withColumn(
        "at", F.spark_partition_id()
    )
    partition_counts = Counter(
        partition_id
        for doc_id, partition_id in values(joined_df, "doc_id", "at")
        if doc_id == -1
    )
    assert partition_counts.total() == 3000 and max(partition_counts.values()) < 1200


def test_bloom_filter_preserves_dedup_results_for_edge_case_rows(spark):
    docs = make_edge_case_documents(make_session(spark, 1))
    deduped_df = deduplicate_exact(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "kept") == [
        (n, "mine") for n in (None, -6, 1, 3, 4, 5, 5)
    ]
