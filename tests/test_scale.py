"""Test the scaling utilities for correctness and data skew handling."""

from __future__ import annotations

import time
from contextlib import closing
from itertools import accumulate, groupby
from pathlib import Path
from random import Random
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marginpost.scale.graphs import shortest_paths, connected_components
from marginpost.scale.joins import LookupTable, PrepartitionedTable
from marginpost.scale.parallel import repartition_if_few_files
from marginpost.scale.ranking import descending, nulls_last, number_rows, running_sums
from marginpost.scale.staging import create_scratch_folder, scratch_scope, stage
from marginpost.scale.tuning import BROADCAST_ROWS, SLICE_ROWS
from tests.builders import values


@pytest.fixture(scope="module")
def cluster(spark):
    """Return a session with 32 shuffle partitions and a broadcast limit of 99 rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(BROADCAST_ROWS.setting, "99")
    session.conf.set(SLICE_ROWS.setting, "100")
    return session


def make_skewed_df(session, hot_key):
    key = F.when(F.col("id") % 2 == 0, F.lit(hot_key).cast("long")).otherwise(
        F.col("id") % 999
    )
    return session.range(40_000).withColumn("key", key)


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize("by", [["team"], []])
def test_running_sums_match_python_reference(strained_spark, by):
    choice = Random(3).choice
    rows = [
        (
            choice(["hot", "hot", None, f"t{n}"]),
            choice([None, "", "a", "é"]),
            choice([-5, 0, 0, 9]),
            n,
        )
        for n in range(500)
    ]

    def group_key(row):
        return repr(row[0]) if by else ""

    expected = []
    sorted_rows = sorted(
        rows, key=lambda r: (group_key(r), r[1] is None, r[1] or "", -r[2], r[3])
    )
    for _, group_rows in groupby(sorted_rows, group_key):
        _, _, amounts, ids = zip(*group_rows)
        for row_no, (row_id, running_total) in enumerate(
            zip(ids, accumulate(amounts)), 1
        ):
            expected.append((row_id, row_no, running_total, sum(amounts)))

    result_df = running_sums(
        strained_spark.createDataFrame(
            rows, "team string, name string, amount long, id long"
        ),
        by,
        [nulls_last("name"), descending("amount"), "id"],
        {"row_no": F.lit(1), "so_far": F.col("amount")},
        with_totals=True,
    )
    assert values(result_df, "id", "row_no", "so_far", "total_so_far") == sorted(
        expected
    )


def test_number_rows_distributes_hot_key_with_constant_sort_column(cluster):
    skewed_df = make_skewed_df(cluster, 7).withColumn("amount", F.lit(0))
    assert (
        largest_task_share(
            number_rows(skewed_df, ["key"], [descending("amount"), "id"])
        )
        < 0.15
    )


def test_number_rows_plans_quickly_with_thousands_of_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    start = time.perf_counter()
    number_rows(make_skewed_df(session, 7), ["key"], ["id"]).explain()
    assert time.perf_counter() - start < 30


@pytest.mark.parametrize("hot_key", [7, -1, None], ids=["matched", "unmatched", "null"])
def test_large_lookup_join_distributes_hot_key(cluster, hot_key):
    lookup = LookupTable(
        cluster.range(999).selectExpr("id AS key", "id * 2 AS twice"), ["key"]
    )
    assert not lookup.is_small
    assert (
        largest_task_share(lookup.join(make_skewed_df(cluster, hot_key), "id", "left"))
        < 0.15
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    facts_df = strained_spark.range(600).selectExpr(
        "id", "nullif(least(id % 9, 5), 1) AS key"
    )
    lookup_rows = [(5, "a"), (5, "b"), (2, "c"), (None, "d"), (77, "e")]
    lookup_df = strained_spark.createDataFrame(lookup_rows, "key long, label string")
    unsalted_df = facts_df.join(lookup_df, "key", how)
    salted_df = LookupTable(lookup_df, ["key"]).join(facts_df, "id", how)
    assert values(salted_df, *salted_df.columns) == values(
        unsalted_df, *unsalted_df.columns
    )


def test_lookup_with_key_counts_distributes_hot_key_without_sampling(cluster):
    facts_df = make_skewed_df(cluster, 7)
    key_counts = LookupTable(
        facts_df.groupBy("key").count(), ["key"], counted_by="count"
    )
    assert largest_task_share(key_counts.join(facts_df, "id")) < 0.15
    unreadable_df = facts_df.withColumn(
        "key", F.raise_error("read too early").cast("long")
    )
    assert key_counts.join(unreadable_df, "id").columns == ["key", "id", "count"]


def test_prepartitioned_table_distributes_hot_key_without_reshuffling(cluster):
    skewed_df = make_skewed_df(cluster, 7)
    lookup_df = cluster.range(999).selectExpr("id AS key", "id * 2 AS twice")
    with closing(
        PrepartitionedTable(skewed_df, "key", spread_by="id")
    ) as prepartitioned:
        joined_df = prepartitioned.join(lookup_df)
        assert (
            joined_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("ENSURE_REQ")
            == 1
        )
        assert largest_task_share(joined_df) < 0.15
        assert values(joined_df, "id", "twice") == values(
            skewed_df.join(lookup_df, "key"), "id", "twice"
        )


def test_repartitions_only_inputs_with_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(cores, numPartitions=cores).write.parquet(
        str(tmp_path / "100% of cores")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "100% of cores"))
    assert repartition_if_few_files(multi_file_df, "id") is multi_file_df
    single_file_df = spark.read.parquet(str(next(tmp_path.glob("*/*.parquet"))))
    assert (
        repartition_if_few_files(single_file_df, "id").rdd.getNumPartitions() == cores
    )


def test_connected_components_on_random_chain_and_star_graphs(spark):
    chain = Random(5).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 230)),
        (400, 400),
    ]
    components = connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )
    expected = [(n, 0) for n in range(1, 100)] + [
        (n, 200) for n in (*range(201, 230), 300)
    ]
    assert values(components, "node", "root") == expected


def test_shortest_paths_on_directed_cycle(spark):
    num_nodes = 19
    edges = spark.range(num_nodes).selectExpr(
        "id AS source", f"(id + 1) % {num_nodes} AS target"
    )
    expected = [
        (a, b, (b - a) % num_nodes)
        for a in range(num_nodes)
        for b in range(num_nodes)
        if a != b
    ]
    assert values(shortest_paths(edges), "source", "target", "distance") == expected


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(stage(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        applicationId="other", master="yarn", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "stage")
