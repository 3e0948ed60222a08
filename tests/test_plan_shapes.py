"""Test physical plan properties that affect performance on large inputs."""

from __future__ import annotations

import re

import pytest

from marginpost.analytics.opportunity import build_opportunity_cube
from marginpost.queries.catalog import QUERIES
from marginpost.queries.common import read_raw_lines
from marginpost.sinks.tables import Table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "name",
    [
        "manager_detail",
        "manager_directory",
        "manager_messages",
        "opportunity_pareto",
        "rep_item_totals",
        "invoices_below_floor",
        "coerce_extra_columns",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition_shuffle(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search(
        "EvalPython|MapInArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_rep_metrics_prunes_columns_and_pushes_down_filters(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["rep_metrics"](spark, sample_dir))
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "category",
        "gross_sales",
        "opp_to_floor",
        "rep_email",
        "manager_email",
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\(manager_email\).*Others", plan)
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize("name", ["top_customers_per_rep", "audit_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


def test_lookups_use_predicate_pushdown_and_partition_pruning(
    spark, sample_dir, plan_of, output
):
    plan = plan_of(QUERIES["single_recipient_lookup"](spark, sample_dir))
    assert "EqualTo(manager_name," in plan and "EqualTo(rep_email," in plan
    table = Table(output, bucket_by="id")
    table.replace(spark.range(9))
    assert re.search(
        r"PartitionFilters: .*key_bucket#\w+ = \d", plan_of(table.lookup(3))
    )


def test_opportunity_cube_never_partitions_by_customer_alone(
    spark, sample_dir, plan_of
):
    plan = plan_of(build_opportunity_cube(read_raw_lines(spark, sample_dir)))
    assert "hashpartitioning(bill_to" in plan
    assert not re.search(r"hashpartitioning\(bill_to#\d+, \d+\)", plan)
