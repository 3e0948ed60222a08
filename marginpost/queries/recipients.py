"""Recipient directory queries and data quality checks on the extract's recipient columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.analytics import people
from marginpost.operators.directory import (
    MANAGER,
    SALES_REP,
    Role,
    build_directory_slices,
    limit_to_slice,
    build_numbered_directory,
    parse_slice,
)
from marginpost.queries.common import exclusions, read_cleaned_lines, read_raw_lines


def manager_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per manager email, numbered in order of first appearance."""
    return _rename_for_role(
        MANAGER, build_numbered_directory(read_cleaned_lines(spark, data_dir), MANAGER)
    )


def rep_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per rep email, numbered in order of first appearance."""
    entries = _rename_for_role(
        SALES_REP,
        build_numbered_directory(read_cleaned_lines(spark, data_dir), SALES_REP),
    )
    return entries.select(
        "entry_no", "rep_email", "rep_name", "n_names", "first_row_id"
    )


def manager_directory_slice(
    spark: SparkSession,
    data_dir: str,
    waves: Sequence[str] = ("0:10", "10:", "-5:", "3:-3"),
) -> DataFrame:
    """Return the managers selected by each directory slice in ``waves``."""
    slices = {wave: parse_slice(wave) for wave in waves}
    return _rename_for_role(
        MANAGER,
        build_directory_slices(read_cleaned_lines(spark, data_dir), MANAGER, slices),
    )


def rep_directory_limit(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (25, 0, -25)
) -> DataFrame:
    """Return the reps that a pilot run would include for each limit."""
    slices = {limit: limit_to_slice(limit) for limit in limits}
    entries = build_directory_slices(
        read_cleaned_lines(spark, data_dir), SALES_REP, slices
    )
    return _rename_for_role(SALES_REP, entries).select(
        F.col("slice_label").cast("long").alias("pair_limit"),
        "pair_index",
        "rep_email",
        "rep_name",
    )


def recipients_without_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managers and reps whose reports would be empty, with the reason."""
    return people.find_recipients_without_data(read_raw_lines(spark, data_dir))


def manager_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that reach the wrong manager, or miss the right one, when matched by name."""
    return people.find_misrouted_lines(read_raw_lines(spark, data_dir))


def exclusion_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which exclusion list entries take effect, and why the others do not."""
    return people.audit_exclusions(
        read_raw_lines(spark, data_dir), exclusions(spark, data_dir)
    )


def report_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the Basement and Attic business reported to a manager, a rep, both or neither."""
    return people.report_coverage(
        read_raw_lines(spark, data_dir), exclusions(spark, data_dir)
    )


def hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people who have more than one supervisor in the extract."""
    return people.find_hierarchy_conflicts(read_raw_lines(spark, data_dir))


def recipient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster email addresses that are linked by shared names and may belong to one person."""
    return people.cluster_identities(read_raw_lines(spark, data_dir))


def reporting_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the reporting hierarchy, which determines report access."""
    return people.build_reporting_chains(read_raw_lines(spark, data_dir))


def _rename_for_role(role: Role, entries: DataFrame) -> DataFrame:
    return entries.withColumnsRenamed(
        {"recipient_email": role.email, "recipient_name": role.name}
    )
