"""Queries that ingest, clean and normalize extracts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.operators import cleaning, normalize
from marginpost.plans.intake import record_rejected, store_intake
from marginpost.queries.common import (
    SAMPLE_RVP,
    read_cleaned_lines,
    resolve_output_folder,
    read_raw_lines,
)
from marginpost.scale.parallel import repartition_if_few_files
from marginpost.sinks.tables import Table
from marginpost.sources import csv_exports, workbooks
from marginpost.sources.extracts import read_extract
from marginpost.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def scan_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the lines of all readable uploaded workbooks into one typed table."""
    ingest_result = workbooks.read_workbooks(
        read_table(spark, data_dir, "workbook_files")
    )
    return store_intake(ingest_result, resolve_output_folder(spark, output_dir))


def validate_workbooks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each uploaded workbook and record the invalid ones as rejected."""
    output = resolve_output_folder(spark, output_dir)
    validation_results = workbooks.validate_workbooks(
        read_table(spark, data_dir, "workbook_files")
    )
    stored = Table(output / "validation").write(validation_results)
    rejected = stored.filter(F.col("status") != "ok").withColumnRenamed(
        "status", "reason"
    )
    record_rejected(rejected.select("file_id", "file_path", "reason", "error"), output)
    return stored.drop("error")


def scan_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the well-formed lines of all valid CSV exports into one typed table."""
    ingest_result = csv_exports.read_csv_exports(
        read_table(spark, data_dir, "csv_lines")
    )
    return store_intake(ingest_result, resolve_output_folder(spark, output_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each header in the CSV exports and map it to its sheet column."""
    return csv_exports.classify_columns(read_table(spark, data_dir, "csv_lines"))


def coerce_extra_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract values from undeclared CSV columns, coerced to money or margins where applicable."""
    return csv_exports.extract_extra_cells(read_table(spark, data_dir, "csv_lines"))


def clean_lines(
    spark: SparkSession, data_dir: str, rvp: str | None = SAMPLE_RVP
) -> DataFrame:
    """Return the lines that pass the three cleaning rules, with their values unchanged."""
    return cleaning.clean_lines(read_raw_lines(spark, data_dir), rvp)


def normalize_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalize the full extract and write it as a typed table."""
    extract = read_extract(spark, table_path(data_dir, "pricing_lines"))
    typed_lines = normalize.normalize_lines(repartition_if_few_files(extract, "row_id"))
    return Table(resolve_output_folder(spark, output_dir) / "typed_lines").write(
        typed_lines
    )


def drop_missing_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines missing a rep or manager address and log the number dropped."""
    lines = read_raw_lines(spark, data_dir)
    dropped_count = cleaning.count_missing_contacts(lines)
    level = logging.WARNING if dropped_count else logging.INFO
    logger.log(
        level, "%d lines lack a rep or manager address and are left out", dropped_count
    )
    return cleaning.drop_missing_contacts(lines)


def preview_rows(spark: SparkSession, data_dir: str, n_rows: int = 5) -> DataFrame:
    """Return the first ``n_rows`` cleaned lines in sheet order, with typed measures."""
    lines = read_cleaned_lines(spark, data_dir)
    first_rows = lines.orderBy("row_id").limit(n_rows)
    line_struct = F.struct("row_id", *lines.drop("row_id").columns)
    numbered = (
        first_rows.agg(F.sort_array(F.collect_list(line_struct)).alias("lines"))
        .select(F.posexplode("lines").alias("index", "line"))
        .select((F.col("index") + 1).cast("long").alias("row_no"), "line.*")
    )
    return normalize.cast_measures(numbered)
