"""Read extracts exported as CSV, with one record per line.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. These
exports have varying schemas and malformed lines must be rejected, so they are parsed with regular
expressions instead. The input has the columns ``file_id``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.functions.headers import (
    canonical_name,
    is_margin_header,
    is_money_header,
)
from marginpost.functions.numbers import margin, money
from marginpost.operators.directory import MANAGER, Role
from marginpost.scale.joins import LookupTable
from marginpost.scale.parallel import repartition_if_few_files
from marginpost.scale.ranking import number_rows
from marginpost.scale.staging import with_column_evaluated_once, stage
from marginpost.sources import grid
from marginpost.sources.listing import build_file_catalog, file_path

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?>{_FIELD_PATTERN})(?:,(?>{_FIELD_PATTERN}))*+\z"


def read_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the CSV files under a path as numbered text lines.

    Large files are split across tasks. An empty file produces one empty line, so that it is
    rejected rather than silently skipped.
    """
    scan = spark.read.text(
        folder, pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
    )
    # The counter increases within a file block but is nondeterministic, so stage it before use.
    raw_lines = stage(
        scan.select(
            file_path().alias("file_path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("counter"),
            F.col("value").alias("line_text"),
        )
    )
    catalog = LookupTable(build_file_catalog(scan, folder), ["file_path"])
    lines = catalog.join(raw_lines, spread_by="counter")
    numbered_lines = number_rows(lines, ["file_id"], ["block", "counter"], "line_no")
    empty_files = catalog.rows.join(
        raw_lines.select("file_path").distinct(), "file_path", "left_anti"
    )
    return stage(
        numbered_lines.select("file_id", "line_no", "line_text", "file_path").union(
            empty_files.select("file_id", F.lit(1), F.lit(""), "file_path")
        )
    )


def read_csv_exports(
    text_lines: DataFrame,
    for_role: Role = MANAGER,
    extra_headers: Sequence[str] | None = (),
) -> grid.Intake:
    """Read the well-formed records of every file whose layout is valid for the role.

    A rejected file is reported once, using its first line. Malformed lines are reported
    individually. See ``grid.extra_columns`` for ``extra_headers``.
    """
    reason = F.when(F.isnull("headers"), "malformed_header").otherwise(
        grid.layout_error(for_role)
    )
    valid_headers = grid.with_column_positions(_parse_header_rows(text_lines)).filter(
        reason.isNull()
    )
    extra_columns = grid.extra_columns(valid_headers, extra_headers)
    header_rows = grid.with_column_positions(
        _parse_header_rows(text_lines), extra_columns
    )
    checked_headers = stage(header_rows.withColumn("reason", reason))
    records = _parse_records(
        text_lines, checked_headers.filter(F.isnull("reason")), F.col("positions")
    )
    lines = grid.extract_typed_lines(
        records.filter(F.isnull("reason")), ["file_id", "line_no"], extra_columns
    ).withColumn("last_trans_date", _parse_date(F.col("last_trans_date")))

    rejection_columns = [*text_lines.columns, "reason"]
    headerless_lines = text_lines.join(
        checked_headers.select("file_id"), "file_id", "left_anti"
    )
    rejected = (
        checked_headers.select(*rejection_columns)
        .unionByName(records.select(*rejection_columns))
        .filter(F.col("reason").isNotNull())
        .unionByName(headerless_lines.withColumn("reason", F.lit("no_header")))
    )
    return grid.Intake(lines, rejected, "line_no")


def classify_columns(text_lines: DataFrame) -> DataFrame:
    """Return each file's headers with their canonical column names and type coercion flags."""
    header, index = F.col("header"), F.col("index")
    name = F.col("names")[index]
    is_leftmost = F.array_position("names", name) == index + 1
    return (
        _parse_header_rows(text_lines)
        .filter(F.col("line_text") != "")
        .withColumn("names", F.transform("headers", canonical_name))
        .select("file_id", "names", F.posexplode("headers").alias("index", "header"))
        .select(
            "file_id",
            (index + 1).cast("long").alias("column_no"),
            "header",
            F.when(is_leftmost, name).alias("canonical_name"),
            is_money_header(header).alias("is_money"),
            is_margin_header(header).alias("is_margin"),
        )
    )


def extract_extra_cells(text_lines: DataFrame) -> DataFrame:
    """Unpivot undeclared columns to one row per cell, also parsing money and margins as numbers."""

    def header_metadata(header: Column, index: Column) -> Column:
        return F.struct(
            index.alias("index"),
            header.alias("header"),
            is_money_header(header).alias("is_money"),
            is_margin_header(header).alias("is_margin"),
        )

    extra_columns = F.filter(
        F.transform("headers", header_metadata),
        lambda entry: canonical_name(entry["header"]).isNull(),
    )
    cell = F.col("cells")[F.col("index")]
    number = F.when(F.col("is_money"), money("raw_text").cast("double")).when(
        F.col("is_margin"), margin("raw_text")
    )
    return (
        _parse_records(
            text_lines, _parse_header_rows(text_lines), extra_columns.alias("extras")
        )
        .filter(F.isnull("reason"))
        .select("file_id", "line_no", "cells", F.inline("extras"))
        .withColumn("raw_text", F.when(grid.is_present(cell), cell))
        .select(
            "file_id",
            "line_no",
            (F.col("index") + 1).cast("long").alias("column_no"),
            "header",
            "raw_text",
            number.alias("number_value"),
        )
    )


def _parse_header_rows(text_lines: DataFrame) -> DataFrame:
    """Parse each file's first line into ``headers`` (null if malformed), stripping any BOM."""
    return (
        text_lines.filter(F.col("line_no") == 1)
        .withColumn("line_text", F.regexp_replace("line_text", r"\A\x{FEFF}", ""))
        .withColumn("headers", _parse_fields("line_text"))
    )


def _parse_records(
    text_lines: DataFrame, header_rows: DataFrame, layout: Column
) -> DataFrame:
    """Parse non-empty data lines into ``cells``, adding the layout and any rejection ``reason``."""
    layouts = header_rows.filter(F.col("headers").isNotNull()).select(
        "file_id", F.size("headers").alias("n_fields"), layout
    )
    data_lines = text_lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
    data_lines = repartition_if_few_files(data_lines, "file_id", "line_no")
    reason = F.when(F.isnull("cells"), "malformed_line").when(
        F.size("cells") != F.col("n_fields"), "wrong_field_count"
    )
    joined = LookupTable(layouts, ["file_id"]).join(data_lines, spread_by="line_no")
    return with_column_evaluated_once(
        joined, "cells", _parse_fields("line_text")
    ).withColumn("reason", reason)


def _parse_fields(line_column: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.substring(field, 2, F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line_column), F.lit(f",({_FIELD_PATTERN})")
    )
    return F.when(
        F.col(line_column).rlike(_RECORD_PATTERN), F.transform(fields, unquote)
    )


def _parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd or MM/dd/yyyy date, or return null if it is invalid."""
    iso = F.regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), iso.try_cast("date"))
