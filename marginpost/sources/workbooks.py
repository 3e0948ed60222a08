"""Read and validate extracts uploaded as XLSX workbooks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.functions.headers import (
    canonical_name,
    is_margin_header,
    is_money_header,
)
from marginpost.functions.numbers import parse_plain_number
from marginpost.operators.directory import MANAGER, SALES_REP, Role
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage
from marginpost.scale.tuning import small_batches
from marginpost.schema import SHEET_COLUMNS
from marginpost.sources import grid
from marginpost.sources.listing import build_file_catalog, file_path, list_input_files
from marginpost.sources.tables import MAX_FILE_AGE_OPTIONS
from marginpost.sources.xlsx_cells import sheet_rows

# Excel serial dates (days since 1899-12-30) for 1970-01-01, 0001-01-01 and 9999-12-31.
_UNIX_EPOCH_SERIAL = 25_569
_FIRST_SERIAL = -693_593
_LAST_SERIAL = 2_958_465
_UPLOAD_FOLDER = "upload_folder"
_XLSX_READ_OPTIONS = {
    "format": "binaryFile",
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": True,
}


def read_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read XLSX files as rows of ``file_id``, ``file_path`` and ``file_bytes``."""
    scan = spark.read.load(folder, **_XLSX_READ_OPTIONS)
    catalog = LookupTable(build_file_catalog(scan, folder), ["file_path"])
    files = scan.select(
        file_path().alias("file_path"), F.col("content").alias("file_bytes")
    )
    empty_files = catalog.rows.join(files.select("file_path"), "file_path", "left_anti")
    return catalog.join(files, "file_path").unionByName(
        empty_files.withColumn("file_bytes", F.lit(b""))
    )


def stream_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ``read_workbook_files``. Uploads must be moved into the folder once complete."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    return spark.readStream.load(
        folder, schema=schema, **_XLSX_READ_OPTIONS, **MAX_FILE_AGE_OPTIONS
    ).select(
        F.xxhash64("path").alias("file_id"),
        F.col("path").alias("file_path", metadata={_UPLOAD_FOLDER: folder}),
        F.col("content").alias("file_bytes"),
    )


def find_empty_uploads(stream: DataFrame) -> DataFrame | None:
    """Find zero-byte files in a ``stream_workbook_files`` folder, which Spark's scans skip.

    Returns None for any other workbook stream, since those already include empty files as rows.
    """
    folder = stream.schema["file_path"].metadata.get(_UPLOAD_FOLDER)
    if folder is None:
        return None
    scan = stream.sparkSession.read.load(folder, **_XLSX_READ_OPTIONS)
    empty_files = list_input_files(scan).subtract(scan.select(file_path()))
    return empty_files.withColumns(
        {"file_id": F.xxhash64("file_path"), "file_bytes": F.lit(b"")}
    )


def read_workbooks(
    files: DataFrame,
    for_role: Role | None = None,
    extra_headers: Sequence[str] | None = (),
    needs_measure: bool = False,
) -> grid.Intake:
    """Read the first sheet of every workbook, unzipping each file only once.

    Args:
        files: Rows of ``file_id``, ``file_path`` and ``file_bytes``.
        for_role: In addition to unreadable files, reject those with an invalid layout for this role.
        extra_headers: Undeclared columns to return after the sheet columns, or None for all.
        needs_measure: Reject files with no money or margin column, even if no role is given.
    """
    with small_batches(files.sparkSession):
        rows = stage(_read_non_empty_rows(files))
    reason = F.when(F.col("error").isNotNull(), "unreadable")
    if for_role is not None or needs_measure:
        reason = reason.otherwise(grid.layout_error(for_role))
    header_rows = rows.filter(F.col("sheet_row") == 1).withColumnRenamed(
        "cells", "headers"
    )
    valid_headers = grid.with_column_positions(header_rows).filter(reason.isNull())
    extra_columns = grid.extra_columns(valid_headers, extra_headers)
    checked_headers = grid.with_column_positions(header_rows, extra_columns).withColumn(
        "reason", reason
    )
    layouts = LookupTable(
        checked_headers.select("file_id", "file_path", "reason", "error", "positions"),
        ["file_id"],
    )
    data_rows = rows.filter(F.col("sheet_row") > 1).drop("file_path", "error")
    accepted = (
        layouts.join(data_rows, spread_by="sheet_row")
        .filter(F.isnull("reason"))
        .withColumn(
            "has_serial", F.get("is_number", grid.position_of("last_trans_date"))
        )
    )
    lines = (
        grid.extract_typed_lines(
            accepted, ["file_id", "sheet_row", "has_serial"], extra_columns
        )
        .withColumn(
            "last_trans_date",
            F.when(F.col("has_serial"), excel_serial_to_date("last_trans_date")),
        )
        .drop("has_serial")
    )
    rejected = layouts.rows.filter(F.col("reason").isNotNull()).drop("positions")
    return grid.Intake(lines, rejected, "sheet_row")


def validate_workbooks(files: DataFrame) -> DataFrame:
    """Return each file's ``status``, data row count, missing columns and extra column count."""
    is_header = F.col("sheet_row") == 1
    header = F.struct(
        "file_path", "error", F.filter("cells", grid.is_present).alias("headers")
    )
    file_stats = (
        _read_non_empty_rows(files)
        .groupBy("file_id")
        .agg(
            F.max(F.when(is_header, header)).alias("file"),
            F.count_if(~is_header).alias("rows"),
        )
        .select("file_id", "rows", "file.*")
    )
    with small_batches(files.sparkSession):
        layouts = grid.with_column_positions(stage(file_stats))
    is_readable = F.isnull("error")
    has_measure = F.exists(
        "headers", lambda text: is_money_header(text) | is_margin_header(text)
    )
    status = (
        F.when(~is_readable, "unreadable")
        .when(~has_measure, "no_measures")
        .when(grid.is_missing_role_columns(MANAGER), "no_manager_columns")
        .when(grid.is_missing_role_columns(SALES_REP), "no_rep_columns")
        .when(F.col("rows") == 0, "empty")
        .otherwise("ok")
    )
    missing_columns = F.filter(
        F.lit(list(SHEET_COLUMNS)), lambda _, i: F.col("positions")[i] < 0
    )
    extra_columns = F.filter("headers", lambda text: canonical_name(text).isNull())
    return layouts.select(
        "file_id",
        "file_path",
        status.alias("status"),
        F.when(is_readable, F.col("rows")).alias("data_rows"),
        F.when(is_readable, F.array_join(missing_columns, ",")).alias("absent_columns"),
        F.when(is_readable, F.size(extra_columns).cast("long")).alias("extra_columns"),
        "error",
    )


def excel_serial_to_date(cell: Column | str) -> Column:
    """Convert an Excel serial number to a date, or null if it is out of range."""
    serial = F.floor(parse_plain_number(cell))
    date = F.date_from_unix_date((serial - _UNIX_EPOCH_SERIAL).cast("int"))
    return F.when(serial.between(_FIRST_SERIAL, _LAST_SERIAL), date)


def _read_non_empty_rows(files: DataFrame) -> DataFrame:
    return sheet_rows(files).filter(
        (F.col("sheet_row") == 1) | F.exists("cells", grid.is_present)
    )
