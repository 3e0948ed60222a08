"""Read input tables stored as ``<name>.parquet`` files or folders in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marginpost.schema import SHEET_COLUMNS

_RAW_SHEET_SCHEMA = ", ".join(
    f"{name} {'date' if name == 'last_trans_date' else 'string'}"
    for name in SHEET_COLUMNS
)

# By default, a file stream skips files more than a week older than the newest one it has seen.
MAX_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

# Schemas of the tables that can be read as streams.
STREAM_SCHEMAS = {
    "pricing_lines": f"row_id long, {_RAW_SHEET_SCHEMA}",
    "monthly_extracts": f"extract_row_id long, report_month date, {_RAW_SHEET_SCHEMA}",
    "line_updates": f"change_id long, changed_at timestamp, op string, row_id long, {_RAW_SHEET_SCHEMA}",
    "invoice_lines": (
        "invoice_line_id long, invoice_no long, invoiced_at timestamp, posted_at timestamp, "
        "bill_to string, item_no string, quantity int, amount_cents long, cost_cents long"
    ),
    "workbook_files": "file_id long, file_path string, modified_at timestamp, file_bytes binary",
    "send_log": (
        "log_id long, logged_at timestamp, report_month date, recipient_type string, "
        "recipient_email string, event_kind string, error_text string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream, using its declared schema."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).options(
        **MAX_FILE_AGE_OPTIONS
    )
    # A file stream accepts a single file only as a glob; the brace pattern also matches a folder.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
