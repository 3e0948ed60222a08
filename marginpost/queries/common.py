"""Default parameters and input readers shared by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marginpost.folders import Folder
from marginpost.operators.cleaning import clean_lines
from marginpost.operators.normalize import normalize_headers
from marginpost.scale.staging import create_scratch_folder
from marginpost.settings import RunSettings
from marginpost.sources.tables import read_table

# The sample company and these names and addresses are fictional.
SAMPLE_RUN = RunSettings(
    run_date=date(2025, 3, 9),
    sender="pricing@example.com",
    dashboard_url="https://dash.example.com/pricing",
)
SAMPLE_RVP = "varnoquell, ilsabet"
SAMPLE_TEST_ADDRESS = "review@example.com"


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current extract, normalizing only its column names."""
    return normalize_headers(read_table(spark, data_dir, "pricing_lines"))


def read_cleaned_lines(
    spark: SparkSession, data_dir: str, rvp: str | None = None
) -> DataFrame:
    """Read and clean the current extract. Measures remain strings."""
    return clean_lines(read_raw_lines(spark, data_dir), rvp)


def read_past_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extracts from previous months."""
    return read_table(spark, data_dir, "monthly_extracts")


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales transactions without deduplicating redelivered records."""
    return read_table(spark, data_dir, "invoice_lines")


def exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lists of managers excluded from receiving reports."""
    return read_table(spark, data_dir, "recipient_exclusions")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, or a new scratch folder if none is given."""
    return (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )
