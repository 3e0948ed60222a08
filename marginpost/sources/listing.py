"""List the files in a folder and assign them stable IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.functions.numbers import to_decimal
from marginpost.scale.ranking import number_rows

_MAX_ROWS_PER_FILE = 10**12


def build_file_catalog(scan: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_id`` and ``file_path`` of each input file, numbered in path order.

    Raises:
        FileNotFoundError: If the scan has no files.
    """
    files = list_input_files(scan)
    if files.isEmpty():
        raise FileNotFoundError(f"No input files in {folder}")
    return number_rows(files, [], ["file_path"], "file_id").select(
        "file_id", "file_path"
    )


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file, including the empty files that the scan skips.

    Reuses the file listing from Spark's query planning without copying it out of the JVM.
    """
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).select(
        file_path("value").alias("file_path")
    )


def global_row_id(row_number_column: str) -> Column:
    """Build a ``row_id`` ordered by ``file_id`` and then by row number within the file."""
    return to_decimal("file_id") * _MAX_ROWS_PER_FILE + F.col(row_number_column)


def file_path(uri_column: str = "_metadata.file_path") -> Column:
    """Normalize and URL-decode a file URI, as Spark emits both 'file:/a' and 'file:///a'."""
    normalized = F.regexp_replace(uri_column, r"\A(\w+):///", "$1:/")
    return F.url_decode(F.replace(normalized, F.lit("+"), F.lit("%2B")))
