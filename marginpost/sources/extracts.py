"""Read extracts from a splittable file format or a catalog table. Use this for large inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.scale.joins import LookupTable
from marginpost.schema import SchemaError, column, require_columns
from marginpost.sources.listing import build_file_catalog, file_path, global_row_id


def read_extract(
    spark: SparkSession,
    source: str,
    file_format: str = "parquet",
    order_column: str | None = None,
) -> DataFrame:
    """Read an extract with a ``row_id``, which is used to resolve names and break ties.

    Args:
        spark: The Spark session.
        source: A path or table name.
        file_format: A self-describing Spark file format, or 'table'.
        order_column: A column of unique integers to use as ``row_id``. If omitted and the input
            has no ``row_id``, Parquet rows are ordered by file path and then by row index.
    """
    df = (
        spark.table(source)
        if file_format == "table"
        else spark.read.load(source, file_format)
    )
    if order_column is not None:
        require_columns(df, order_column)
        other_columns = (
            column(name) for name in df.columns if name not in (order_column, "row_id")
        )
        return df.select(column(order_column).alias("row_id"), *other_columns)
    if "row_id" in df.columns:
        return df
    if file_format != "parquet":
        raise SchemaError(
            "The input has no row_id; name the column that gives its order"
        )
    indexed_df = df.withColumns(
        {"file_path": file_path(), "row_id": F.col("_metadata.row_index")}
    )
    return (
        LookupTable(build_file_catalog(df, source), ["file_path"])
        .join(indexed_df, spread_by="row_id")
        .withColumn("row_id", global_row_id("row_id"))
        .drop("file_path", "file_id")
    )
