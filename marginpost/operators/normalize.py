"""Normalize the column names and data types of a raw extract."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import filterfalse

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from marginpost.functions.numbers import margin, money
from marginpost.functions.text import item_id
from marginpost.schema import (
    HEADER_TO_COLUMN,
    MEASURE_COLUMNS,
    MONEY_COLUMNS,
    SHEET_COLUMNS,
    SchemaError,
    column,
    holds_margin,
    holds_money,
    is_carried,
)


def normalize_lines(extract: DataFrame) -> DataFrame:
    """Normalize column names, item ids, money (whole dollars) and margins (three decimals).

    Extra columns pass through, cast to numbers if their headers identify them as measures. The
    operation is idempotent.

    Raises:
        SchemaError: If there is no money or margin column.
    """
    lines = cast_measures(normalize_headers(extract))
    if "item_no" not in lines.columns:
        return lines
    item_no = F.col("item_no")
    if isinstance(lines.schema["item_no"].dataType, (DoubleType, FloatType)):
        # Casting a large double directly to string would produce scientific notation.
        item_no = F.floor(item_no.try_cast("decimal(38,10)"))
    return lines.withColumn("item_no", item_id(item_no.cast("string")))


def normalize_headers(extract: DataFrame) -> DataFrame:
    """Rename source headers to canonical names, keeping the leftmost of any duplicates."""
    names = [HEADER_TO_COLUMN.get(header, header) for header in extract.columns]
    output_names = [
        name if names.index(name) == index else "_repeated"
        for index, name in enumerate(names)
    ]
    return extract.toDF(*output_names).drop("_repeated")


def cast_measures(lines: DataFrame) -> DataFrame:
    """Cast money and margin columns to non-null numbers, except pass-through columns."""
    measure_columns = [
        name for name in lines.columns if holds_money(name) or holds_margin(name)
    ]
    if not measure_columns:
        raise SchemaError("The input has no sales, opportunity or margin column")
    return _cast_numeric_columns(lines, filterfalse(is_carried, measure_columns))


def cast_money_columns(lines: DataFrame) -> DataFrame:
    """Cast the three money columns to whole dollars, leaving other columns unchanged."""
    return _cast_numeric_columns(
        lines, [name for name in MONEY_COLUMNS if name in lines.columns]
    )


def with_all_sheet_columns(lines: DataFrame) -> DataFrame:
    """Order the sheet columns of typed lines, adding missing ones as null (0 for measures)."""

    def default_value(name: str) -> Column:
        if name in MEASURE_COLUMNS:
            return F.lit(0).cast("long" if name in MONEY_COLUMNS else "double")
        return F.lit(None).cast("date" if name == "last_trans_date" else "string")

    input_columns = lines.columns
    sheet_columns = [
        name if name in input_columns else default_value(name).alias(name)
        for name in SHEET_COLUMNS
    ]
    return lines.select(
        *sheet_columns,
        *(column(name) for name in input_columns if name not in SHEET_COLUMNS),
    )


def with_item_id(df: DataFrame) -> DataFrame:
    """Add the canonical item id as ``item_id``."""
    return df.withColumn("item_id", item_id())


def filter_customer_item_rows(df: DataFrame) -> DataFrame:
    """Keep rows that have both a customer and an item, and add ``item_id``."""
    return with_item_id(df.filter(has_customer_and_item()))


def has_customer_and_item() -> Column:
    """Return whether a row has both a customer and an item."""
    return F.col("bill_to").isNotNull() & F.col("item_no").isNotNull()


def _cast_numeric_columns(lines: DataFrame, columns: Iterable[str]) -> DataFrame:
    return lines.withColumns(
        {name: _cast_numeric(name, lines.schema[name].dataType) for name in columns}
    )


def _cast_numeric(name: str, data_type: DataType) -> Column:
    if not holds_money(name):
        return margin(name)
    if isinstance(data_type, IntegralType):
        return F.coalesce(column(name).cast("long"), F.lit(0))
    return money(name)
