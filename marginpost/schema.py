"""The columns of a pricing extract and the rules that their headers follow."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 27 sheet columns in sheet order: canonical name and the header that extracts carry.
SOURCE_HEADERS = {
    "category": "Category",
    "customer_name": "Customer Name",
    "bill_to": "Bill_to #",
    "item_no": "Item #",
    "item_desc": "Item Desc",
    "channel": "Channel",
    "gross_sales": "$ Gross Sales (TTM)",
    "comm_margin": "Comm. Margin (TTM)",
    "last_comm_margin": "Last Comm. Margin",
    "last_trans_date": "Last Trans. Date",
    "floor_margin": "Floor Margin",
    "target_margin": "Target Margin",
    "start_margin": "Start Margin",
    "opp_to_floor": "$ Opp to Floor",
    "opp_to_target": "$ Opp to Target",
    "item_visibility": "Item Visibility",
    "vendor_name": "Vendor Name",
    "cat1": "Cat1",
    "customer_margin": "Customer Margin",
    "rep_name": "Sales Rep Name",
    "rep_email": "Sales Rep Email",
    "manager_name": "Manager Name",
    "manager_email": "Manager Email",
    "rvp_name": "RVP Name",
    "rvp_email": "RVP Email",
    "vp_name": "VP Name",
    "vp_email": "VP Email",
}
SHEET_COLUMNS = tuple(SOURCE_HEADERS)

# Money headers arrive with or without their dollar sign.
HEADER_TO_COLUMN = {
    spelling: name
    for name, header in SOURCE_HEADERS.items()
    for spelling in (header, header.removeprefix("$ "))
}

OPPORTUNITY_COLUMNS = ("opp_to_floor", "opp_to_target")
MONEY_COLUMNS = ("gross_sales", *OPPORTUNITY_COLUMNS)
MARGIN_COLUMNS = tuple(name for name in SHEET_COLUMNS if name.endswith("_margin"))
MEASURE_COLUMNS = (*MONEY_COLUMNS, *MARGIN_COLUMNS)
PEOPLE_COLUMNS = SHEET_COLUMNS[SHEET_COLUMNS.index("rep_name") :]

# Category labels: priced below similar customers, priced above them, and neither.
BASEMENT = "Basement"
ATTIC = "Attic"
OTHERS = "Others"
REPORTED_CATEGORIES = (BASEMENT, ATTIC)

# Visibility labels of items whose price a customer notices.
VISIBLE_LEVELS = ("Medium", "High")

# An XLSX sheet has 1,048,576 rows, of which the header takes one.
MAX_SHEET_ROWS = 1_048_575
MAX_SHEET_COLUMNS = 16_384


class SchemaError(ValueError):
    """An input lacks columns that a job needs."""


def require_columns(rows: DataFrame, *names: str) -> None:
    """Raise SchemaError, before any job runs, unless all the columns are present."""
    absent = [name for name in names if name not in rows.columns]
    if absent:
        raise SchemaError(
            f"The input has no column for: {', '.join(map(header_of, absent))}"
        )


def column(name: Column | str) -> Column:
    """An expression as it is, or the column of a name, which may hold dots as headers do."""
    return F.col("`" + name.replace("`", "``") + "`") if isinstance(name, str) else name


def passthrough_column_name(number: int, header: str) -> str:
    """A name for an upload's extra column that clashes with no other, whatever its header."""
    return f"extra_{number}:{header}"


def is_carried(name: str) -> bool:
    """Whether a column is a ``carried_column``. Those are typed as they are read."""
    return bool(re.match(r"extra_\d+:", name))


def header_of(name: str) -> str:
    """The header shown for a column. Extra columns have their header in their name."""
    return (
        name.partition(":")[2] if is_carried(name) else SOURCE_HEADERS.get(name, name)
    )


def holds_margin(name: str) -> bool:
    """Whether a column's header marks it as a margin."""
    return "margin" in header_of(name).lower()


def holds_money(name: str) -> bool:
    """Whether a column's header marks it as an opportunity or as sales."""
    header = header_of(name).lower()
    return "opp" in header or (
        "sales" in header and "rep" not in header and not holds_margin(name)
    )
