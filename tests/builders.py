"""Helpers for building test inputs and comparing results. All names and addresses are synthetic."""

from __future__ import annotations

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from marginpost.queries.expected import load_expected_sql
from marginpost.settings import RunSettings
from marginpost.sources.tables import STREAM_SCHEMAS

SETTINGS = RunSettings(
    date(2025, 3, 9), "pricing@example.com", "https://dash.example.com/pricing"
)

_ARROW_TYPES = {
    "binary": pa.binary(),
    "date": pa.date32(),
    "int": pa.int32(),
    "long": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DDL_SCHEMAS = STREAM_SCHEMAS | {
    "csv_lines": "file_id long, line_no long, line_text string",
    "recipient_exclusions": "list_name string, entry_text string",
}
SCHEMAS = {
    table: pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, ddl.split(","))}
    )
    for table, ddl in _DDL_SCHEMAS.items()
}


def make_line(row_id: int, **overrides) -> dict:
    """Build a default Basement line for rep Kim and manager Pat, with optional field overrides."""
    return {
        "row_id": row_id,
        "category": "Basement",
        "bill_to": "c1",
        "item_no": str(row_id),
        "item_desc": "Tape",
        "gross_sales": "100",
        "opp_to_floor": "10",
        "opp_to_target": "20",
        "rep_name": "Ash, Kim A",
        "rep_email": "kim@example.com",
        "manager_name": "Oak, Pat",
        "manager_email": "pat@example.com",
        "rvp_name": "North, Lee",
    } | overrides


def manager_fields(name: str | None, mailbox: str) -> dict:
    return {"manager_name": name, "manager_email": f"{mailbox}@example.com"}


def rep_fields(name: str | None, mailbox: str) -> dict:
    return {"rep_name": name, "rep_email": f"{mailbox}@example.com"}


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on the run date."""
    return datetime(2025, 3, 9, tzinfo=UTC) + timedelta(minutes=minutes)


def make_change(
    change_id: int, minutes: float, op: str | None, row_id: int, **overrides
) -> dict:
    payload = {"row_id": row_id} if op == "delete" else make_line(row_id, **overrides)
    return {
        "change_id": change_id,
        "changed_at": timestamp_at(minutes),
        "op": op,
    } | payload


def make_event(
    log_id: int, minutes: float, kind: str, mailbox: str = "pat", **overrides
) -> dict:
    return {
        "log_id": log_id,
        "logged_at": timestamp_at(minutes),
        "report_month": date(2025, 3, 1),
        "recipient_type": "manager",
        "recipient_email": f"{mailbox}@example.com",
        "event_kind": kind,
    } | overrides


def make_df(
    spark: SparkSession, rows: list[dict], table: str = "pricing_lines"
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Missing fields are null."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def make_upload(file_id: int, content: bytes) -> dict:
    return {
        "file_id": file_id,
        "file_path": f"inbox/{file_id}.xlsx",
        "file_bytes": content,
    }


def make_uploads_df(spark: SparkSession, *contents: bytes) -> DataFrame:
    return make_df(
        spark, [make_upload(*file) for file in enumerate(contents, 1)], "workbook_files"
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_file(uri: str) -> bytes:
    assert uri.startswith("file:/")
    return Path(uri.removeprefix("file:")).read_bytes()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in collect_records(df.select(*columns))]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(query_name: str, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(load_expected_sql(query_name)).arrow())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, allowing a rounding tolerance for floats only."""

    def sort_key(row: dict) -> str:
        return str(
            [str(value) for value in row.values() if not isinstance(value, float)]
        )

    assert len(actual) == len(expected)
    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(row) == list(expected_row)
        for name, value in expected_row.items():
            if isinstance(value, float) and row[name] is not None:
                assert math.isclose(row[name], value, rel_tol=1e-9, abs_tol=1e-9), (
                    row,
                    expected_row,
                )
            else:
                assert row[name] == value, (name, row, expected_row)
