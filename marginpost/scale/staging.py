"""Staging of intermediate tables in the cluster's shared checkpoint folder.

A staged table is computed once regardless of how often it is read, survives executor loss, supports
column pruning, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.folders import Folder

_application_roots: dict[tuple[str, str], str] = {}
_scope_root: ContextVar[str | None] = ContextVar("scope_root", default=None)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a new shared folder, removed with the enclosing ``scratch_scope`` or at exit."""
    return (
        Folder(spark, _scope_root.get() or _get_application_root(spark))
        / f"{label}-{uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the block on exit, so it does not accumulate in long jobs."""
    folder = Folder(spark, _get_application_root(spark)).temporary("scope")
    token = _scope_root.set(folder.path)
    try:
        yield
    finally:
        _scope_root.reset(token)
        folder.remove()


def stage(
    rows: DataFrame, folder: Folder | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize the rows to Parquet and return a DataFrame that reads them back."""
    folder = folder or create_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def stage_measured(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage the rows and return them with a dict of named aggregates over all rows."""
    staged = stage(rows)
    aggregate_columns = [
        aggregate.alias(name) for name, aggregate in aggregates.items()
    ]
    return staged, staged.agg(*aggregate_columns).first().asDict()


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, without staging it.

    The optimizer would otherwise inline the expression into every filter that references the
    column. Wrapping the value in a generator acts as an optimization barrier.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))


def _get_application_root(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_roots:
        root = Folder(spark, checkpoint_dir).temporary("marginpost")
        root.remove_on_exit()
        _application_roots[cache_key] = root.path
    return _application_roots[cache_key]


def _get_checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marginpost-"))
    return sc.getCheckpointDir()
