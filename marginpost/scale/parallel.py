"""Utilities for increasing parallelism and shipping helper modules to executors."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from urllib.parse import unquote

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from marginpost.folders import Folder

T = TypeVar("T")

_ROW_GROUP_BYTES = 128 << 20


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def repartition_if_few_files(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before expensive per-row work if the input files would leave cores idle.

    This applies to inputs with a few small files, which are often a single row group each. Larger
    inputs, and those of unknown size, are returned unchanged.
    """
    # The file list may be long, so leave it in the JVM and iterate over it only if it is short.
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (Folder(spark, unquote(uri)).size_in_bytes() for uri in files)
    if 0 < len(files) < num_cores and all(
        size <= _ROW_GROUP_BYTES for size in file_sizes
    ):
        return df.repartition(num_cores, *keys)
    return df


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
