"""Tuning parameters, each read from the Spark config key ``spark.marginpost.<name>``."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class TuningParameter:
    """An integer setting that controls how work is distributed without affecting results."""

    name: str
    default: int

    @property
    def setting(self) -> str:
        """The Spark config key for this parameter."""
        return f"spark.marginpost.{self.name}"

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum row count for broadcasting a lookup table, regardless of its compressed size.
BROADCAST_ROWS = TuningParameter("broadcastRows", 500_000)
# Average row count below which splitting a group into slices is not worth the overhead.
SLICE_ROWS = TuningParameter("sliceRows", 32_768)
# Number of hash buckets for new tables. Existing tables keep their original bucket count.
TABLE_BUCKETS = TuningParameter("tableBuckets", 16)
# Approximate maximum bytes of file content or sheet XML per batch sent to a Python worker.
BATCH_BYTES = TuningParameter("batchBytes", 1 << 20)

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to ``BATCH_BYTES`` for jobs that run inside this context.

    Spark's default batches hold thousands of rows, which is too many when each row is a whole
    file. A row that exceeds the limit is still delivered intact.
    """
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES)
    spark.conf.set(_ARROW_BATCH_BYTES, str(BATCH_BYTES.of(spark)))
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES, previous_limit)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
