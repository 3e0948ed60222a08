"""Partitioned Parquet tables with idempotent writes."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marginpost.folders import Folder
from marginpost.scale.parallel import run_concurrently
from marginpost.scale.tuning import TABLE_BUCKETS
from marginpost.schema import column

_LAYOUT_FILE = "_layout.json"
_PENDING_MARKER = "_pending"
_BUCKET_COLUMN = "key_bucket"
# Characters that are percent-encoded (%HH) in partition folder names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1F\x7F"#%'*/:=?\\{\[\]^]""")


@dataclass(frozen=True)
class Table:
    """A plain Parquet table, compatible with any Parquet reader. Supports one writer at a time.

    Attributes:
        folder: The table location. Existing folders not created by this class are never written to.
        partition_by: Low-cardinality partition columns, such as month.
        bucket_by: A high-cardinality column, such as email, to hash into bucket partitions.
        sort_by: Sort order within each file, which lets readers skip row groups.
        rebalance: Whether to shuffle rows by partition before writing, for fewer and larger files.
            Can be disabled when the input has just been shuffled.
        documents: A column containing whole files. Parquet dictionary encoding and statistics are
            disabled for it, as each would keep several copies of the largest file in memory.
    """

    folder: Folder
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()
    rebalance: bool = True
    documents: str | None = None

    def exists(self) -> bool:
        """Return whether at least one write to the table has completed."""
        return bool(self._layout())

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._scan(F.lit(True))

    def lookup(self, value: object) -> DataFrame:
        """Read rows where ``bucket_by`` equals ``value``, scanning only the matching bucket."""
        key = F.lit(value).cast(self._schema()[self.bucket_by].dataType)
        return self._scan(
            (F.col(_BUCKET_COLUMN) == self._bucket(key))
            & (F.col(self.bucket_by) == key)
        )

    def write(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return the stored rows."""
        self.replace(rows)
        return self.read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._save(self._bucketed(rows), "static")

    def replace_partitions(
        self, rows: DataFrame, covering: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate any others listed in ``covering``.

        ``covering`` should list each partition only once.
        """
        self._finish_pending()
        self._publish(self._bucketed(rows), covering)

    def read_for_update(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching ``keys_df``, scanning only the relevant partitions."""
        self._finish_pending()
        return self._scan(self._may_hold(keys_df)).join(
            keys_df, keys_df.columns, "left_semi"
        )

    def upsert(self, rows: DataFrame, keys_df: DataFrame) -> None:
        """Delete existing rows matching ``keys_df`` and insert ``rows``.

        ``keys_df`` must include the partition and bucket columns; only its partitions are
        rewritten. Their new content is fully staged first, so if the overwrite is interrupted, the
        next writer completes it without data loss. Both DataFrames are evaluated more than once.
        For frequent small updates, use a ``VersionedTable``.
        """
        if not self.exists():
            self.replace_partitions(rows)
            return
        self._finish_pending()
        unchanged_df = self._scan(self._may_hold(keys_df)).join(
            keys_df, keys_df.columns, "left_anti"
        )
        partitions_df = (
            self._bucketed(keys_df).select(*self._partition_columns()).distinct()
        )
        staging = self.folder.temporary("_change")
        self._bucketed(rows.unionByName(unchanged_df)).write.parquet(
            (staging / "rows").path
        )
        partitions_df.write.parquet((staging / "partitions").path)
        self.folder.write_note(_PENDING_MARKER, staging.name)
        self._finish_pending()
        staging.remove()

    def _finish_pending(self) -> None:
        staging_name = self.folder.read_note(_PENDING_MARKER)
        if not staging_name:
            return
        staging = self.folder / staging_name
        read = self.folder.spark.read.parquet
        self._publish(
            read((staging / "rows").path), read((staging / "partitions").path)
        )
        self.folder.write_note(_PENDING_MARKER, "")

    def _publish(self, rows: DataFrame, covering: DataFrame | None) -> None:
        """Overwrite the partitions in ``rows`` and truncate the remaining ones in ``covering``.

        Dynamic overwrite skips partitions with no new rows, so those are replaced by an empty file.
        """
        old_files = (
            self._a_file_of_each(covering)
            if covering is not None and self.exists()
            else []
        )
        self._save(rows, "dynamic")
        empty_df = rows.drop(*self._partition_columns()).limit(0)
        stale_paths = [file.parent.path for file in old_files if file.exists()]
        writes = [
            partial(empty_df.write.parquet, path, mode="overwrite")
            for path in stale_paths
        ]
        run_concurrently(self.folder.spark, writes)

    def _a_file_of_each(self, partitions_df: DataFrame) -> list[Folder]:
        """Return one data file per non-empty listed partition, without listing other partitions."""
        names = self._partition_columns()
        values_df = partitions_df.select(
            *(F.col(name).cast("string") for name in names)
        ).dropna()
        folders = (
            self.folder / _partition_path(row.asDict()) for row in values_df.collect()
        )
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return []
        files_df = (
            self._stored(*paths)
            .groupBy(*names)
            .agg(F.min("_metadata.file_path").alias("uri"))
        )
        return [
            Folder(self.folder.spark, unquote(row.uri)) for row in files_df.collect()
        ]

    def _save(self, rows: DataFrame, overwrite_mode: str) -> None:
        self._claim_folder()
        layout = {
            "schema": rows.drop(_BUCKET_COLUMN).schema.jsonValue(),
            "buckets": self._bucket_count(),
        }
        partition_cols = self._partition_columns()
        if partition_cols and self.rebalance:
            # Unlike a repartition, a rebalance splits a large partition across multiple tasks.
            rows = rows.hint("rebalance", *partition_cols)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *self.sort_by)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        if self.documents:
            for option in (
                "parquet.enable.dictionary",
                "parquet.column.statistics.enabled",
            ):
                writer = writer.option(f"{option}#{self.documents}", False)
        writer.partitionBy(*partition_cols).parquet(self.folder.path)
        if not self.exists():
            self.folder.write_note(_LAYOUT_FILE, json.dumps(layout))

    def _claim_folder(self) -> None:
        """Write an ownership marker to the parent folder, where it survives interrupted writes."""
        parent = self.folder.parent
        marker_name = f"_{self.folder.name}.claim"
        if parent.read_note(marker_name):
            return
        if self.folder.exists():
            raise FileExistsError(
                f"{self.folder.path} exists and is not one of these jobs' tables"
            )
        parent.write_note(marker_name, "marginpost")

    def _scan(self, condition: Column) -> DataFrame:
        return (
            self._stored()
            .filter(condition)
            .select(*map(column, self._schema().fieldNames()))
        )

    def _stored(self, *partition_paths: str) -> DataFrame:
        reader = self.folder.spark.read.schema(
            self._schema().add(_BUCKET_COLUMN, "long")
        )
        if partition_paths:
            return reader.option("basePath", self.folder.path).parquet(*partition_paths)
        return reader.parquet(self.folder.path)

    def _may_hold(self, keys_df: DataFrame) -> Column:
        """Build a partition pruning filter. Its IN lists are bounded by the partition count."""
        keys_df = self._bucketed(keys_df)
        names = [name for name in self._partition_columns() if name in keys_df.columns]
        value_sets = keys_df.agg(*map(F.collect_set, names)).first()
        return reduce(
            and_, (F.col(name).isin(values) for name, values in zip(names, value_sets))
        )

    def _partition_columns(self) -> tuple[str, ...]:
        return (
            (*self.partition_by, _BUCKET_COLUMN)
            if self.bucket_by
            else self.partition_by
        )

    def _bucketed(self, rows: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return rows
        return rows.withColumn(_BUCKET_COLUMN, self._bucket(F.col(self.bucket_by)))

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._bucket_count()))

    def _bucket_count(self) -> int:
        return self._layout().get("buckets") or TABLE_BUCKETS.of(self.folder.spark)

    def _schema(self) -> StructType:
        layout = self._layout()
        if not layout:
            raise FileNotFoundError(f"No finished table at {self.folder.path}")
        return StructType.fromJson(layout["schema"])

    def _layout(self) -> dict:
        return json.loads(self.folder.read_note(_LAYOUT_FILE) or "{}")


def _partition_path(partition_spec: dict[str, str]) -> str:
    escape = partial(
        _PARTITION_ESCAPE_PATTERN.sub, lambda match: f"%{ord(match[0]):02X}"
    )
    return "/".join(
        f"{escape(name)}={escape(value)}" for name, value in partition_spec.items()
    )
