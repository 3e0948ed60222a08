"""Skew-resistant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.scale.staging import create_scratch_folder, stage
from marginpost.scale.tuning import (
    BROADCAST_ROWS,
    SLICE_ROWS,
    get_broadcast_threshold,
    get_shuffle_partitions,
)

# Number of rows sampled per slice to estimate each key's row count.
_SAMPLES_PER_SLICE = 32


class LookupTable:
    """A lookup table that is staged and sized once, then joined to any number of large tables.

    A small table is broadcast. Otherwise a shuffle join is used, and hot keys on the large side are
    salted to distribute them across tasks. Null keys never match.

    A ``narrow`` table has only a few fixed-width columns, so its row count bounds its size.
    ``counted_by`` names a column holding each key's row count on the large side, which avoids an
    extra scan of that side to find the hot keys.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        narrow: bool = False,
        counted_by: str | None = None,
    ) -> None:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, "lookup")
        self.keys = list(keys)
        self._counted_by = counted_by
        self.rows = stage(rows, folder)
        within_size_limit = (
            0 if narrow else folder.size_in_bytes()
        ) <= get_broadcast_threshold(spark)
        self.is_small = within_size_limit and self.rows.count() <= BROADCAST_ROWS.of(
            spark
        )

    def join(self, facts: DataFrame, spread_by: str, how: str = "inner") -> DataFrame:
        """Join ``facts`` (the left side) to the lookup table.

        Args:
            facts: The large side of the join.
            spread_by: A column of ``facts`` that varies within a join key. Its hash is the salt, so
                a retried task sends each row to the same partition.
            how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        """
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        hot_keys = F.broadcast(self._hot_keys(facts))
        num_salt_buckets = F.coalesce("_ways", F.lit(1))
        salted_facts = facts.join(hot_keys, self.keys, "left").withColumn(
            "_salt",
            F.when(self._has_null_key(), F.xxhash64(spread_by)).otherwise(
                F.pmod(F.xxhash64(spread_by), num_salt_buckets)
            ),
        )
        replicated_lookup = self.rows.join(hot_keys, self.keys, "left").withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salt_buckets - 1))
        )
        joined = salted_facts.drop("_ways").join(
            replicated_lookup.drop("_ways"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")

    def _has_null_key(self) -> Column:
        return reduce(or_, (F.isnull(key) for key in self.keys))

    def _hot_keys(self, facts: DataFrame) -> DataFrame:
        """Return the most frequent keys, with the number of salt buckets for each.

        The number of keys is capped at the shuffle partition count. A key beyond that cap cannot
        hold more than one partition's share of the rows.
        """
        num_partitions = get_shuffle_partitions(facts.sparkSession)
        top_keys = (
            self._sizes(facts)
            .filter("_slices > 1")
            .orderBy(F.desc("_slices"))
            .limit(num_partitions)
        )
        num_salt_buckets = F.least(F.ceil("_slices"), F.lit(num_partitions))
        return stage(top_keys.select(*self.keys, num_salt_buckets.alias("_ways")))

    def _sizes(self, facts: DataFrame) -> DataFrame:
        """Estimate the number of slices needed for each key's rows, as ``_slices``."""
        rows_per_slice = SLICE_ROWS.of(facts.sparkSession)
        if self._counted_by:
            df = self.rows
            num_slices = F.max(self._counted_by) / rows_per_slice
        else:
            df = facts.select(*self.keys).sample(
                min(1.0, _SAMPLES_PER_SLICE / rows_per_slice), 0
            )
            num_slices = F.count("*") / _SAMPLES_PER_SLICE
        return df.groupBy(*self.keys).agg(num_slices.alias("_slices"))


class PrepartitionedTable:
    """A large table that is shuffled once for repeated joins on one key in an iterative job.

    Keys with more than one partition's share of the rows are salted. The table is cached until
    ``close``. Stage its source, since partitions are recomputed from it if an executor is lost.
    """

    def __init__(self, rows: DataFrame, key: str, spread_by: str) -> None:
        spark = rows.sparkSession
        num_partitions = get_shuffle_partitions(spark)
        skew_threshold = max(SLICE_ROWS.of(spark), rows.count() // num_partitions + 1)
        # Safe to collect: there are fewer hot keys than partitions.
        hot_keys = (
            rows.groupBy(key).count().filter(F.col("count") > skew_threshold).collect()
        )
        salt_map_args = [
            F.lit(arg)
            for hot_key, count in hot_keys
            for arg in (hot_key, 4 * count // skew_threshold)
        ]
        self._ways = (
            F.coalesce(F.create_map(*salt_map_args)[F.col(key)], F.lit(1))
            if hot_keys
            else None
        )
        self._keys = [key, "_salt"] if hot_keys else [key]
        if hot_keys:
            rows = rows.withColumn("_salt", F.pmod(F.hash(spread_by), self._ways))
        self.rows = (
            rows.repartition(num_partitions, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )
        # The planner only knows a cached table's partitioning once the cache is materialized.
        self.rows.count()

    def join(self, values: DataFrame) -> DataFrame:
        """Join ``values`` (one row per key) to the table, shuffling only ``values``.

        It is never broadcast, since that would collect it on the driver in every iteration.
        """
        if self._ways is not None:
            values = values.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), self._ways - 1))
            )
        return self.rows.join(values.hint("merge"), self._keys).drop("_salt")

    def close(self) -> None:
        """Unpersist the cached table."""
        self.rows.unpersist()
