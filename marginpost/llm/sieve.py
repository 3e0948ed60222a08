"""Join texts to a document lookup table while avoiding a shuffle of the unmatched texts.

A small lookup table is broadcast. A larger one is first reduced to a blocked Bloom filter (Putze et
al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): a table of at most ``broadcastRows``
rows of eight longs, in which each document sets one bit in each long of one row. Only texts that
pass the filter are shuffled for the exact join, which resolves false positives. If the lookup table
would saturate the filter (over 64 million documents by default), it is joined to all texts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.scale.joins import LookupTable
from marginpost.scale.tuning import BROADCAST_ROWS, get_broadcast_threshold

_BLOOM_WORD_COLUMNS = [f"_word_{word_index}" for word_index in range(8)]
# The false positive rate is about 1 in 50,000 at the target load, and 1 in 3 at the maximum.
_TARGET_KEYS_PER_BLOCK = 16
_MAX_KEYS_PER_BLOCK = 128


def join_on_locator(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``locator`` using an ``inner``, ``left_semi`` or ``left_anti`` join.

    ``lookup_df`` is a narrow table whose ``n_rows`` holds each document's row count in ``df``.
    """
    spark = df.sparkSession
    lookup = LookupTable(lookup_df, ["locator"], narrow=True, counted_by="n_rows")
    if lookup.is_small:
        return lookup.join(df, "locator", how)

    def shuffle_join(left_df: DataFrame) -> DataFrame:
        # Salt by partition id: duplicate rows differ in nothing else, and it is stable on retry.
        return lookup.join(
            left_df.withColumn("_task", F.spark_partition_id()), "_task", how
        )

    n_keys = lookup.rows.count()
    n_blocks = min(n_keys // _TARGET_KEYS_PER_BLOCK + 1, BROADCAST_ROWS.of(spark))
    if get_broadcast_threshold(spark) < 0 or n_keys > _MAX_KEYS_PER_BLOCK * n_blocks:
        return shuffle_join(df).drop("_task")
    candidates, unmatched = split_by_bloom_filter(df, lookup.rows, n_blocks)
    joined = shuffle_join(candidates).drop("_task")
    return joined.unionByName(unmatched) if how == "left_anti" else joined


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by ``locator`` into possible matches in ``lookup_df`` and definite non-matches."""
    block = F.pmod(F.xxhash64(F.xxhash64("locator")), F.lit(n_blocks)).alias("_block")
    masks = {
        word: _bloom_bit_mask(word_index)
        for word_index, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
    blocks = lookup_df.groupBy(block).agg(
        *(F.bit_or(mask).alias(word) for word, mask in masks.items())
    )
    probed = df.select("*", block).join(F.broadcast(blocks), "_block", "left")
    may_match = reduce(
        and_, (mask.eqNullSafe(mask.bitwiseAND(F.col(w))) for w, mask in masks.items())
    )
    return tuple(
        probed.filter(condition).drop("_block", *_BLOOM_WORD_COLUMNS)
        for condition in (may_match, ~may_match)
    )


def _bloom_bit_mask(word_index: int) -> Column:
    bit_index = F.shiftrightunsigned(F.xxhash64("locator"), 6 * word_index).bitwiseAND(
        63
    )
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index.cast("int"))
