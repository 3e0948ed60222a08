"""Find customers with similar purchases using an exact set-similarity join.

Identical baskets are deduplicated first. Two baskets are then compared only if they share one of
their rarest items (prefix filtering, Xiao et al. 2008), so very common items generate no candidates.
Size, positional and bitmap filters (Sandes et al. 2020) prune nearly all candidate pairs inside the
join, and the rest are verified by counting shared items. The filters have no false negatives, and
no basket is ever collected in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.operators.normalize import filter_customer_item_rows
from marginpost.scale.joins import LookupTable
from marginpost.scale.ranking import number_rows
from marginpost.scale.staging import stage
from marginpost.scale.tuning import get_shuffle_partitions

_BITMAP_WORDS = [f"bits_{word}" for word in range(4)]
# To limit skew, an item's comparisons are split into blocks of about this many buyers.
_BUYERS_PER_BLOCK = 1000
# Prevents floating-point error from rounding up an integer bound.
_EPSILON = 1e-9


def find_similar_customers(
    lines: DataFrame, min_similarity: float = 0.5, min_items: int = 5
) -> DataFrame:
    """Return all customer pairs whose baskets have at least the given Jaccard similarity."""
    purchases = stage(
        filter_customer_item_rows(lines).select("bill_to", "item_id").distinct()
    )
    profiles = stage(
        _build_basket_profiles(purchases).filter(F.col("size") >= min_items)
    )
    basket_groups = profiles.groupBy("basket", "size", *_BITMAP_WORDS)
    baskets = LookupTable(
        basket_groups.agg(F.min("bill_to").alias("bill_to")), ["bill_to"]
    )
    basket_items = _rank_items_by_frequency(
        baskets.join(purchases, spread_by="item_id").drop("bill_to")
    )

    overlaps = _compute_overlaps(
        _generate_candidate_pairs(basket_items, min_similarity), basket_items
    )
    self_pairs = baskets.rows.select(
        F.col("basket").alias("basket_a"),
        F.col("basket").alias("basket_b"),
        F.col("size").alias("shared_items"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = overlaps.filter(F.col("similarity") >= min_similarity).unionByName(
        self_pairs
    )
    customers = profiles.select("basket", "bill_to")
    # Many customers can share a basket, so distribute both joins by customer to avoid skew.
    customers_a = customers.toDF("basket_a", "a").repartition("a")
    partial_pairs = LookupTable(pairs, ["basket_a"]).join(customers_a, spread_by="a")
    pairs = LookupTable(customers.toDF("basket_b", "b"), ["basket_b"]).join(
        partial_pairs, spread_by="a"
    )
    return pairs.filter(
        (F.col("basket_a") != F.col("basket_b")) | (F.col("a") < F.col("b"))
    ).select(
        F.least("a", "b").alias("bill_to_a"),
        F.greatest("a", "b").alias("bill_to_b"),
        "shared_items",
        "similarity",
    )


def _build_basket_profiles(purchases: DataFrame) -> DataFrame:
    """Compute each customer's item count, item bitmap and 128-bit item set hash (``basket``)."""
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "item_id")) for seed in (1, 2)]
    bit = f"pmod(xxhash64(item_id), {64 * len(_BITMAP_WORDS)})"
    mask = f"shiftleft(1L, int({bit} % 64))"
    words = [
        F.expr(f"bit_xor(IF({bit} div 64 = {word}, {mask}, 0L))").alias(name)
        for word, name in enumerate(_BITMAP_WORDS)
    ]
    basket_hash = F.unhex(
        F.concat(*(F.lpad(F.hex(part), 16, "0") for part in hash_parts))
    )
    return purchases.groupBy("bill_to").agg(
        F.count("*").alias("size"), basket_hash.alias("basket"), *words
    )


def _rank_items_by_frequency(basket_items: DataFrame) -> DataFrame:
    """Rank each basket's items rarest first, adding ``buyers`` and suffix length ``remaining``."""
    buyer_counts = LookupTable(
        basket_items.groupBy("item_id").agg(F.count("*").alias("buyers")), ["item_id"]
    )
    with_counts = buyer_counts.join(basket_items, spread_by="basket")
    ranked = number_rows(with_counts, ["basket"], ["buyers", "item_id"])
    return stage(ranked.withColumn("remaining", F.col("size") - F.col("row_no") + 1))


def _generate_candidate_pairs(basket_items: DataFrame, threshold: float) -> DataFrame:
    """Return basket pairs that could reach the threshold, each ordered by ascending size."""

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap >= (size_a + size_b) * (threshold / (1 + threshold) - _EPSILON)

    size = F.col("size")
    remaining = F.col("remaining")
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    num_blocks = F.least(
        F.ceil(F.col("buyers") / _BUYERS_PER_BLOCK), F.lit(num_partitions)
    )
    shared_items = basket_items.filter(F.col("buyers") > 1)
    smaller = shared_items.filter(meets_threshold(remaining, size, size)).withColumn(
        "block", F.pmod(F.xxhash64("basket"), num_blocks)
    )
    larger = shared_items.filter(
        meets_threshold(remaining, size * threshold, size)
    ).withColumn("block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))

    size_a, size_b = F.col("a.size"), F.col("b.size")
    # The Hamming distance between bitmaps is a lower bound on the number of unshared items.
    hamming_distance = sum(
        F.expr(f"bit_count(a.{word} ^ b.{word})") for word in _BITMAP_WORDS
    )
    max_overlap = F.least(
        "a.remaining", "b.remaining", (size_a + size_b - hamming_distance) / 2
    )
    return (
        smaller.alias("a")
        .join(larger.alias("b"), ["item_id", "block"])
        .filter(
            (size_a < size_b)
            | ((size_a == size_b) & (F.col("a.basket") < F.col("b.basket")))
        )
        .filter(meets_threshold(max_overlap, size_a, size_b))
        .select("a.basket", "b.basket", size_a + size_b)
        .toDF("basket_a", "basket_b", "both_sizes")
        .distinct()
    )


def _compute_overlaps(candidates: DataFrame, basket_items: DataFrame) -> DataFrame:
    items = basket_items.select("basket", "item_id")
    overlap = F.count("*")
    return (
        LookupTable(candidates, ["basket_a"])
        .join(items.toDF("basket_a", "item_id"), spread_by="item_id")
        .join(items.toDF("basket_b", "item_id"), ["basket_b", "item_id"])
        .groupBy("basket_a", "basket_b")
        .agg(
            overlap.alias("shared_items"),
            (overlap / (F.max("both_sizes") - overlap)).alias("similarity"),
        )
    )
