"""Exact deduplication against a minimal perfect hash index of previously seen texts.

The distinct digests in the history are hash-partitioned into small shards. Each shard is one index
row: a minimal perfect hash plus, for each slot, the full digest and the locator of the canonical
document (``winner``). Incoming digests are looked up in their shard; those not in the index are
deduplicated within the batch. A digest match alone never drops a document: its text is also
compared byte for byte with the canonical document's.

Texts are equal if they are identical after collapsing each run of ASCII whitespace to one space.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginpost.llm import perfect_hash
from marginpost.llm.arrays import make_struct_array
from marginpost.llm.columns import text_or_empty
from marginpost.llm.identity import (
    LOCATOR_TYPE,
    keep_canonical_docs,
    locator,
    stage_doc_summaries,
)
from marginpost.llm.sieve import join_on_locator
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage
from marginpost.scale.tuning import get_shuffle_partitions

Digest = Callable[[Column], Column]

_INDEX_SCHEMA = f"shard long, levels array<binary>, slots array<struct<digest: binary, winner: {LOCATOR_TYPE}>>"
_GROUP_SCHEMA = f"digest binary, winner {LOCATOR_TYPE}, group_size long"
_DIGESTS_PER_SHARD = 2048
_DUPLICATES_PER_SALT = 64


def sha256(text: Column) -> Column:
    """Compute the default digest, SHA-256. Custom digests must also be 32 bytes long."""
    return F.unhex(F.sha2(text, 256))


def build_index(history: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Build a corpus index as a plain table that can be stored and reused for later batches."""
    return _build_index_from_digests(_compute_digests(history, digest))


def find_incremental_duplicates(
    docs: DataFrame, index: DataFrame, history: DataFrame, digest: Digest = sha256
) -> DataFrame:
    """Find duplicates in a batch of documents, given the historical documents and their index.

    If a text is already in the history, the historical document remains canonical. Otherwise the
    smallest ``doc_id`` is kept, and a null id is kept only if all ids in the group are null. Rows
    with the same id and text are reported once. If a canonical document has been changed or deleted
    from the history, its text is treated as new.

    Returns:
        One row per document: ``doc_id``, ``keep_id``, ``group_size`` (number of batch rows with
        this text), ``kept``, ``digest`` (of the normalised text), ``locator`` and ``n_rows``.
    """
    texts = docs.select("doc_id", "text").unionByName(history.select("doc_id", "text"))
    return _resolve_duplicates(_compute_digests(docs, digest), index, texts)


def extend_index(index: DataFrame, decisions: DataFrame) -> DataFrame:
    """Upsert a batch into the index, given its ``find_incremental_duplicates`` output.

    No text is read. Kept documents are inserted, replacing any stale entries for the same digest,
    and the index is resharded to keep the shards small.
    """
    updates = decisions.filter("kept").select("digest", "locator")
    existing = index.select(F.inline("slots")).withColumnRenamed("winner", "locator")
    merged = existing.join(updates, "digest", "left_anti").unionByName(updates)
    return _build_index_from_digests(stage(merged.withColumn("n_rows", F.lit(1))))


def find_exact_duplicates(docs: DataFrame, digest: Digest = sha256) -> DataFrame:
    """Find duplicates like ``find_incremental_duplicates``, for a corpus with no history.

    The lower half by ``doc_id`` is indexed as the history, then the whole corpus is looked up. The
    smallest id for each text is therefore kept regardless of the split point.
    """
    digests = _compute_digests(docs, digest)
    median_id = digests.agg(F.percentile_approx("locator.doc_id", 0.5)).first()[0]
    index = _build_index_from_digests(
        digests.filter(F.col("locator.doc_id") <= median_id)
    )
    return _resolve_duplicates(digests, index, docs)


def deduplicate_exact(docs: DataFrame) -> DataFrame:
    """Return one input row per distinct text, as selected by ``find_exact_duplicates``."""
    return keep_canonical_docs(docs, find_exact_duplicates(docs))


def _normalized_text() -> Column:
    # Single spaces are already normalised, and skipping them avoids most replacements.
    return F.regexp_replace(text_or_empty(), r"\s(?:\s+|(?<! ))", " ")


def _compute_digests(docs: DataFrame, digest: Digest) -> DataFrame:
    return stage_doc_summaries(docs, "digest", digest(_normalized_text()))


def _group_by_digest(digests: DataFrame, n_shards: int) -> DataFrame:
    """Aggregate to one row per digest, so heavily duplicated texts do not skew the shards."""
    groups = digests.groupBy("digest").agg(
        F.min("locator").alias("first"), F.sum("n_rows").alias("group_size")
    )
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(n_shards)))


def _build_index_from_digests(digests: DataFrame) -> DataFrame:
    n_shards = digests.count() // _DIGESTS_PER_SHARD + 1
    shards = (
        _group_by_digest(digests, n_shards)
        .groupBy("shard")
        .applyInArrow(_build_index_shard, _INDEX_SCHEMA)
    )
    return stage(shards.withColumn("n_shards", F.lit(n_shards)))


def _build_index_shard(groups: pa.Table) -> pa.Table:
    digests = groups["digest"].combine_chunks()
    levels = perfect_hash.build_perfect_hash(digests)
    entries = make_struct_array(digest=digests, winner=groups["first"].combine_chunks())
    by_slot = entries.take(np.argsort(perfect_hash.lookup_slots(levels, digests)))
    slots = pa.ListArray.from_arrays([0, len(by_slot)], by_slot)
    return pa.table({"shard": groups["shard"][:1], "levels": [levels], "slots": slots})


def _resolve_duplicates(
    digests: DataFrame, index: DataFrame, texts: DataFrame
) -> DataFrame:
    duplicates = LookupTable(
        _find_duplicate_digests(digests, index), ["digest"], narrow=True
    )
    candidates = duplicates.join(digests, "locator", "left").withColumns(
        {
            "winner": F.coalesce("winner", "locator"),
            "group_size": F.coalesce("group_size", "n_rows"),
        }
    )
    candidates = candidates if duplicates.is_small else stage(candidates)
    false_matches = stage(_find_false_matches(candidates, texts))
    if not false_matches.isEmpty():
        candidates = _regroup_false_matches(candidates, false_matches)
    return candidates.select(
        "locator.doc_id",
        F.col("winner.doc_id").alias("keep_id"),
        "group_size",
        (F.col("winner") == F.col("locator")).alias("kept"),
        "digest",
        "locator",
        "n_rows",
    )


def _find_duplicate_digests(digests: DataFrame, index: DataFrame) -> DataFrame:
    """Return the canonical document for each digest duplicated within the batch or by the index."""
    n_shards = index.agg(F.max("n_shards")).first()[0] or 1
    # If the batch is much larger than the history, salt it and replicate each shard per salt.
    n_salts = max(1, ceil(digests.count() / (8 * _DIGESTS_PER_SHARD * n_shards)))
    probes = _group_by_digest(digests, n_shards).withColumn(
        "lane", F.pmod(F.hash("digest"), F.lit(n_salts))
    )
    replicated_index = index.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    probe_results = (
        probes.groupBy("shard", "lane")
        .cogroup(replicated_index.groupBy("shard", "lane"))
        .applyInArrow(_probe_index_shard, f"{_GROUP_SCHEMA}, first {LOCATOR_TYPE}")
    )
    is_duplicate = (F.col("group_size") > 1) | (F.col("winner") != F.col("first"))
    return probe_results.filter(is_duplicate).drop("first")


def _probe_index_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
    """Look up each digest's canonical document, falling back to its first document in the batch."""
    digests = probes["digest"].combine_chunks()
    canonical = probes["first"]
    if len(probes) and len(shard):
        slots = perfect_hash.lookup_slots(shard["levels"][0].as_py(), digests)
        entries = shard["slots"][0].values.take(np.maximum(slots, 0))
        canonical = pc.if_else(
            pc.equal(entries.field("digest"), digests),
            entries.field("winner"),
            canonical,
        )
    return probes.select(["digest", "group_size", "first"]).add_column(
        1, "winner", canonical
    )


def _find_false_matches(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``locator`` and ``text`` of documents whose text differs from the canonical text.

    Large groups are salted (``lane``), with the canonical text replicated for each salt. Rows with
    the same id and text always share a salt, so they are deduplicated first if there are many.
    """
    n_partitions = get_shuffle_partitions(candidates.sparkSession)
    n_salts = F.least(
        F.ceil(F.col("group_size") / _DUPLICATES_PER_SALT), F.lit(n_partitions)
    )
    has_match = (F.col("winner") != F.col("locator")) | (
        F.col("group_size") > F.col("n_rows")
    )
    salted = candidates.filter(has_match).select(
        F.explode(F.array("locator", "winner")).alias("locator"),
        "winner",
        F.pmod(F.xxhash64("locator"), n_salts).alias("lane"),
        "n_rows",
    )
    lookup_keys = salted.groupBy("locator", "winner", "lane").agg(
        F.max("n_rows").alias("n_rows")
    )
    with_text = join_on_locator(
        texts.select(locator().alias("locator"), "text"), lookup_keys
    )
    if not candidates.filter(F.col("n_rows") > _DUPLICATES_PER_SALT).isEmpty():
        with_text = with_text.distinct()
    window = Window.partitionBy("winner", "lane").orderBy(
        F.col("locator") != F.col("winner")
    )
    canonical = F.first(
        F.when(F.col("locator") == F.col("winner"), F.col("text"))
    ).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    text_pairs = with_text.withColumn("text", _normalized_text()).withColumn(
        "original", canonical
    )
    mismatches = text_pairs.filter(~F.col("text").eqNullSafe(F.col("original")))
    return mismatches.select("locator", "text").distinct()


def _regroup_false_matches(
    candidates: DataFrame, false_matches: DataFrame
) -> DataFrame:
    """Regroup falsely matched documents by text and recompute all group sizes."""
    canonical = LookupTable(
        false_matches.groupBy("text").agg(F.min("locator").alias("true_winner")),
        ["text"],
    )
    corrections = canonical.join(false_matches, "locator").drop("text")
    corrected = candidates.drop("group_size").join(corrections, "locator", "left")
    corrected = stage(
        corrected.withColumn("winner", F.coalesce("true_winner", "winner"))
    )
    group_sizes = corrected.groupBy("winner").agg(F.sum("n_rows").alias("group_size"))
    return LookupTable(group_sizes, ["winner"], narrow=True).join(corrected, "locator")
