"""Near-duplicate detection using SimHash (Charikar, 2002) and vantage-point trees."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marginpost.llm.arrays import as_list
from marginpost.llm.columns import map_texts
from marginpost.llm.identity import keep_canonical_docs, stage_doc_summaries
from marginpost.llm.vantage import SearchSizes, find_neighbour_edges
from marginpost.scale.graphs import connected_components
from marginpost.scale.joins import LookupTable
from marginpost.scale.staging import stage

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_VOTES_PER_BYTE = 255


def simhash(text: Column | str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle of
    ``shingle_words`` words, or the whole text if it is shorter, is hashed with XXH64. A bit is set
    if it is set in more than half of the hashes, so a text with no words gets zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = as_list(texts.cast(pa.large_binary()))
        bits = np.array(
            [_majority_bits(text_bytes, shingle_words) for text_bytes in encoded]
        )
        return pa.array(np.packbits(bits).view(np.int64))

    return map_texts(text, lambda: compute_fingerprints, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    sizes: SearchSizes = SearchSizes(),
) -> DataFrame:
    """Cluster documents connected by fingerprints within Hamming distance ``max_distance``.

    Fingerprints are deduplicated before the neighbour search. Empty texts form a cluster like any
    other. The smallest ``doc_id`` in each cluster is canonical; a null id is chosen only if all of
    the cluster's ids are null. Rows with the same id and text are reported once.

    Returns:
        One row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the canonical id),
        ``kept``, ``locator`` and ``n_rows``.
    """
    doc_fingerprints = stage_doc_summaries(
        docs, "fingerprint", simhash("text", shingle_words)
    )
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("locator").alias("first"), F.count("*").alias("n_docs")
        )
    )
    components = connected_components(
        find_neighbour_edges(distinct_fingerprints, max_distance, sizes)
    )
    canonical_docs = LookupTable(
        _select_canonical_docs(distinct_fingerprints, components),
        ["fingerprint"],
        narrow=True,
    )
    canonical_locator = F.coalesce("winner", "locator")
    return canonical_docs.join(doc_fingerprints, "locator", "left").select(
        "locator.doc_id",
        "fingerprint",
        canonical_locator["doc_id"].alias("component_id"),
        (canonical_locator == F.col("locator")).alias("kept"),
        "locator",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs`` to the one row per cluster that ``find_near_duplicates`` keeps."""
    return keep_canonical_docs(
        docs, find_near_duplicates(docs, shingle_words, max_distance)
    )


def _select_canonical_docs(
    distinct_fingerprints: DataFrame, components: DataFrame
) -> DataFrame:
    """Map each fingerprint in a multi-document cluster to the cluster's smallest locator."""
    memberships = components.select(
        F.explode(F.array("node", "root")).alias("fingerprint"), "root"
    )
    members = stage(
        distinct_fingerprints.join(memberships.distinct(), "fingerprint", "left")
        .filter(F.isnotnull("root") | (F.col("n_docs") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    canonical_docs = members.groupBy("root").agg(F.min("first").alias("winner"))
    joined = LookupTable(canonical_docs, ["root"], narrow=True).join(
        members, "fingerprint"
    )
    return joined.select("fingerprint", "winner")


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    if not words:
        return np.zeros(64, bool)
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    # With one byte per bit, each 64-bit addition updates eight counters. Batch to avoid overflow.
    lanes = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    partial_counts = np.add.reduceat(lanes, np.arange(0, len(hashes), _VOTES_PER_BYTE))
    return 2 * partial_counts.view(np.uint8).sum(axis=0) > len(hashes)
