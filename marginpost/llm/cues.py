"""Infer word-level toxic spans from document-level labels (weak supervision).

A cue is a word or word prefix that is far more frequent in toxic documents than in clean ones, and
remains significant after correcting for the number of stems tested. In a toxic document, words
matching a cue are labelled toxic. The resulting spans can replace manual annotations when training
a tagger.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginpost.llm.arrays import as_list
from marginpost.llm.columns import map_texts, iter_text_slices
from marginpost.llm.toxicity import SPANS_TYPE, STEM_LENGTHS, flags_to_spans
from marginpost.llm.training import sample_labelled_docs
from marginpost.llm.words import Words
from marginpost.scale.staging import stage_measured

_MIN_OCCURRENCES = 3
_MIN_RATE_RATIO = 25
_SLICE_BYTES = 2 << 20


def infer_spans_from_labels(
    docs: DataFrame, labels: DataFrame, max_docs: int = 8_000, max_cues: int = 100_000
) -> DataFrame:
    """Build training examples (``text``, ``spans``, ``priority``) from sampled labelled documents.

    Args:
        docs: Input documents.
        labels: ``doc_id`` and ``toxic`` (0 or 1). Nulls are ignored, and a document with both
            labels is treated as toxic.
        max_docs: Maximum number of documents to sample.
        max_cues: Maximum number of cues to learn from the sample, highest scoring first.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    sample = sample_labelled_docs(docs, doc_labels, max_docs)
    cues = _select_cue_stems(sample, max_cues)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        words = Words(as_list(texts))
        return flags_to_spans(words, np.isin(_hash_stems(words), cues).any(axis=0))

    is_toxic = F.col("label") == 1
    spans = map_texts(
        F.when(is_toxic, F.col("text")), lambda: find_cue_spans, SPANS_TYPE
    )
    return sample.select("text", spans.alias("spans"), "priority")


def _hash_stems(words: Words) -> np.ndarray:
    """Hash each word at every stem length. The last row holds the whole-word hashes."""
    hashes = np.array([words.hashes(length) for length in STEM_LENGTHS], np.int64)
    return hashes | np.arange(len(STEM_LENGTHS))[:, None] << 32


def _select_cue_stems(sample: DataFrame, max_cues: int) -> np.ndarray:
    partial_counts = sample.select("doc_id", "label", "text").mapInArrow(
        _count_stem_occurrences,
        "stem long, uses long, toxic long, first_doc long, last_doc long",
    )
    stem_counts = partial_counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"),
        (F.sum("uses") - F.sum("toxic")).alias("clean"),
        (F.min("first_doc") < F.max("last_doc")).alias("recurs"),
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    stems, totals = stage_measured(
        stem_counts.filter(toxic + clean >= _MIN_OCCURRENCES),
        toxic=F.sum(toxic),
        clean=F.sum(clean),
        tried=F.count("*"),
    )
    if not totals["toxic"] or not totals["clean"]:
        return np.empty(0, np.int64)
    base_rate = totals["toxic"] / (totals["toxic"] + totals["clean"])
    # Log-likelihood ratio of the stem's toxic rate against the base rate across all stems.
    llr = sum(
        F.coalesce(count * F.log(count / (toxic + clean) / expected_rate), F.lit(0.0))
        for count, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    meets_rate_ratio = toxic / base_rate >= _MIN_RATE_RATIO * clean / (1 - base_rate)
    candidates = stems.filter(
        F.col("recurs") & meets_rate_ratio & (llr > log(totals["tried"]))
    )
    top_cues = candidates.orderBy(llr.desc(), "stem").take(max_cues)
    return np.array([row.stem for row in top_cues], np.int64)


def _count_stem_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per stem: total and toxic counts, and min and max toxic ``doc_id``.

    Each distinct word is counted once per document.
    """
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
            words = Words(as_list(batch["text"][row_slice]))
            stems = _hash_stems(words)
            _, unique_idx = np.unique(words.owners << 40 | stems[-1], return_index=True)
            doc_idx = np.tile(words.owners[unique_idx], len(stems)) + row_slice.start
            is_toxic = batch["label"].to_numpy()[doc_idx] == 1
            toxic_ids = pa.array(
                batch["doc_id"].to_numpy()[doc_idx], pa.int64(), mask=~is_toxic
            )
            occurrences = pa.table(
                {"stem": stems[:, unique_idx].ravel(), "doc": toxic_ids}
            )
            counts = occurrences.group_by("stem", use_threads=False).aggregate(
                [("stem", "count"), ("doc", "count"), ("doc", "min"), ("doc", "max")]
            )
            names = ["stem", "uses", "toxic", "first_doc", "last_doc"]
            yield from counts.rename_columns(names).to_batches()
