"""Identify documents and keep the canonical document of each duplicate group.

A document is identified by its ``doc_id`` and text. Rows that match on both are the same document;
rows with the same id but different texts are distinct documents. Documents are ordered by id, with
nulls last and ties broken by text hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.llm.columns import text_or_empty
from marginpost.llm.sieve import join_on_locator
from marginpost.scale.staging import stage

LOCATOR_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"


def locator() -> Column:
    """Return a fixed-width key that identifies a document and sorts in document order."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def stage_doc_summaries(docs: DataFrame, col_name: str, summary: Column) -> DataFrame:
    """Stage each document's ``locator``, a summary of its text, and its ``n_rows``."""
    summaries = docs.select(locator().alias("locator"), summary.alias(col_name))
    return stage(
        summaries.groupBy("locator", col_name).agg(F.count("*").alias("n_rows"))
    )


def keep_canonical_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per document kept by ``decisions`` (``locator``, ``n_rows``, ``kept``).

    Only dropped or multi-row documents are joined, so the rest are rarely shuffled; see ``sieve``.
    """
    has_duplicates = F.col("n_rows") > 1
    excluded_keys = decisions.filter(~F.col("kept") | has_duplicates).select(
        "locator", "n_rows"
    )
    duplicate_keys = decisions.filter(F.col("kept") & has_duplicates).select(
        "locator", "n_rows"
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), locator().alias("locator"))
    canonical_docs = join_on_locator(keyed_docs, excluded_keys, "left_anti")
    if not duplicate_keys.isEmpty():
        duplicates = join_on_locator(keyed_docs, duplicate_keys, "left_semi")
        canonical_docs = canonical_docs.unionByName(
            duplicates.dropDuplicates(["locator"])
        )
    return canonical_docs.select("row.*")
