"""Predefined corpus queries over a directory with ``documents``, ``labels`` and ``pages`` tables.

Each query takes ``(spark, data_dir)``. Vocabulary files are read from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable. The SQL constants are independent reference
implementations of the corresponding queries, in DuckDB's dialect.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.folders import Folder
from marginpost.llm import (
    exact_dedup,
    packing,
    pieces,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from marginpost.llm.byte_bpe import ByteBpe
from marginpost.llm.columns import text_or_empty
from marginpost.llm.cues import infer_spans_from_labels
from marginpost.scale.parallel import repartition_if_few_files
from marginpost.scale.staging import create_scratch_folder
from marginpost.sources.tables import read_table

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, FLUENT_BUT_TOXIC, FLUENT_AND_CLEAN = range(3)
END_OF_DOCUMENT_ID = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning across all cores if it has only a few files."""
    return repartition_if_few_files(read_table(spark, data_dir, "documents"), "doc_id")


def is_held_out() -> Column:
    """Flag documents in the holdout set: the third whose labels are never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    grade = (
        F.when(F.col("quality") == 0, JUNK)
        .when((F.col("quality") == 1) & (F.col("toxic") == 1), FLUENT_BUT_TOXIC)
        .when(F.col("quality") == 1, FLUENT_AND_CLEAN)
    )
    ratings = _read_training_labels(spark, data_dir).select(
        "doc_id", grade.alias("grade")
    )
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity tagger on the labels outside the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    labels = _read_training_labels(spark, data_dir)
    return toxicity.fit_toxicity_model(infer_spans_from_labels(docs, labels))


def load_packing_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the tokenizer used to pack training sequences."""
    return ByteBpe.load(_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json"))


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, and its shard in a layout of ``n_shards + 1``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.assign_shards(docs, sharding.build_uniform_layout(n_shards)).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(
            "doc_id", sharding.build_uniform_layout(n_shards + 1)
        ).alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    clusters = simhash.find_near_duplicates(documents(spark, data_dir))
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of not being junk, and ``kept`` flag."""
    model = train_quality_model(spark, data_dir)
    return quality.grade_documents(
        documents(spark, data_dir), model, FLUENT_BUT_TOXIC
    ).select(
        "doc_id",
        is_held_out(),
        "expected_grade",
        "tail_probability",
        (F.col("tail_probability") >= 0.5).alias("kept"),
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = pieces.PieceModel.load(
        _vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    return pieces.decode(
        pieces.encode(documents(spark, data_dir), model), model
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty()).alias("round_trip"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document segment's position in the packed sequences and a checksum of its ids."""
    tokenizer = load_packing_tokenizer(tokenizer_dir)
    packed = packing.pack_documents(
        documents(spark, data_dir), tokenizer, END_OF_DOCUMENT_ID
    )
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    folder = (
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "archive")
    )
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(folder).select(
        "page_id",
        "payload_bytes",
        F.coalesce(F.sha1("payload"), F.lower(F.hex("payload_digest"))).alias(
            "payload_digest"
        ),
        "record_type",
        "refers_to",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, thresholded prediction and toxic spans."""
    model = train_toxicity_model(spark, data_dir)
    return toxicity.tag_documents(documents(spark, data_dir), model).select(
        "doc_id",
        is_held_out(),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _vocabulary_path(tokenizer_dir: str | None, file_name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
