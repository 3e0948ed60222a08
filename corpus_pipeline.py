"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables used to train the classifiers. Each stage's output is written as
Parquet to the shared checkpoint directory and read back as the next stage's ``docs``, so losing an
executor only requires rerunning its tasks.

The four filter stages preserve all input columns, including any extra ones. Null text is treated as
empty and dropped by the quality stage. The classifiers keep or drop duplicate rows together, and
deduplication then retains one. Among duplicates, the row with the smallest ``doc_id`` is kept, with
null IDs sorted last. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginpost.llm import exact_dedup, packing, quality, queries, simhash, toxicity
from marginpost.scale.parallel import repartition_if_few_files
from marginpost.scale.staging import create_scratch_folder, scratch_scope, stage
from marginpost.session import build_session
from marginpost.sources.tables import read_table


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose predicted probability of not being junk exceeds 0.5."""
    with scratch_scope(spark):
        model = queries.train_quality_model(spark, sf_dir)
    return quality.filter_by_quality(docs, model, queries.FLUENT_BUT_TOXIC)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    with scratch_scope(spark):
        model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.filter_by_toxicity(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping one document per distinct text."""
    return exact_dedup.deduplicate_exact(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one document per cluster of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents, returning one row per chunk with its token IDs and position in a sequence."""
    repartitioned_df = repartition_if_few_files(docs, "doc_id")
    packed_df = packing.pack_documents(
        repartitioned_df, queries.load_packing_tokenizer(), queries.END_OF_DOCUMENT_ID
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", drop_junk),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        checkpoint_dir = create_scratch_folder(spark, stage_name)
        with scratch_scope(spark):
            docs = stage(stage_fn(spark, docs, sf_dir), checkpoint_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    pieces = run(build_session(), arguments.data_dir)
    packing.assemble_sequences(pieces).write.parquet(arguments.output_dir)
