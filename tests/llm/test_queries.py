"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marginpost.llm import queries
from marginpost.llm.__main__ import main
from marginpost.scale.staging import stage
from marginpost.sources.tables import read_table
from tests.builders import assert_same_rows, collect_records, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.archived_pages, queries.ARCHIVED_PAGES_SQL),
    ],
    ids=["exact_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query, sql):
    texts = pq.read_table(Path(sample_dir, "documents.parquet"))["text"].to_pylist() + [
        None,
        "",
    ]
    ids = range(len(texts), 0, -1)
    tables = {
        "documents": pa.table({"doc_id": ids, "text": texts}),
        "pages": pa.table({"page_id": ids, "url": list(map(str, ids)), "html": texts}),
    }
    with duckdb.connect() as connection:
        for name, table in tables.items():
            pq.write_table(table, tmp_path / f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tmp_path}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(sql).arrow()).to_pylist()
    assert_same_rows(collect_records(query(spark, str(tmp_path))), expected)


def test_shards_contain_all_texts_and_rows_move_only_to_new_shard(spark, sample_dir):
    texts = dict(values(read_table(spark, sample_dir, "documents"), "doc_id", "text"))
    rows = collect_records(queries.document_shards(spark, sample_dir))
    assert len(rows) == len(texts) and {row["shard"] for row in rows} == set(range(24))
    for row in rows:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 8, zlib.crc32(data))
        assert row["grown_shard"] in (row["shard"], 24)


def test_cli_encoding_round_trips_all_documents(spark, sample_dir, output):
    main(["piece_ids", f"--data={sample_dir}", f"--output={output.path}"])
    assert set(values(spark.read.parquet(output.path), "round_trip")) == {(True,)}


@pytest.mark.parametrize(
    ("query", "label", "decision"),
    [
        (queries.quality_grades, "quality", "kept"),
        (queries.toxicity_scores, "toxic", "predicted"),
    ],
)
def test_classifiers_are_accurate_on_held_out_documents(
    spark, sample_dir, query, label, decision
):
    labelled_df = query(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(values(labelled_df.filter("held_out"), label, decision))
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
    ) / confusion_matrix.total() > 0.97


def test_each_pipeline_stage_drops_expected_documents(spark, sample_dir):
    corpus_df = read_table(spark, sample_dir, "documents")
    labels = values(
        read_table(spark, sample_dir, "labels"), "doc_id", "quality", "toxic"
    )
    clean_ids = {
        doc_id for doc_id, quality, is_toxic in labels if quality and not is_toxic
    }
    text = max(
        (text for n, text in values(corpus_df, "doc_id", "text") if n in clean_ids),
        key=len,
    )
    duplicate_rows = [(10**6, text.replace(" ", "\t")), (10**6 + 1, f"{text} more")]
    edge_case_rows = [
        (doc_id and doc_id - 100, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(
        corpus_df.unionByName(documents(spark, duplicate_rows + edge_case_rows), True)
    )

    columns = docs.columns
    remaining_ids = {row[0] for row in values(docs, "doc_id")}
    dropped_by_stage = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(stage_fn(spark, docs, sample_dir))
        dropped_by_stage.append(
            remaining_ids
            - (remaining_ids := {row[0] for row in values(docs, "doc_id")})
        )
    (
        quality_drops,
        toxicity_drops,
        exact_dedup_drops,
        near_dedup_drops,
        packing_drops,
    ) = dropped_by_stage

    low_quality_ids = {doc_id for doc_id, quality, _ in labels if not quality}
    toxic_ids = {doc_id for doc_id, _, is_toxic in labels if is_toxic}
    assert (
        len(low_quality_ids - quality_drops) <= 0.05 * len(low_quality_ids)
        and {-99, -98, -97} <= quality_drops
    )
    assert toxic_ids - low_quality_ids and toxic_ids - low_quality_ids <= toxicity_drops
    assert len(clean_ids & (quality_drops | toxicity_drops)) <= 0.01 * len(clean_ids)
    assert (
        10**6 in exact_dedup_drops
        and 10**6 + 1 in near_dedup_drops
        and not packing_drops
    )


def test_pipeline_runs_on_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
