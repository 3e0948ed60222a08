"""Tests for the ordinal quality classifier and training data sampling."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginpost.llm.quality import fit_quality_model, grade_documents, filter_by_quality
from marginpost.llm.training import (
    collect_within_budget,
    sample_labelled_docs,
    minimize,
)
from tests.builders import collect_records, values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

GRADES = (1, 2, 3, 5)


def graded_text(number: int) -> str:
    """Generate corrupted prose: lower grades have more words uppercased and suffixed with "!!"."""
    rng = Random(number)
    corruption_rate = (3 - number % 4) / 4
    words = prose(number, 150).split()
    return " ".join(
        f"{word.upper()}!!" if rng.random() < corruption_rate else word
        for word in words
    )


@pytest.fixture(scope="module")
def docs(spark):
    return make_numbered_documents(spark, list(map(graded_text, range(600))))


@pytest.fixture(scope="module")
def model(docs):
    grade = F.lit(list(GRADES))[(F.col("doc_id") % 4).cast("int")].alias("grade")
    return fit_quality_model(
        with_conflicting_columns(docs),
        docs.filter("doc_id < 400").select("doc_id", grade),
    )


def test_predicts_grades_for_held_out_documents(docs, model):
    held_out_df = docs.filter("doc_id >= 400")
    rows = collect_records(grade_documents(held_out_df, model, min_grade=3))
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean(
            [abs(row["expected_grade"] - GRADES[row["doc_id"] % 4]) for row in rows]
        )
        < 0.15
    )
    passing_ids = sorted(
        row["doc_id"] for row in rows if row["tail_probability"] >= 0.5
    )
    assert len(set(passing_ids) ^ {n for n in range(400, 600) if n % 4 >= 2}) <= 4
    assert values(filter_by_quality(held_out_df, model, 3), "doc_id") == [
        (n,) for n in passing_ids
    ]


def test_edge_case_rows_are_graded_and_blank_texts_get_lowest_grade(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    rows = values(
        grade_documents(edge_case_df, model, 2),
        "doc_id",
        "expected_grade",
        "tail_probability",
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and {
        (n, 1.0, 0.0) for n in (1, 2, 3)
    } <= set(rows)
    assert all(
        1 <= grade <= 5 and 0 <= probability <= 1 for _, grade, probability in rows
    )
    filtered_df = filter_by_quality(
        edge_case_df, model, min_grade=1, min_probability=1.0
    )
    assert filtered_df.columns == edge_case_df.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert grade_documents(documents(spark, []), model, 2).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "outcome"),
    [([], (None, 1.0)), ([(4, 0), (4, 1), (5, None), (None, 7)], (1.0, 0.0))],
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, ratings, outcome):
    edge_case_df = make_edge_case_documents(spark)
    model = fit_quality_model(
        edge_case_df, spark.createDataFrame(ratings, "doc_id long, grade int")
    )
    graded_df = grade_documents(edge_case_df, model, 2)
    assert set(values(graded_df, "expected_grade", "tail_probability")) == {outcome}


def test_sample_is_bounded_balanced_and_drops_near_duplicates(spark):
    texts = [f"{prose(0)} copy {n}" if n % 3 == 1 else prose(n + 1) for n in range(600)]
    docs = make_numbered_documents(spark, texts)
    labels_df = docs.selectExpr("doc_id", "int(doc_id % 30 = 0) AS label")
    sample_df = sample_labelled_docs(docs, labels_df, max_docs=100)
    rows = collect_records(sample_df)
    assert len(rows) <= 100 and Counter(row["label"] for row in rows)[1] == 20
    assert sum("copy" in row["text"] for row in rows) <= 2
    resampled_df = sample_labelled_docs(docs.repartition(3), labels_df, max_docs=100)
    collected_rows = collect_within_budget(resampled_df, max_chars=5000)
    assert 3500 < sum(len(row.text) for row in collected_rows) <= 5000
    assert [row.doc_id for row in collected_rows] == [
        n for _, n in values(sample_df, "priority", "doc_id")
    ][: len(collected_rows)]


def test_optimizer_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 1000.0])

    def compute_loss_and_gradient(point):
        return (curvature * (point - 3) ** 2).sum() / 2, curvature * (point - 3)

    assert minimize(
        compute_loss_and_gradient, np.zeros(3), np.ones(3), 50
    ) == pytest.approx([3, 3, 3], abs=0.01)
