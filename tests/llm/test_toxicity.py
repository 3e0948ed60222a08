"""Tests for the toxicity tagger. The insults are synthetic nonsense words."""

from __future__ import annotations

from itertools import product
from random import Random

import numpy as np
import pytest

from marginpost.llm.chain import Posterior
from marginpost.llm.cues import infer_spans_from_labels
from marginpost.llm.toxicity import (
    SPANS_TYPE,
    fit_toxicity_model,
    filter_by_toxicity,
    tag_documents,
)
from tests.builders import collect_records, values
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)


def sample_text(number: int) -> str:
    rng, words = Random(number), prose(number).split()
    for _ in range(0 if number % 5 else 3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def offences(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["toxic_spans"]]


@pytest.fixture(scope="module")
def docs(spark):
    return make_numbered_documents(spark, list(map(sample_text, range(500))))


@pytest.fixture(scope="module")
def model(docs):
    labels_df = docs.filter("doc_id < 350").selectExpr(
        "doc_id", "int(doc_id % 5 = 0) AS toxic"
    )
    return fit_toxicity_model(infer_spans_from_labels(docs, labels_df))


@pytest.mark.parametrize("length", [1, 2, 3, 8, 11])
def test_forward_backward_matches_brute_force_enumeration(length):
    odds, pair_potentials = np.exp(
        3 * np.random.default_rng(length).normal(size=(2, length))
    )
    pair_potentials[::5] = 1
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
    weights = (odds**tag_sequences).prod(axis=1) * (
        pair_potentials[1:] ** pairs
    ).prod(axis=1)
    posterior = Posterior(odds, pair_potentials)
    assert posterior.log_partition() == pytest.approx(np.log(weights.sum()))
    assert posterior.marginals() == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert posterior.pair_marginals() == pytest.approx(weights @ pairs / weights.sum())


def test_model_trained_on_document_labels_detects_held_out_insults(docs, model):
    held_out_df = docs.filter("doc_id >= 350")
    for row in collect_records(tag_documents(held_out_df, model)):
        insults = [word for word in row["text"].split() if word in INSULTS]
        assert " ".join(offences(row)).split() == insults
    non_toxic_ids = [(n,) for n in range(350, 500) if n % 5]
    assert values(filter_by_toxicity(held_out_df, model), "doc_id") == non_toxic_ids


def test_long_text_is_not_truncated_and_offsets_use_code_points(spark, model):
    clean_text = "\U0001f4e6 薄型 " + prose(1, 100_000)
    texts = [
        clean_text,
        f"{clean_text} Grumph, BLORG! ka snarkle ka grumph ka blorg ka blorg",
    ]
    clean_row, toxic_row = collect_records(
        tag_documents(make_numbered_documents(spark, texts), model).orderBy("doc_id")
    )
    assert offences(toxic_row) == [
        "Grumph, BLORG",
        "snarkle",
        "grumph",
        "blorg",
        "blorg",
    ]
    assert clean_row["toxicity"] < 0.05 and toxic_row["toxicity"] >= 0.7


def test_model_learns_context_dependent_toxicity_from_labeled_spans(spark):
    rows = [(f"you clod {prose(n)}", [(4, 8), (None, 3)]) for n in range(40)]
    rows += [(f"earth clod {prose(n)}", None) for n in range(40, 80)] + [
        (None, [(0, 9)])
    ]
    model = fit_toxicity_model(
        spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}")
    )
    tagged_df = tag_documents(
        make_numbered_documents(spark, ["ka, you clod", "ka, earth clod"]), model
    )
    assert list(map(offences, collect_records(tagged_df.orderBy("doc_id")))) == [
        ["clod"],
        [],
    ]


def test_edge_case_rows_pass_filter_and_rows_without_words_score_zero(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    scores = values(tag_documents(edge_case_df, model), "doc_id", "toxicity")
    assert len(scores) == len(EDGE_CASE_ROWS) and {(1, 0.0), (2, 0.0), (3, 0.0)} <= set(
        scores
    )
    filtered_df = filter_by_toxicity(edge_case_df, model)
    assert filtered_df.columns == edge_case_df.columns and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert tag_documents(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(1, 1), (4, 0), (4, 1), (5, None), (None, 1), (-6, 0)]]
)
def test_toxicity_is_zero_without_usable_labels(spark, labels):
    edge_case_df = make_edge_case_documents(spark)
    training_df = infer_spans_from_labels(
        edge_case_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert set(
        values(tag_documents(edge_case_df, fit_toxicity_model(training_df)), "toxicity")
    ) == {(0.0,)}
