"""A quality classifier: ordinal cumulative-link regression on graded ratings (McCullagh, 1980).

A single weight vector over hashed features gives each text a score s, and ordered thresholds t map
it to grades: P(grade <= k-th grade) = sigmoid(t[k] - s). The features of a word are the word itself,
its shape, its trailing punctuation, and whether it repeats the previous word. The text's score is
the mean of its word scores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginpost.llm.arrays import as_list, make_struct_array
from marginpost.llm.columns import (
    TextFunction,
    map_texts,
    iter_text_slices,
    with_struct_fields,
)
from marginpost.llm.training import (
    collect_within_budget,
    sample_labelled_docs,
    minimize,
    sigmoid,
)
from marginpost.llm.words import FEATURE_BITS, Words, hash_features, build_weight_table

# Smooth the mean with this many extra zero-weight words, so that very short texts cannot get
# extreme scores.
_PADDING_WORDS = 10
_L2_PENALTY = 0.01
_MAX_ITERATIONS = 80


@dataclass(frozen=True)
class QualityModel:
    """Fitted parameters: ascending grades, the thresholds between them, and feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_docs: int = 4_000,
    max_chars: int = 3_000_000,
) -> QualityModel:
    """Fit on a sample of the rated documents, reweighted to the true grade distribution.

    Args:
        docs: The input documents.
        ratings: ``doc_id`` and an integer ``grade``; higher is better. Nulls are ignored. If a
            document has several ratings, the highest is used.
        max_docs: Maximum number of documents to sample.
        max_chars: Maximum total characters held in memory for training. Texts are not truncated.
    """
    labels = ratings.select("doc_id", F.col("grade").alias("label"))
    rows = collect_within_budget(
        sample_labelled_docs(docs, labels, max_docs), max_chars
    )
    sample_counts = Counter(row.label for row in rows)
    sample_weights = np.array(
        [row.label_size / sample_counts[row.label] for row in rows]
    )
    grades, ranks = np.unique([row.label for row in rows], return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.empty(0, int), np.empty(0))
    return _fit(
        [row.text for row in rows],
        grades,
        ranks,
        sample_weights / sample_weights.mean(),
    )


def grade_documents(docs: DataFrame, model: QualityModel, min_grade: int) -> DataFrame:
    """Add ``expected_grade`` and ``tail_probability``, which is P(grade >= ``min_grade``).

    Each row is scored from its text alone, without a shuffle. A text with no words gets the lowest
    grade with probability 1. A model trained on a single grade always predicts it. One trained on no
    data returns a null expected grade and a tail probability of 1, so that nothing is rejected.
    """
    return with_struct_fields(docs, _predict_quality(model, min_grade))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Keep the rows where P(grade >= ``min_grade``) is at least ``min_probability``."""
    return docs.filter(
        _predict_quality(model, min_grade)["tail_probability"] >= min_probability
    )


def _predict_quality(model: QualityModel, min_grade: int) -> Column:
    if not len(model.grades):
        null_grade = F.lit(None).cast("double").alias("expected_grade")
        return F.struct(null_grade, F.lit(1.0).alias("tail_probability"))

    def make_predictor() -> TextFunction:
        weight_table = build_weight_table(model.features, model.weights)
        bounds = np.concatenate([[-np.inf], model.thresholds, [np.inf]])

        def predict(texts: pa.Array) -> pa.Array:
            words = _tokenize(as_list(texts))
            totals = words.sums(weight_table[_extract_features(words)].sum(axis=0))
            tail_probs = sigmoid(
                (totals / (words.counts + _PADDING_WORDS))[:, None] - bounds
            )
            tail_probs[words.counts == 0, 1:] = 0
            return make_struct_array(
                expected_grade=(
                    (tail_probs[:, :-1] - tail_probs[:, 1:]) * model.grades
                ).sum(axis=1),
                tail_probability=tail_probs[
                    :, np.searchsorted(model.grades, min_grade)
                ],
            )

        return predict

    return map_texts(
        "text", make_predictor, "expected_grade double, tail_probability double"
    )


def _tokenize(texts: Sequence[str]) -> Words:
    """Split texts into words, collapsing whitespace first since layout does not indicate quality."""
    return Words([" ".join(text.split()) for text in texts])


def _extract_features(words: Words) -> np.ndarray:
    hashes = words.hashes()
    is_repeat = hashes == words.previous(hashes)
    return hash_features(hashes, words.shapes(), words.gap_hashes(), is_repeat)


def _build_design_matrix(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Build the sparse design matrix in COO format: text indices, feature ids and values."""
    parts = []
    for batch_slice in iter_text_slices(pa.array(texts)):
        words = _tokenize(texts[batch_slice])
        cell_keys = (words.owners << FEATURE_BITS) | _extract_features(words)
        cell_keys, counts = np.unique(cell_keys, return_counts=True)
        text_indices, feature_ids = np.divmod(cell_keys, 1 << FEATURE_BITS)
        values = counts / (words.counts[text_indices] + _PADDING_WORDS)
        parts.append((text_indices + batch_slice.start, feature_ids, values))
    return tuple(map(np.concatenate, zip(*parts)))


def _fit(
    texts: Sequence[str],
    grades: np.ndarray,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
) -> QualityModel:
    text_indices, feature_ids, values = _build_design_matrix(texts)
    features, columns = np.unique(feature_ids, return_inverse=True)
    n_thresholds = len(grades) - 1

    def compute_increments(params: np.ndarray) -> np.ndarray:
        """Return the first threshold, then the increments to the rest (positive by construction)."""
        return np.append(params[0], np.logaddexp(0, params[1:n_thresholds]) + 1e-9)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[n_thresholds:]
        bounds = np.concatenate(
            [[-np.inf], np.cumsum(compute_increments(params)), [np.inf]]
        )
        scores = np.bincount(text_indices, values * weights[columns], len(texts))
        lower = bounds[ranks] - scores
        upper = bounds[ranks + 1] - scores
        # sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width.
        width = -np.expm1(lower - upper)
        losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)
        grad_upper = sample_weights * (1 - 1 / width - sigmoid(-upper))
        grad_lower = sample_weights * (1 / width - 1 + sigmoid(lower))
        grad_thresholds = (
            np.bincount(ranks, grad_upper)[:-1] + np.bincount(ranks, grad_lower)[1:]
        )
        grad_increments = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
            1, sigmoid(params[1:n_thresholds])
        )
        grad_weights = -np.bincount(
            columns, values * (grad_upper + grad_lower)[text_indices], len(features)
        )
        total_loss = (sample_weights * losses).sum() + _L2_PENALTY / 2 * (
            weights**2
        ).sum()
        return total_loss, np.append(
            grad_increments, grad_weights + _L2_PENALTY * weights
        )

    curvatures = np.append(
        np.full(n_thresholds, len(texts)), np.bincount(columns, values**2)
    )
    params = minimize(
        objective,
        np.zeros(len(curvatures)),
        1 / (curvatures / 20 + _L2_PENALTY),
        _MAX_ITERATIONS,
    )
    return QualityModel(
        grades, np.cumsum(compute_increments(params)), features, params[n_thresholds:]
    )
