"""Toxic span tagging with a linear-chain conditional random field (Lafferty et al., 2001).

Each word has a binary toxicity label. Its features are the word, its prefixes and the previous
word, and a single transition weight models the tendency of toxic words to be adjacent.
Forward-backward gives each word's marginal probability, and runs of likely toxic words form spans.

A document's score is a logistic function of its expected toxic word count and density. That
function is also fitted, so the training data determines whether one ambiguous word is enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from marginpost.llm.arrays import as_list, make_struct_array
from marginpost.llm.chain import Posterior
from marginpost.llm.columns import (
    TextFunction,
    map_texts,
    iter_text_slices,
    with_struct_fields,
)
from marginpost.llm.training import collect_within_budget, minimize, sigmoid
from marginpost.llm.words import Words, hash_features, build_weight_table

SPANS_TYPE = "array<struct<start: long, end: long>>"
# Prefix lengths used as word features; None means the whole word.
STEM_LENGTHS = (4, 5, 6, 7, None)
THRESHOLD = 0.7

_L2_PENALTY = 0.05
_POOLING_L2_PENALTY = 0.05
_MIN_NEIGHBOUR_OCCURRENCES = 10
_DENSITY_WORDS = 200
_MAX_ITERATIONS = 40
_MAX_LOG_ODDS = 40


@dataclass(frozen=True)
class ToxicityModel:
    """Parameters of the CRF tagger and of the pooling function that scores documents.

    Attributes:
        bias: The log-weight of a toxic word.
        transition: The log-weight of two consecutive toxic words.
        features: The ids of the hashed features that have a weight.
        weights: The weight of each feature in ``features``.
        pooling: The coefficients of the logistic function that scores a document.
    """

    bias: float
    transition: float
    features: np.ndarray
    weights: np.ndarray
    pooling: np.ndarray


def fit_toxicity_model(
    examples: DataFrame, max_chars: int = 3_000_000
) -> ToxicityModel:
    """Fit a model by maximizing the conditional likelihood of span-annotated texts.

    If the examples contain no spans, the model never predicts toxicity.

    Args:
        examples: Rows of ``text`` and toxic ``spans``, each from ``start`` to ``end`` (exclusive)
            in code points; null means no spans. A word is toxic if a span overlaps it. Rows are
            sampled by lowest ``priority``, or by hash if that column is missing. See also
            ``infer_spans_from_labels``.
        max_chars: The maximum total characters held in memory for training. Texts are not
            truncated.
    """
    if "priority" not in examples.columns:
        examples = examples.withColumn("priority", F.xxhash64("text"))
    return _fit(
        collect_within_budget(examples.select("text", "spans", "priority"), max_chars)
    )


def tag_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, and ``toxic_spans`` as code point offsets.

    A span is a run of words with a probability of 0.5 or more. Each row is scored from its text
    alone, without a shuffle. A text without words scores 0.
    """
    return with_struct_fields(docs, _predict_toxicity(model))


def filter_by_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is strictly below ``threshold``."""
    return docs.filter(_predict_toxicity(model)["toxicity"] < threshold)


def flags_to_spans(words: Words, flagged: np.ndarray) -> pa.Array:
    """Merge consecutive flagged words into spans, returning one ``SPANS_TYPE`` value per text."""
    continues_span = flagged & (words.previous(flagged) == 1)
    first_words = np.flatnonzero(flagged & ~continues_span)
    last_words = np.flatnonzero(flagged & ~np.roll(continues_span, -1))
    text_indices = words.owners[first_words]
    text_starts = words.text_starts[text_indices]
    spans = make_struct_array(
        start=words.starts[first_words] - text_starts,
        end=words.ends[last_words] - text_starts,
    )
    offsets = np.searchsorted(text_indices, np.arange(len(words.counts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def _predict_toxicity(model: ToxicityModel) -> Column:
    def make_tagger() -> TextFunction:
        weight_table = build_weight_table(model.features, model.weights)

        def tag_batch(texts: pa.Array) -> pa.Array:
            words = Words(as_list(texts))
            log_odds = model.bias + weight_table[_extract_features(words)].sum(
                axis=0, dtype=float
            )
            marginals = _compute_posterior(
                log_odds, model.transition, words.is_first
            ).marginals()
            scores = sigmoid(
                (
                    _compute_pooling_features(marginals, words.counts) * model.pooling
                ).sum(axis=1)
            )
            # Round off floating-point noise, which depends on a text's position in the batch.
            scores = np.round(scores * (words.counts > 0), 12)
            return make_struct_array(
                toxicity=scores, toxic_spans=flags_to_spans(words, marginals >= 0.5)
            )

        return tag_batch

    return map_texts("text", make_tagger, f"toxicity double, toxic_spans {SPANS_TYPE}")


def _extract_features(words: Words) -> np.ndarray:
    stems = [words.hashes(length) for length in STEM_LENGTHS]
    return hash_features(*stems, words.previous(stems[-1]))


def _compute_posterior(
    log_odds: np.ndarray, transition: float, is_first: np.ndarray
) -> Posterior:
    return Posterior(
        np.exp(_clip_log_odds(log_odds)), np.where(is_first, 1, np.exp(transition))
    )


def _clip_log_odds(log_odds: np.ndarray) -> np.ndarray:
    return np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _compute_pooling_features(
    marginals: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return an intercept and the log-scaled toxic word count and density for each text.

    The marginals are squared so that small probabilities do not accumulate in a long text.
    """
    toxic_counts = np.bincount(
        np.repeat(np.arange(len(word_counts)), word_counts),
        marginals**2,
        len(word_counts),
    )
    density = _DENSITY_WORDS * toxic_counts / (word_counts + _DENSITY_WORDS)
    return np.stack(
        [np.ones(len(word_counts)), np.log1p(toxic_counts), np.log1p(density)], axis=1
    )


def _build_training_arrays(rows: Sequence[Row]) -> tuple[np.ndarray, ...]:
    """Return per-word features, tags and start-of-text flags, and per-text word counts."""
    words = Words([row.text for row in rows])
    tags = np.zeros(len(words.starts), bool)
    for text_start, row in zip(words.text_starts, rows):
        for span in row.spans or ():
            if span and None not in (span.start, span.end):
                start, end = text_start + np.clip(
                    [span.start, span.end], 0, len(row.text)
                )
                first_word = words.ends.searchsorted(start, "right")
                tags[first_word : words.starts.searchsorted(end)] = True
    return _extract_features(words), tags, words.is_first, words.counts


def _fit(rows: Sequence[Row]) -> ToxicityModel:
    texts = pa.array([row.text for row in rows], pa.string())
    batches = [
        _build_training_arrays(rows[batch_slice])
        for batch_slice in iter_text_slices(texts)
    ]
    if not any(tags.any() for _, tags, *_ in batches):
        non_toxic_pooling = np.array([-_MAX_LOG_ODDS, 0, 0])
        return ToxicityModel(
            -_MAX_LOG_ODDS, 0.0, np.empty(0, int), np.empty(0), non_toxic_pooling
        )
    feature_ids, tags, is_first, word_counts = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*batches)
    )
    features = _select_features(feature_ids, tags)
    template_indices, word_indices = np.isin(feature_ids, features).nonzero()
    weight_indices = np.searchsorted(
        features, feature_ids[template_indices, word_indices]
    )
    same_text = ~is_first[1:]
    n_toxic_pairs = (tags[1:] & tags[:-1] & same_text).sum()

    def compute_log_odds(params: np.ndarray) -> np.ndarray:
        return _clip_log_odds(
            params[0] + np.bincount(word_indices, params[2:][weight_indices], len(tags))
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = compute_log_odds(params)
        transition = _clip_log_odds(params[1])
        posterior = _compute_posterior(log_odds, transition, is_first)
        loss = (
            posterior.log_partition()
            - log_odds[tags].sum()
            - transition * n_toxic_pairs
        )
        residuals = posterior.marginals() - tags
        transition_gradient = (
            posterior.pair_marginals()[same_text].sum() - n_toxic_pairs
        )
        weight_gradient = np.bincount(
            weight_indices, residuals[word_indices], len(features)
        )
        gradient = np.concatenate(
            [[residuals.sum(), transition_gradient], weight_gradient]
        )
        return (
            loss + _L2_PENALTY / 2 * (params**2).sum(),
            gradient + _L2_PENALTY * params,
        )

    initial_params = np.append(np.log(tags.mean()), np.zeros(1 + len(features)))
    toxic_occurrences = np.bincount(weight_indices, tags[word_indices], len(features))
    scale = (
        np.concatenate([[tags.sum(), n_toxic_pairs], toxic_occurrences]) + 1
    ) ** -0.5
    params = minimize(objective, initial_params, scale, _MAX_ITERATIONS)
    marginals = _compute_posterior(
        compute_log_odds(params), _clip_log_odds(params[1]), is_first
    ).marginals()
    pooling = _fit_pooling(
        _compute_pooling_features(marginals, word_counts),
        _compute_pooling_features(tags, word_counts)[:, 1] > 0,
    )
    return ToxicityModel(
        params[0], _clip_log_odds(params[1]), features, params[2:], pooling
    )


def _select_features(feature_ids: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Select the stems and frequent predecessors of words that share a stem with a toxic word.

    All other words fall back on the bias, which predicts non-toxic. Rare predecessors are excluded
    to avoid overfitting.
    """
    stems = feature_ids[:-1]
    neighbours = feature_ids[-1]
    has_toxic_stem = np.isin(stems, stems[:, tags]).any(axis=0)
    predecessors, counts = np.unique(neighbours[has_toxic_stem], return_counts=True)
    return np.union1d(
        stems[:, has_toxic_stem], predecessors[counts >= _MIN_NEIGHBOUR_OCCURRENCES]
    )


def _fit_pooling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = (features * params).sum(axis=1)
        loss = (np.logaddexp(0, log_odds) - is_toxic * log_odds).sum()
        gradient = (features.T * (sigmoid(log_odds) - is_toxic)).sum(axis=1)
        return (
            loss + _POOLING_L2_PENALTY / 2 * (params**2).sum(),
            gradient + _POOLING_L2_PENALTY * params,
        )

    return minimize(objective, np.zeros(3), np.ones(3), _MAX_ITERATIONS)
