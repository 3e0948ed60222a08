"""Size-limited sampling of labelled documents, and an optimizer for model training."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from marginpost.llm.arrays import as_list, splitmix64
from marginpost.llm.columns import map_texts, text_or_empty
from marginpost.llm.words import Words
from marginpost.scale.staging import stage

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_LABELS = 100
_MIN_HASHES = 4
_ROW_OVERHEAD = 64
_LBFGS_HISTORY_SIZE = 6


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample up to ``max_docs`` labelled documents, deterministically for any partitioning.

    The sample is balanced across labels as far as their sizes allow. Near-duplicates are removed
    so that a model does not overfit to a frequently copied text. Null ids and labels are ignored;
    if an id has several labels or texts, the maximum is used.

    Args:
        docs: The documents. Only the sampled ones are shuffled.
        labels: Rows of ``doc_id`` and an integer ``label``.
        max_docs: The maximum sample size.

    Returns:
        ``doc_id``, ``text``, ``label``, ``label_size`` (the label's total document count) and
        ``priority``. Taking the rows with the lowest priority gives a smaller balanced sample.
    """
    labels_by_doc = labels.select("doc_id", "label").dropna().groupBy("doc_id")
    doc_labels = stage(
        labels_by_doc.agg(F.max("label").alias("label")).join(
            docs, "doc_id", "left_semi"
        )
    )
    label_counts = doc_labels.groupBy("label").count().take(_MAX_LABELS + 1)
    if len(label_counts) > _MAX_LABELS:
        raise ValueError(f"There are more than {_MAX_LABELS} different labels")
    label_size = F.coalesce(
        *(F.when(F.col("label") == label, count) for label, count in label_counts),
        F.lit(0),
    )
    uniform = F.xxhash64("doc_id") / 2.0**64 + 0.5
    ranked = doc_labels.withColumns(
        {"label_size": label_size, "priority": uniform * label_size}
    )
    sampled = F.broadcast(ranked.orderBy("priority").limit(max_docs))
    grouped_docs = (
        docs.select("doc_id", "text").join(sampled, "doc_id").groupBy(*ranked.columns)
    )
    texts = grouped_docs.agg(F.make_valid_utf8(F.max(text_or_empty())).alias("text"))
    hashed_docs = stage(
        texts.withColumn(
            "marks", map_texts("text", lambda: _compute_min_hashes, "array<long>")
        )
    )

    min_hashes = hashed_docs.select(
        "doc_id", "label", "priority", F.posexplode("marks")
    )
    first_doc_id = F.min_by("doc_id", F.struct("priority", "doc_id")).alias("doc_id")
    first_in_bucket_counts = (
        min_hashes.groupBy("label", "pos", "col")
        .agg(first_doc_id)
        .groupBy("doc_id")
        .count()
    )
    deduplicated_ids = stage(
        first_in_bucket_counts.filter(F.col("count") == _MIN_HASHES)
    )
    return hashed_docs.drop("marks").join(
        F.broadcast(deduplicated_ids), "doc_id", "left_semi"
    )


def collect_within_budget(sample: DataFrame, max_chars: int) -> list[Row]:
    """Collect rows in ascending ``priority`` order, up to ``max_chars`` characters in total.

    Texts are never truncated. Any text that would use over a quarter of the budget is skipped.
    """
    size = F.length(text_or_empty()) + _ROW_OVERHEAD
    eligible = sample.filter(size <= max_chars // 4)
    max_rows = max_chars // _ROW_OVERHEAD + 1
    sizes = eligible.select("priority", size).orderBy("priority").take(max_rows)
    running_totals = accumulate(row[1] for row in sizes)
    for row, total in zip(sizes, running_totals):
        if total > max_chars:
            eligible = eligible.filter(F.col("priority") < row.priority)
            break
    return sorted(
        eligible.withColumn("text", text_or_empty()).collect(),
        key=lambda row: row.priority,
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Objective,
    initial_params: np.ndarray,
    scale: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search.

    ``scale`` estimates the inverse curvature along each parameter.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        direction = _descent_direction(gradient, history, scale)
        for n_backtracks in range(30):
            step = direction / 2**n_backtracks
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * _dot(gradient, step):
                break
        else:
            break
        if _dot(step, gradient_delta := new_gradient - gradient) > 0:
            history.append((step, gradient_delta, _dot(step, gradient_delta)))
        params = params + step
        gradient = new_gradient
        improvement = loss - new_loss
        loss = new_loss
        if improvement <= 1e-6 * max(1, abs(loss)):
            break
    return params


def _descent_direction(
    gradient: np.ndarray, history: deque, scale: np.ndarray
) -> np.ndarray:
    if not history:
        return -scale * gradient / max(1, np.abs(scale * gradient).max())
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= scale * (curvature / _dot(gradient_delta, scale * gradient_delta))
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    # Unlike the @ operator, einsum is single-threaded, so rounding is the same on every machine.
    return float(np.einsum("i,i", left, right))


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Compute MinHashes of each text's word trigrams. Near-duplicates very likely share one."""
    words = Words(as_list(texts))
    word_hashes = trigram_hashes = words.hashes().astype(np.uint64)
    for _ in range(2):
        trigram_hashes = splitmix64(words.previous(trigram_hashes)) ^ word_hashes
    signatures = np.zeros((len(texts), _MIN_HASHES), np.uint64)
    for hash_index in range(_MIN_HASHES):
        trigram_hashes = splitmix64(trigram_hashes)
        signatures[words.counts > 0, hash_index] = np.minimum.reduceat(
            trigram_hashes, words.is_first.nonzero()[0]
        )
    offsets = np.arange(0, signatures.size + 1, _MIN_HASHES, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, signatures.ravel().view(np.int64))
