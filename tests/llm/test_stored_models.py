"""Tests for saving and loading classifiers. All model weights are synthetic."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

import numpy as np
import pytest

from marginpost.llm.quality import QualityModel, grade_documents
from marginpost.llm.stored_models import load_model, save_model
from marginpost.llm.toxicity import ToxicityModel, tag_documents
from marginpost.llm.words import FEATURE_BITS
from tests.builders import collect_records
from tests.llm.corpus import make_numbered_documents, prose

FEATURES = np.arange(0, 1 << FEATURE_BITS, 101)
WEIGHTS = np.random.default_rng(0).normal(size=len(FEATURES))
grade = partial(grade_documents, min_grade=1)


@pytest.mark.parametrize(
    ("model", "apply"),
    [
        (QualityModel(np.arange(3), np.array([-0.1, 1 / 3]), FEATURES, WEIGHTS), grade),
        (QualityModel(np.arange(1), np.empty(0), np.empty(0, int), np.empty(0)), grade),
        (
            ToxicityModel(-0.3, 0.7, FEATURES, WEIGHTS, np.array([-4, 0.5, 0.5])),
            tag_documents,
        ),
    ],
    ids=["quality", "one_grade", "toxicity"],
)
def test_loaded_model_produces_same_scores(spark, output, model, apply):
    save_model(model, output)
    loaded_model = load_model(output)
    np.testing.assert_equal(asdict(loaded_model), asdict(model))
    docs = make_numbered_documents(spark, [None, *map(prose, range(5))])
    assert collect_records(apply(docs, loaded_model)) == collect_records(
        apply(docs, model)
    )


def test_loading_missing_model_or_overwriting_existing_model_raises(output):
    with pytest.raises(FileNotFoundError):
        load_model(output)
    model = ToxicityModel(0.0, 0.0, FEATURES[:1], WEIGHTS[:1], np.zeros(3))
    save_model(model, output)
    with pytest.raises(FileExistsError):
        save_model(model, output)
