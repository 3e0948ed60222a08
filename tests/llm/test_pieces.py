"""Tests for SentencePiece encoding and decoding against brute force and the reference library."""

from __future__ import annotations

from dataclasses import replace
from functools import cache
from math import log
from random import Random

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from marginpost.llm.pieces import PieceModel, decode, encode
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    vocabulary_path,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(vocabulary_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))


def toy_model(**scores: float) -> PieceModel:
    pieces = {
        piece: (piece_id, score)
        for piece_id, (piece, score) in enumerate(scores.items(), 1)
    }
    return PieceModel(pieces, [b"?", *map(str.encode, scores)], byte_ids=[], prefix="")


def test_bpe_encoding_matches_reference_library(spark, sample_dir, model, library):
    rng, pieces = Random(1), list(model.pieces)
    texts = ["".join(rng.choices(pieces[:n], k=30)) for n in range(50, len(pieces), 50)]
    texts += [f"a{char * n}b\U0001f9ff" for char in " =.a\n" for n in range(70)]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    actual = values(
        encode(make_numbered_documents(spark, texts), model), "doc_id", "ids"
    )
    assert actual == list(enumerate(library.encode(texts)))


def test_unigram_encoding_finds_highest_scoring_segmentation(spark, model):
    pieces = {
        piece: (piece_id, -log(piece_id))
        for piece, (piece_id, _) in model.pieces.items()
    }
    model = replace(model, pieces=pieces, is_bpe=False)

    @cache
    def get_best_score(text: str) -> float:
        prefixes = (
            text[:end] for end in range(1, len(text) + 1) if text[:end] in model.pieces
        )
        return max(
            (
                model.pieces[prefix][1] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    rng = Random(1)
    texts = [prose(n, 12) for n in range(20)] + [
        "internationalization",
        "   the  other     one ",
    ]
    texts += ["".join(rng.choices("aeinrst  ", k=40)) for _ in range(40)]
    scores_by_id = dict(model.pieces.values())
    for text, ids in values(
        encode(make_numbered_documents(spark, texts), model), "text", "ids"
    ):
        assert sum(map(scores_by_id.get, ids)) == pytest.approx(
            get_best_score(" " + text)
        )


def test_prefers_best_path_over_longest_match_and_breaks_ties_by_longest_suffix(spark):
    small_model = toy_model(a=-1, b=-1, c=-1, d=-9, abc=-1, cd=-1, bb=-2)
    encoded_df = encode(
        make_numbered_documents(spark, ["abcd", "bbb", "axb"]), small_model
    )
    assert values(encoded_df, "doc_id", "ids") == [
        (0, [1, 2, 6]),
        (1, [2, 7]),
        (2, [1, 0, 2]),
    ]


def test_edge_case_texts_round_trip(spark, model, library):
    rows = values(
        decode(encode(make_edge_case_documents(spark), model), model),
        "text",
        "ids",
        "decoded",
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, ids, decoded in rows:
        assert decoded == (text or "") == (library.decode(ids) if ids else "")
        assert not {0, 1, 2} & set(ids)
    assert decode(encode(documents(spark, []), model), model).isEmpty()


def test_decodes_external_and_invalid_ids(spark, model, library):
    reference_ids = library.encode("Größe 薄型\n  x", add_bos=True, add_eos=True)
    truncated_utf8_ids = [library.piece_to_id("<0xC3>")]
    rows = list(enumerate([reference_ids, None, [None, -1, 10**6], truncated_utf8_ids]))
    decoded_df = decode(spark.createDataFrame(rows, "n int, ids array<int>"), model)
    assert values(decoded_df, "n", "decoded") == list(
        enumerate(["Größe 薄型\n  x", "", "⁇  ⁇  ⁇ ", "�"])
    )


def test_pieces_may_span_words(spark):
    small_model = toy_model(**{"of the": -1, "of": -1, " ": -1, "the": -1})
    assert values(
        encode(make_numbered_documents(spark, ["of the of"]), small_model), "ids"
    ) == [([1, 3, 2],)]
