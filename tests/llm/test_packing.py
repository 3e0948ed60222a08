"""Tests for the bin-packing local search and for lossless packing of token IDs into sequences."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marginpost.llm import bins
from marginpost.llm.byte_bpe import ByteBpe
from marginpost.llm.packing import assemble_sequences, pack_documents
from tests.builders import collect_records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    vocabulary_path,
)

EOS_ID = 2


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return ByteBpe.load(vocabulary_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def fast_ids(tokenizer):
    return tokenizer.encoder()


@pytest.fixture(scope="module")
def plain_ids():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def unpack_token_ids(ids: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(ids, "<u4").tolist())


def test_swaps_use_fewer_bins_than_best_fit():
    sizes = np.array([4, 4, 3, 3, 3, 3])
    assert len(set(bins.best_fit(sizes, 10))) == 3
    assert len(set(bins.pack(sizes, 10))) == 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_rebalancing_reaches_local_optimum(sizes):
    sizes_by_bin = defaultdict(list)
    for size, bin_id in zip(
        sizes, bins.rebalance_bins(np.array(sizes), np.arange(len(sizes)), 30)
    ):
        sizes_by_bin[bin_id].append(size)
    assert max(map(sum, sizes_by_bin.values())) <= 30
    for source_bin, target_bin in permutations(sizes_by_bin.values(), 2):
        outgoing_sizes = [*source_bin, *map(sum, combinations(source_bin, 2))]
        for delta in {
            outgoing - incoming
            for outgoing in outgoing_sizes
            for incoming in [0, *target_bin]
        }:
            source_load = sum(source_bin) - delta
            target_load = sum(target_bin) + delta
            assert (
                max(source_load, target_load) > 30
                or source_load**2 + target_load**2
                <= sum(source_bin) ** 2 + sum(target_bin) ** 2
            )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([*" \n\t\x1c\x85 　aÉ9٣'s.薄\U0001f4e6", "<|endoftext|>"]))
)
def test_fast_encoder_matches_reference_tokenizer(fast_ids, plain_ids, parts):
    assert fast_ids("".join(parts)).tolist() == plain_ids("".join(parts))


def test_encodes_very_long_whitespace_run(fast_ids):
    assert len(fast_ids("\n" * 1_100_000)) == 550_000


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        ByteBpe.load(vocabulary_path("word_bpe_49k.json"))


def test_sequences_are_contiguous_and_nearly_full(strained_spark, tokenizer, plain_ids):
    rng = Random(1)
    texts = [prose(n, int(rng.expovariate(1 / 15))) for n in range(900)]
    packed_df = pack_documents(
        make_numbered_documents(strained_spark, texts),
        tokenizer,
        EOS_ID,
        64,
        pool_size=400,
    )
    pieces = sorted(
        collect_records(packed_df), key=lambda row: (row["doc_id"], row["piece"])
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df))
    }
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        sequence = sequences[piece["sequence_id"]]
        offset = piece["offset"]
        assert piece["start"] == len(tokens_by_doc[piece["doc_id"]])
        assert piece["piece"] == 0 or piece["length"] == 64
        assert (piece["doc_id"], offset) in zip(
            sequence["doc_ids"], sequence["offsets"]
        )
        tokens_by_doc[piece["doc_id"]] += unpack_token_ids(sequence["ids"])[
            offset : offset + piece["length"]
        ]
    assert list(tokens_by_doc.values()) == [
        plain_ids(text) + [EOS_ID] for text in texts
    ]
    sequence_lengths = [len(unpack_token_ids(row["ids"])) for row in sequences.values()]
    assert sum(sequence_lengths) == sum(map(len, tokens_by_doc.values()))
    assert max(sequence_lengths) == 64 and np.mean(sequence_lengths) > 0.99 * 64


def test_edge_case_rows_are_packed_without_losing_tokens(spark, tokenizer, plain_ids):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        ids = (*plain_ids(text), EOS_ID)
        for end in range(len(ids), 0, -1024):
            expected[doc_id, max(0, end - 1024), ids[max(0, end - 1024) : end]] += 1
    pieces = collect_records(
        pack_documents(make_edge_case_documents(spark), tokenizer, EOS_ID)
    )
    assert (
        Counter((p["doc_id"], p["start"], unpack_token_ids(p["ids"])) for p in pieces)
        == expected
    )
    assert len({(piece["sequence_id"], piece["offset"]) for piece in pieces}) == len(
        pieces
    )
    assert pack_documents(documents(spark, []), tokenizer, EOS_ID).isEmpty()
