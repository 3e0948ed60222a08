"""SentencePiece encoding and decoding, using Viterbi search over Aho-Corasick matches.

The automaton scans a text once. At each position its output links yield every piece that ends
there, and each match relaxes that position's best score using the best score at the match's start.

For a unigram model, this finds the most likely segmentation. A BPE model has merge ranks instead of
probabilities, so all pieces get the same score, and two pieces may be adjacent only if BPE merging
would leave them as that pair. In both cases, the ids match the model's intended tokenization.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count
from math import inf
from operator import itemgetter, ne

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marginpost.llm.arrays import split_bytes, flatten_bytes
from marginpost.llm.chunks import ID_TYPE, ChunkEncoder
from marginpost.llm.columns import TextFunction, map_texts
from marginpost.llm.merges import PieceCompatibility

# SentencePiece's whitespace marker, and its decoded form of an unknown token.
_SPACE_MARK = "▁"
_UNKNOWN_MARK = " ⁇ "
# An out-of-vocabulary character scores this much less than the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_DECODE_BATCH_SIZE = 256
# A Viterbi step is (length, score, piece, ids). This sentinel precedes the first step.
_INITIAL_STATE = (0, 0.0, "", b"")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with scores.

    Attributes:
        pieces: The id and score of each piece, with whitespace markers replaced by spaces.
        surfaces: The bytes that each id decodes to.
        byte_ids: The ids of the 256 byte values; empty if the model has no byte fallback.
        unknown_id: The id for out-of-vocabulary characters if the model has no byte fallback.
        prefix: The string prepended to non-empty texts: a space or an empty string.
        is_bpe: Whether the scores are negated merge ranks rather than log-probabilities.
    """

    pieces: dict[str, tuple[int, float]]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int = 0
    prefix: str = " "
    is_bpe: bool = False

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. The file only needs to exist on the driver."""
        processor = SentencePieceProcessor(model_file=path)
        pieces, surfaces, byte_ids = {}, [], {}
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = token_id
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(
                    _UNKNOWN_MARK.encode() if processor.is_unknown(token_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(token_id):
                    pieces[piece] = token_id, processor.get_score(token_id)
        return cls(
            pieces=pieces,
            surfaces=surfaces,
            byte_ids=[byte_ids[value] for value in sorted(byte_ids)],
            unknown_id=processor.unk_id(),
            prefix=" " if processor.normalize("a").startswith(_SPACE_MARK) else "",
            is_bpe=all(score.is_integer() for _, score in pieces.values()),
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without a shuffle.

    Texts are not normalised, and U+2581 and control token strings are treated as ordinary text, so
    with byte fallback every text round-trips. An empty text has no ids. Ties between segmentations
    are broken by the longest final piece. Only ``text`` is read, so duplicate rows and a null
    ``doc_id`` are allowed.
    """

    def make_encoder() -> TextFunction:
        encoder = ChunkEncoder(model.pieces, _Viterbi(model).best_ids)

        def encode_texts(texts: pa.Array) -> pa.Array:
            prefixed = pc.binary_replace_slice(texts, 0, 0, model.prefix)
            ids, offsets = encoder.encode(
                pc.if_else(pc.equal(texts, ""), texts, prefixed)
            )
            return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

        return encode_texts

    return docs.withColumn("ids", map_texts("text", make_encoder, "array<int>"))


def decode(df: DataFrame, model: PieceModel, ids: Column | str = "ids") -> DataFrame:
    """Decode token ids into a ``decoded`` text column, without a shuffle.

    Control ids and null lists decode to an empty string. Null or out-of-range ids are treated as
    unknown, and invalid UTF-8 is replaced with U+FFFD.
    """
    surface_bytes = model.surfaces
    unknown_id = model.unknown_id
    prefix = model.prefix

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces = pa.array(surface_bytes, pa.large_binary())
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                id_lists = batch.slice(start, _DECODE_BATCH_SIZE)
                token_ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
                token_ids = np.where(
                    (token_ids >= 0) & (token_ids < len(surfaces)),
                    token_ids,
                    unknown_id,
                )
                data, offsets = flatten_bytes(surfaces.take(token_ids))
                row_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
                texts = split_bytes(data, offsets[np.append(0, row_ends)]).cast(
                    pa.binary()
                )
                unprefixed = pc.binary_replace_slice(texts, 0, len(prefix), b"")
                yield pc.if_else(pc.starts_with(texts, prefix), unprefixed, texts)

    decoded = F.arrow_udf(decode_ids, "binary")(ids)
    return df.withColumn("decoded", F.make_valid_utf8(decoded.cast("string")))


class _Viterbi:
    """Viterbi segmenter backed by an Aho-Corasick automaton over the model's pieces."""

    def __init__(self, model: PieceModel) -> None:
        self._automaton = Automaton()
        for piece, (token_id, score) in model.pieces.items():
            step = (
                len(piece),
                -1.0 if model.is_bpe else score,
                piece,
                _id_to_bytes(token_id),
            )
            self._automaton.add_word(piece, step)
        self._automaton.make_automaton()
        ranks = {piece: -score for piece, (_, score) in model.pieces.items()}
        self._compatible = PieceCompatibility(ranks) if model.is_bpe else None
        self._alphabet = {piece for piece in model.pieces if len(piece) == 1}
        self._fallback_score = (
            min(score for _, score in model.pieces.values()) - _FALLBACK_PENALTY
        )
        self._byte_ids = [_id_to_bytes(token_id) for token_id in model.byte_ids]
        self._unknown_id = _id_to_bytes(model.unknown_id)

    def best_ids(self, chunks: list[str]) -> Iterator[bytes]:
        """Yield the ids of the highest-scoring segmentation for each of the sorted chunks."""
        # Entry i covers the chunk through character i, and entry -1 covers the empty prefix, so the
        # entries for the prefix shared with the previous chunk can be reused.
        best_scores = [0.0]
        steps = [_INITIAL_STATE]
        prev_chunk = ""
        compatible = self._compatible
        for chunk in chunks:
            prefix_len = next(
                compress(count(), map(ne, chunk, prev_chunk)), len(prev_chunk)
            )
            best_scores[prefix_len:-1] = [-inf] * (len(chunk) - prefix_len)
            steps[prefix_len:-1] = [_INITIAL_STATE] * (len(chunk) - prefix_len)
            matches = self._automaton.iter(chunk)
            if not self._alphabet.issuperset(chunk):
                matches = sorted([*matches, *self._fallbacks(chunk)], key=itemgetter(0))
            for end, step in matches:
                if (
                    end >= prefix_len
                    and (score := best_scores[end - step[0]] + step[1])
                    > best_scores[end]
                ):
                    if (
                        compatible is None
                        or compatible[steps[end - step[0]][2], step[2]]
                    ):
                        best_scores[end], steps[end] = score, step
            end = len(chunk) - 1
            reversed_ids = []
            prev_chunk = chunk
            while end >= 0:
                length, _, _, ids = steps[end]
                reversed_ids.append(ids)
                end -= length
            yield b"".join(reversed_ids[::-1])

    def _fallbacks(self, chunk: str) -> Iterator[tuple[int, tuple]]:
        for position, character in enumerate(chunk):
            if character in self._alphabet:
                continue
            if self._byte_ids:
                ids = b"".join(self._byte_ids[value] for value in character.encode())
            else:
                ids = self._unknown_id
            yield position, (1, self._fallback_score, "", ids)


def _id_to_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_TYPE.itemsize, "little")
