"""Chunk-level caching, so that each distinct chunk of text is tokenized once.

If two adjacent characters never occur together in a vocabulary piece, every segmentation has a
token boundary between them. Texts can therefore be split there into chunks, mostly words and
punctuation, and most chunks in a corpus are duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import filterfalse

import numpy as np
import pyarrow as pa

from marginpost.llm.arrays import as_list, split_bytes, flatten_bytes

ID_TYPE = np.dtype("<i4")

_CACHE_BYTES = 32 << 20
_BYTES_PER_ENTRY = 128
_BYTES_PER_CHARACTER = 4


class ChunkEncoder:
    """Caching encoder. ``encode_chunks`` maps sorted chunks to token ids as ``ID_TYPE`` bytes."""

    def __init__(
        self,
        pieces: Iterable[str],
        encode_chunks: Callable[[list[str]], Iterable[bytes]],
    ) -> None:
        self._encode_chunks = encode_chunks
        self._cache: dict[str, bytes] = {}
        self._cached_bytes = 0
        # Indexed by byte pair. In UTF-8, 0xFF never occurs and 0b10xxxxxx is a continuation byte.
        self._separates = np.arange(1 << 16) & 0xC0 != 0x80
        vocab_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
        self._separates[_encode_byte_pairs(vocab_bytes)] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(_encode_byte_pairs(data))
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        chunks = split_bytes(data, offsets).dictionary_encode()
        distinct_chunks = as_list(chunks.dictionary.cast(pa.large_string()))
        ids, id_offsets = flatten_bytes(
            self._ids_of(distinct_chunks).take(chunks.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, chunks: list[str]) -> pa.Array:
        if self._cached_bytes > _CACHE_BYTES:
            self._cache, self._cached_bytes = {}, 0
        if uncached := sorted(filterfalse(self._cache.__contains__, chunks)):
            self._cache.update(
                zip(uncached, self._encode_chunks(uncached), strict=True)
            )
            self._cached_bytes += _BYTES_PER_ENTRY * len(uncached)
            self._cached_bytes += _BYTES_PER_CHARACTER * sum(map(len, uncached))
        return pa.array(list(map(self._cache.__getitem__, chunks)), pa.large_binary())


def _encode_byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]
