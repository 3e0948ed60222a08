"""Word tokenization and feature hashing for batches of texts, vectorized with NumPy."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import numpy as np

FEATURE_BITS = 22

_HASH_BASE = 0x9E3779B1


class Words:
    """A batch of texts tokenized into runs of Unicode letters, digits and marks.

    Hashes are case-insensitive, and offsets are in code points.

    Attributes:
        starts: The start offset of each word in the concatenated texts.
        ends: The exclusive end offset of each word.
        text_starts: The start offset of each text, plus a sentinel where the next would start.
        owners: The index of the text that contains each word.
        counts: The number of words in each text.
        is_first: Whether each word is the first in its text.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        code_points = np.frombuffer(
            "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        self._codes = code_points = code_points.astype(np.intp)
        alphabet = np.flatnonzero(np.bincount(code_points))
        characters = list(map(chr, alphabet))
        is_word_char = np.zeros(alphabet[-1] + 1, bool)
        lowercase_table = np.zeros(alphabet[-1] + 1, np.uint32)
        is_word_char[alphabet] = [
            unicodedata.category(char)[0] in "LMN" for char in characters
        ]
        lowercase_table[alphabet] = [ord(char.lower()[0]) for char in characters]
        self._lowered = lowercase_table.take(code_points)

        boundaries = np.flatnonzero(np.diff(is_word_char.take(code_points))) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self.starts, self.text_starts))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.is_first = np.diff(self.owners, prepend=-1) != 0

        # Polynomial rolling hash modulo 2^32: any span's hash is computed from two prefix sums.
        self._sums = np.cumsum(
            self._lowered * _powers(_HASH_BASE, len(code_points)), dtype=np.uint32
        )
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 32), len(code_points))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_length`` characters."""
        ends = (
            self.ends
            if prefix_length is None
            else np.minimum(self.ends, self.starts + prefix_length)
        )
        return self._span_hashes(self.starts, ends)

    def gap_hashes(self) -> np.ndarray:
        """Hash the whitespace, punctuation and symbols that follow each word."""
        next_starts = np.append(self.starts, self.text_starts[-1])[1:]
        text_ends = self.text_starts[self.owners + 1] - 1
        return self._span_hashes(self.ends, np.minimum(next_starts, text_ends))

    def shapes(self) -> np.ndarray:
        """Encode each word's length and the case of its first and last characters as an integer."""
        starts_upper, ends_upper = (
            self._codes[pos] != self._lowered[pos]
            for pos in (self.starts, self.ends - 1)
        )
        return (
            4 * np.minimum(self.ends - self.starts, 20) + 2 * starts_upper + ends_upper
        )

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or zero for the first word of a text."""
        return np.where(self.is_first, 0, np.roll(values, 1))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return np.bincount(self.owners, values, len(self.counts))

    def _span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends - 1] - self._sums[starts - 1]) * self._inverses[starts]


def hash_features(*template_values: np.ndarray) -> np.ndarray:
    """Return feature ids below 2^``FEATURE_BITS``: one row per template, one column per word."""
    features = np.empty((len(template_values), len(template_values[0])), np.uint32)
    for index, values in enumerate(template_values):
        mixed = (
            values.astype(np.uint32) ^ np.uint32(_HASH_BASE * (index + 1) % 2**32)
        ) * 0x85EBCA6B
        features[index] = ((mixed ^ (mixed >> 15)) * 0xC2B2AE35) >> (32 - FEATURE_BITS)
    return features


def build_weight_table(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Expand a model's sparse weights into a dense lookup table indexed by feature id."""
    table = np.zeros(1 << FEATURE_BITS, np.float32)
    table[features] = weights
    return table


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint32), dtype=np.uint32)
