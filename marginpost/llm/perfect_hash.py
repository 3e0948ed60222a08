"""Minimal perfect hashing of 32-byte digests, using about 3.3 bits per key.

The hash is a cascade of bit arrays (Limasset et al., "Fast and scalable minimal perfect hashing for
massive key sets", 2017). A digest with no collision sets its bit, and colliding digests fall
through to the next level. A digest's slot is the number of set bits preceding its own.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from marginpost.llm.arrays import flatten_bytes, splitmix64

NO_SLOT = -1

_BITS_PER_KEY = 2


def build_perfect_hash(digests: pa.Array) -> list[bytes]:
    """Build the bit arrays that map n distinct digests to slots 0 to n - 1."""
    keys, levels = _digests_to_uint64(digests), []
    while len(keys):
        n_bits = 8 * (_BITS_PER_KEY * len(keys) // 8 + 1)
        positions = _compute_bit_positions(keys, len(levels), n_bits)
        is_unique = np.bincount(positions, minlength=n_bits) == 1
        levels.append(np.packbits(is_unique).tobytes())
        keys = keys[~is_unique[positions]]
    return levels


def lookup_slots(levels: Sequence[bytes], digests: pa.Array) -> np.ndarray:
    """Return each digest's slot. Unknown digests get another digest's slot or ``NO_SLOT``."""
    keys = _digests_to_uint64(digests)
    slots = np.full(len(keys), NO_SLOT)
    pending = np.arange(len(keys))
    rank_offset = 0
    for depth, level in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(level, np.uint8)).view(bool)
        ranks = rank_offset + np.cumsum(bits)
        positions = _compute_bit_positions(keys[pending], depth, len(bits))
        is_hit = bits[positions]
        slots[pending[is_hit]] = ranks[positions[is_hit]] - 1
        pending, rank_offset = pending[~is_hit], ranks[-1]
    return slots


def _digests_to_uint64(digests: pa.Array) -> np.ndarray:
    return flatten_bytes(digests)[0].view("<u8").reshape(len(digests), 4)


def _compute_bit_positions(keys: np.ndarray, depth: int, n_bits: int) -> np.ndarray:
    hashes = np.full(len(keys), depth, np.uint64)
    for word in keys.T:
        hashes = splitmix64(hashes ^ word)
    return (hashes % n_bits).astype(np.int64)
