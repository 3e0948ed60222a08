"""Bin packing for one pool of items: best-fit decreasing followed by a swap-based local search."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import numpy as np


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return a bin id for each item. Sizes must be between 1 and ``capacity``."""
    return rebalance_bins(sizes, best_fit(sizes, capacity), capacity)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    bins, num_bins = np.empty(len(sizes), np.int64), 0
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins


def rebalance_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Swap items between underfull bins until the sum of squared bin loads stops increasing.

    A swap exchanges one or two items for one or none. Squaring favors moving load from emptier bins
    to fuller ones, which concentrates free space in a few bins until they are empty.
    """
    bins = bins.copy()
    while _RebalancePass(sizes, bins, capacity).run():
        pass
    return bins


class _RebalancePass:
    """One local search pass over the underfull bins, emptiest first. Modifies ``bins`` in place.

    Swap candidates are stored in parallel arrays: one entry per item in an underfull bin, followed
    by one zero-size entry per underfull bin to represent a one-way move.
    """

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self._bins = bins
        self._room = capacity - np.bincount(bins, sizes).astype(np.int64)
        self._underfull = np.flatnonzero((self._room > 0) & (self._room < capacity))
        self._items = np.flatnonzero(self._room[bins] > 0)
        self._owner = np.append(bins[self._items], self._underfull)
        self._size = np.append(
            sizes[self._items], np.zeros_like(self._underfull)
        ).astype(np.int32)

    def run(self) -> bool:
        """Apply improving swaps and return whether any were made."""
        improved, exhausted_signatures = False, set()
        for source_bin in self._underfull[
            np.argsort(-self._room[self._underfull], kind="stable")
        ]:
            while self._room[source_bin]:
                items = np.flatnonzero(self._owner[: len(self._items)] == source_bin)
                # If a bin has no improving swap, skip bins with the same item sizes for this pass.
                if (
                    signature := np.sort(self._size[items]).tobytes()
                ) in exhausted_signatures:
                    break
                if self._trade(source_bin, items):
                    improved = True
                else:
                    exhausted_signatures.add(signature)
        self._bins[self._items] = self._owner[: len(self._items)]
        return improved

    def _trade(self, source_bin: int, items: np.ndarray) -> bool:
        """Apply the source bin's best improving swap and return whether one was found."""
        subsets = self._bundles(items)
        totals = np.fromiter(subsets, np.int32)
        source_free = int(self._room[source_bin])
        target_free = self._room[self._owner].astype(np.int32)
        fits = (self._size + target_free >= totals[:, None]) & (
            self._size <= totals[:, None] + source_free
        )
        fits &= (target_free > 0) & (self._owner != source_bin)
        subset_idx, candidate_idx = np.divmod(np.flatnonzero(fits), len(target_free))
        load_deltas = (totals[subset_idx] - self._size[candidate_idx]).astype(np.int64)
        gains = load_deltas * (load_deltas + source_free - target_free[candidate_idx])
        if not len(gains) or gains[best := gains.argmax()] <= 0:
            return False
        candidate = candidate_idx[best]
        target_bin = self._owner[candidate_idx[best]]
        self._owner[subsets[totals[subset_idx[best]]]] = target_bin
        if self._size[candidate]:
            self._owner[candidate] = source_bin
        self._room[source_bin] += load_deltas[best]
        self._room[target_bin] -= load_deltas[best]
        return True

    def _bundles(self, items: np.ndarray) -> dict[int, list[int]]:
        """Map each total size achievable with one or two items to a subset with that total."""
        by_size = defaultdict(list)
        for item in items.tolist():
            by_size[int(self._size[item])].append(item)
        choices = [
            (size, item) for size, group in by_size.items() for item in group[:2]
        ]
        pairs = {
            a + b: [first, second]
            for (a, first), (b, second) in combinations(choices, 2)
        }
        return pairs | {size: [item] for size, item in choices}
