"""Determine which pieces of a BPE model can be adjacent in an encoding.

BPE repeatedly merges the adjacent pair that forms the best-ranked piece, taking the leftmost on a
tie. Two pieces are compatible if running BPE on their concatenation yields exactly those two. A
text's encoding is then its unique segmentation in which all adjacent pieces are compatible, because
the first merge across any boundary would also occur in that pair in isolation. Merging can
therefore be expressed as a constraint on transitions.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise
from math import inf

_MAX_CACHED_PAIRS = 150_000


class PieceCompatibility(dict):
    """Lazy cache of whether two pieces are compatible. An empty piece means no neighbour."""

    def __init__(self, ranks: Mapping[str, float]) -> None:
        self._ranks = ranks
        self._histories = {"": [("", "", inf)]}

    def __missing__(self, pair: tuple[str, str]) -> bool:
        if len(self) >= _MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_compatible = self._stay_apart(*pair)
        return is_compatible

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in rank order and check that no merge crosses the boundary."""
        left_steps = self._history(left)
        right_steps = self._history(right)
        if right_steps[-1][0] != right:
            return False
        i = j = 0
        while left and right:
            (_, suffix, left_rank), (prefix, _, right_rank) = (
                left_steps[i],
                right_steps[j],
            )
            boundary_rank = self._ranks.get(suffix + prefix, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                break
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)
        return True

    def _history(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge rank) for each BPE step on one piece."""
        if piece not in self._histories:
            symbols, steps = list(piece), []
            while True:
                ranks = [
                    self._ranks.get(left + right, inf)
                    for left, right in pairwise(symbols)
                ]
                steps.append(
                    (symbols[0], symbols[-1], best_rank := min(ranks, default=inf))
                )
                if best_rank == inf:
                    break
                idx = ranks.index(best_rank)
                symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
            self._histories[piece] = steps
        return self._histories[piece]
